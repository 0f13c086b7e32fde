"""One job per text operator: each reads its table from a folder and applies the operator
with production settings. Jobs take ``(spark, source_dir)`` and return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.llm.byte_pairs import encode_documents, read_ranks
from privlayers.llm.cotraining import fit_quality_model, with_quality
from privlayers.llm.exact_duplicates import exact_duplicate_groups
from privlayers.llm.lexical_search import best_documents
from privlayers.llm.licenses import license_findings
from privlayers.llm.main_text import extract_main_text
from privlayers.llm.mixing import cycled_weights, mixed_copies
from privlayers.llm.near_duplicates import near_duplicate_groups
from privlayers.llm.quality_rules import quality_verdicts
from privlayers.llm.repeated_passages import repeated_passages
from privlayers.llm.shards import assign_shards
from privlayers.llm.token_counts import count_tokens, read_merges

MIX_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.5
TOKEN_LIMIT = 512
SHARDS = 16
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Location of a tokenizer file in the driver's folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_duplicate_groups(read_table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules. Documents labelled
    good and not toxic are the standard that the others are compared with."""
    vetted = read_table(spark, source_dir, "labels").where("quality = 1 and toxic = 0")
    return quality_verdicts(read_table(spark, source_dir, "documents"), vetted)


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too, with their offsets."""
    return repeated_passages(read_table(spark, source_dir, "documents"))


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of good quality of every document, and whether it is kept."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    scored = with_quality(docs, model).select("doc_id", "quality_score")
    return scored.withColumn("kept", F.col("quality_score") >= MIN_QUALITY)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, source_dir, "documents")
    return mixed_copies(docs, cycled_weights(docs, MIX_WEIGHTS))


def encoded_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Digests of every document's token numbers and of the text decoded from them."""
    tokens = read_ranks(docs.sparkSession, ranks_file)
    coded = encode_documents(docs, tokens, with_decoded=True)
    numbers = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(numbers, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return encoded_digests(read_table(spark, source_dir, "documents"), tokenizer_file(RANKS_FILE))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents state."""
    return license_findings(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    merges, specials = read_merges(spark, tokenizer_file(TOKENIZER_FILE))
    counts = count_tokens(read_table(spark, source_dir, "documents"), merges, specials)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle, with its size and checksum.

    Shards hold equal numbers of documents (``law`` is ``rows``); with one more shard, all
    documents move, so ``grown_shard`` is null."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + F.lit(1).cast("long")).alias("size")
    rows = read_table(spark, source_dir, "documents").select("doc_id", size, F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, SHARDS, ["doc_id"])
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked items."""
    return best_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
