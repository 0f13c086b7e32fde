"""Corpus pipeline: from raw documents to the tokens of a cleaned, mixed training set.

Every stage works on all documents that the one before it kept, is written as Parquet
and read again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.llm.cotraining import fit_quality_model, with_quality
from privlayers.llm.exact_duplicates import drop_exact_duplicates
from privlayers.llm.jobs import MIN_QUALITY, MIX_WEIGHTS, RANKS_FILE, encoded_digests, read_table, tokenizer_file
from privlayers.llm.mixing import cycled_weights, mix_documents
from privlayers.llm.near_duplicates import drop_near_duplicates
from privlayers.storage import new_run_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = with_quality(docs, model, score_col="quality score")
    return scored.where(F.col("quality score") >= MIN_QUALITY).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    return drop_exact_duplicates(docs).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mix_documents(docs, cycled_weights(docs, MIX_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every row of the mix, repeats included."""
    return encoded_digests(docs, tokenizer_file(RANKS_FILE))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Result of the last stage for the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    root = new_run_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
