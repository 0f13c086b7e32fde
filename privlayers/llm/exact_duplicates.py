"""Exact duplicates by merging runs of text digests in a tree of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers.llm.corpus import ROW, SPACE_RUN, numbered, smallest_id, without
from privlayers.storage import stored

# Runs merged at once: each level settles this many bits of a run's number.
LEVEL_BITS = 4
# Runs per partition at the end, so that hashing them fills partitions evenly.
SPREAD = 8


def merge_digest_runs(digests: DataFrame, partitions: int) -> DataFrame:
    """Columns ``digest``, ``check``, ``keep`` (the least ``smallest_id``) and ``group_size``
    for every distinct text of ``digests`` (``id``, the row's number, ``digest``, ``check``).

    Every partition starts with a run of its own digests; a run's number has
    four bits per level. At each level, the 16 runs whose numbers differ only in
    that level's bits exchange digests, so that each receives those whose hash
    has its bits, and merges equal ones, keeping the smallest id. A group of
    copies thus shrinks level by level, and no task ever gets more of it than a
    row from each of 16 runs. Digests merge only if ``check``, an independent
    hash with the length, agrees too.

    The minimum is taken of a struct, which Spark aggregates by sorting: senders
    sort and reduce their run, receivers merge the sorted runs.
    """
    levels = 1
    while (1 << LEVEL_BITS * levels) < SPREAD * partitions:
        levels += 1
    ones = (1 << LEVEL_BITS) - 1
    run = F.spark_partition_id().bitwiseAND(F.lit((1 << LEVEL_BITS * levels) - 1))
    runs = digests.select(run.alias("run"), "digest", "check", smallest_id().alias("keep"), F.lit(1).cast("long").alias("copies"))
    for level in range(levels):
        bits = ones << LEVEL_BITS * level
        owner = F.xxhash64("digest").bitwiseAND(F.lit(bits)).cast("int")
        runs = (
            runs.withColumn("run", F.col("run").bitwiseAND(F.lit(~bits)).bitwiseOR(owner))
            .groupBy("run", "digest", "check")
            .agg(F.min("keep").alias("keep"), F.sum("copies").alias("copies"))
        )
    return runs.select("digest", "check", "keep", F.col("copies").alias("group_size"))


def _groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``exact_duplicate_groups`` with the numbers of numbered ``docs``."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ")
    digests = docs.select(ROW, F.col(id_col).alias("id"), text.alias("text")).select(
        ROW,
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text", F.length("text")).alias("check"),
    )
    digests = stored(digests, "digests")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = merge_digest_runs(digests, partitions)
    return digests.join(groups, ["digest", "check"]).select(
        ROW,
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when they are identical after each run of white space
    becomes one space; null counts as empty. Of equal texts, one row is kept: that with the
    smallest id, of several with this id the first, and one without an id only if all lack it.
    Other columns of ``docs`` are ignored.
    """
    return _groups(numbered(docs), id_col, text_col).drop(ROW)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicate_groups`` does not keep."""
    docs = stored(numbered(docs), "documents")
    return without(docs, _groups(docs, id_col, text_col).where(~F.col("kept")))
