"""Tables that may leave the company: rows that share their identifying traits with others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def k_anonymous(df: DataFrame, traits: Sequence[str], suppress: Sequence[str], k: int) -> DataFrame:
    """Rows whose ``traits`` at least ``k`` rows share, with ``suppressed``, the number of
    traits set to null for it.

    Rows in groups of at least ``k`` are released as they are. One trait more, in the order of
    ``suppress``, is then set to null for all others, which are grouped again, and so on; rows
    left at the end are withheld. Null is a value.

    Groups are settled on a table with one row per combination of traits, so a combination
    that many rows share costs no more than a rare one.
    """
    groups = df.groupBy(*traits).agg(F.count(F.lit(1)).alias("_n")).withColumn("_level", F.lit(None).cast("int"))
    for level in range(len(suppress) + 1):
        shown = [c for c in traits if c not in suppress[:level]]
        # Settled combinations keep to themselves, so the last step gathers only what is left.
        apart = F.when(F.col("_level").isNotNull(), F.xxhash64(*traits))
        total = F.sum("_n").over(Window.partitionBy(apart, *shown))
        groups = groups.withColumn("_total", total).withColumn(
            "_level", F.coalesce("_level", F.when(F.col("_total") >= k, F.lit(level)))
        )
    released = groups.where("_level IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in traits], "_level")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits])
    place = {c: i for i, c in enumerate(suppress)}
    shown = {c: F.when(F.col("_level") <= place[c], F.col(c)) if c in place else F.col(c) for c in traits}
    rest = [F.col(f"`{c}`") for c in df.columns if c not in traits]
    return df.join(released, same).select(*[v.alias(c) for c, v in shown.items()], F.col("_level").alias("suppressed"), *rest)
