"""The silo join, with explicit handling of hot keys, and the smallest shared keys.

Both silos grow with the data, so neither side can be broadcast safely; the
join shuffles on the key. One key may hold a large share of the rows (the
generic walk-in account holds about a tenth of all billing rows), which would
put that share into a single task. Keys that hold more than a fixed share
of a side are found first with a sketch of its frequent keys, so no rows are
shuffled by key before the join itself. Their rows on the large side are spread
over salt buckets and the matching rows of the other side are copied once per
bucket; all other keys join normally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most keys that a sketch of frequent keys can track.
MAX_TRACKED = 1_000_000
# Sketches merged before they meet in one task.
SKETCH_GROUPS = 256
# Rows read from each silo in turn by ``smallest_shared_keys``.
PAGE_ROWS = (1_000, 10_000, 100_000)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_partition(key: str, partitions: int) -> Column:
    """Which of ``partitions`` a key belongs to, by its hash."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def hot_keys_both(left: DataFrame, right: DataFrame, key: str, max_keys: int, min_rows: int = 1):
    """Hot keys of each side: non-null keys holding more than 1/``max_keys``
    of that side's non-null rows (and more than ``min_rows``), mapped to
    (estimated rows, side total). At most ``max_keys`` keys per side are
    collected. Counts are estimates, so a key close to the share may be listed or not.

    Each task sends one sketch of bounded size; groups of them are merged before
    they meet in one task per side."""
    tracked = min(MAX_TRACKED, max(1_000, 16 * max_keys))
    keys = [df.select(F.lit(i).alias("side"), F.col(key).alias("_k")) for i, df in enumerate((left, right))]
    parts = (
        keys[0].unionByName(keys[1]).where("_k is not null")
        .groupBy("side", (F.spark_partition_id() % SKETCH_GROUPS).alias("_g"))
        .agg(F.expr(f"approx_top_k_accumulate(_k, {tracked})").alias("_sketch"), F.count(F.lit(1)).alias("_n"))
    )
    merged = parts.groupBy("side").agg(
        F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"), F.sum("_n").alias("total")
    )
    top = F.expr(f"approx_top_k_estimate(_sketch, {min(max_keys, tracked)})")
    hot: list[dict] = [{}, {}]
    for side, total, found in merged.select("side", "total", top).collect():
        hot[side] = {k: (n, total) for k, n in found if n > min_rows and n * max_keys > total}
    return hot[0], hot[1]


def salt_buckets(hot: Mapping[str, tuple[int, int]], partitions: int) -> dict[str, int]:
    """Salt buckets per hot key: enough that each holds about one partition's
    share of rows. Keys that fit in one bucket need no splitting and are left out."""
    b = {k: max(1, min(partitions, math.ceil(n * partitions / total))) for k, (n, total) in hot.items()}
    return {k: v for k, v in b.items() if v > 1}


def silo_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    split_hot_keys: bool = True,
    min_hot_rows: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Inner equi-join on ``key``: every left row pairs with every right row of
    equal key; null keys never match; a keys x b keys gives a*b rows.

    Output columns: the key once, then the left columns, then the right ones.

    With ``partitions``, one task makes all rows of a ``key_partition``, so that they can be
    stored by it without another shuffle. Only hot keys are still spread over tasks.
    """
    out_cols = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    select = [F.col(f"`{c}`") for c in out_cols]
    hot_l: dict = {}
    hot_r: dict = {}
    if split_hot_keys:
        p = _partitions(left)
        hot_l, hot_r = hot_keys_both(left, right, key, 2 * p, min_hot_rows)
        hot_l = {k: v for k, v in hot_l.items() if k not in hot_r}
        hot_r, hot_l = salt_buckets(hot_r, p), salt_buckets(hot_l, p)
    on = [key]
    if hot_r or hot_l:
        # One join reads each side once. A hot key's rows are spread over its salts on the
        # side where it is hot and copied to each salt on the other; other keys have one.
        n_map = F.create_map(*[F.lit(x) for pair in (hot_r | hot_l).items() for x in pair])
        n = F.coalesce(n_map[F.col(key)], F.lit(1))

        def salted(side: DataFrame, hot: dict[str, int]) -> DataFrame:
            spread = F.array(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in side.columns]), n))
            copied = F.sequence(F.lit(0), n - 1).cast("array<bigint>")
            salts = F.when(F.col(key).isin(*hot), spread).otherwise(copied) if hot else copied
            return side.withColumn("_salt", F.explode(salts))

        left, right, on = salted(left, hot_l), salted(right, hot_r), [key, "_salt"]
    if partitions:
        place = key_partition(key, partitions) + (F.col("_salt") if "_salt" in on else F.lit(0))
        left, right = (side.withColumn("_place", place).repartition(partitions, "_place") for side in (left, right))
        on = [*on, "_place"]
    return left.join(right, on, "inner").select(*select)


def smallest_shared_keys(left: DataFrame, right: DataFrame, key: str, n: int) -> list:
    """The ``n`` smallest non-null keys that both sides hold, ascending; all of them if fewer.

    Reads the smallest rows of each side in growing pages until ``n`` keys match; a page
    is a top-n sort, for which each task sends its smallest rows only. Should the pages
    hold too few matches, the keys beyond them are joined.
    """
    sides = [df.select(F.col(key).alias("_k")).where("_k is not null") for df in (left, right)]
    seen: list[set] = [set(), set()]
    last: list = [None, None]  # every key up to this one has been seen
    done = [False, False]
    for size in PAGE_ROWS:
        for i, side in enumerate(sides):
            if done[i]:
                continue
            rest = side if last[i] is None else side.where(F.col("_k") > F.lit(last[i]))
            page = [r[0] for r in rest.orderBy("_k").limit(size).collect()]
            seen[i].update(page)
            done[i] = len(page) < size
            last[i] = page[-1] if page else last[i]
        # Beyond the nearer end, one side may hold keys that were not read yet.
        ends = [end for end, all_read in zip(last, done) if not all_read]
        shared = sorted(k for k in seen[0] & seen[1] if not ends or k <= min(ends))
        if len(shared) >= n or not ends or all(done):
            return shared[:n]
        if any(all_read and (end is None or end <= min(ends)) for end, all_read in zip(last, done)):
            return shared[:n]  # one side has no further keys
    further = [side.where(F.col("_k") > F.lit(min(ends))).distinct() for side in sides]
    rest = further[0].join(further[1], "_k").orderBy("_k").limit(n - len(shared))
    return shared + [r[0] for r in rest.collect()]
