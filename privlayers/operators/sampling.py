"""Exact, seeded selection of floor(n * fraction) rows, and null injection.

``df.sample`` gives only an expected size, and ``rand(seed)`` or a global
``row_number`` depend on partitioning or run in one task. Here every row gets
two 64-bit hashes of (seed, row); rows are ranked by them, and the k smallest
are chosen. The rank is found without a global sort, in two reads:

1. count rows per range of the first hash. Hashes are spread evenly, so the
   k-th smallest lies close to the wanted share of all values; ranges are
   narrow there and double in width with every few steps away, so about a
   thousand counts suffice for any number of rows;
2. inside the range that holds the k-th row only, count rows per hash pair and
   find the pair that holds it.

Many copies of one row can push the k-th hash into a wide range, which is then
counted in ranges of its own first.

Rows with equal hash pairs are copies of one row. When the cut falls inside
such a group, its rows are rebuilt from (row, count) so that exactly the
needed number are chosen; rebuilding spreads large groups over tasks. The
choice depends only on the seed and the rows, never on their order or
partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlayers.operators.tables import repeat_rows

# Most rows of a range whose hash pairs are ranked in one task.
MAX_RANKED_ROWS = 1_000_000
# Ranges for each doubling of the distance from the expected hash.
RANGES_PER_DOUBLING = 8


def exact_size(n: int, fraction: float) -> int:
    """floor(n * fraction) computed exactly in decimal."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    return int((Decimal(str(fraction)) * n).to_integral_value(rounding="ROUND_FLOOR"))


def _hash_ranges(hashed: DataFrame, centre: float) -> list:
    """Counts with the first and last hash of each range around ``centre``, ascending."""
    distance = F.col("_h").cast("double") - F.lit(float(centre))
    steps = F.floor(F.log2(F.abs(distance) + 1) * RANGES_PER_DOUBLING) + 1
    ranges = hashed.groupBy((F.signum(distance) * steps).alias("_range")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("_h").alias("first"), F.max("_h").alias("last")
    )
    return sorted(ranges.collect(), key=lambda r: r["first"])


def _holding(ranges: list, k: int):
    """The range that holds the k-th row, and the row's place in it."""
    for found in ranges:
        if k <= found["rows"]:
            return found, k
        k -= found["rows"]
    raise ValueError("the rows changed while they were read")


def mark_exact(df: DataFrame, fraction: float, seed: int, flag: str = "_chosen") -> DataFrame:
    """``df`` with a boolean ``flag`` that is true on exactly floor(n * fraction) rows."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    h = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), *cols)).withColumn(
        "_h2", F.xxhash64(F.lit(int(seed)), F.lit("tie"), *cols)
    )
    ranges = _hash_ranges(h, (fraction - 0.5) * 2.0**64)
    n = sum(r["rows"] for r in ranges)
    k = exact_size(n, fraction)
    if k == 0:
        return df.withColumn(flag, F.lit(False))
    if k == n:
        return df.withColumn(flag, F.lit(True))
    near, r = _holding(ranges, k)
    while near["rows"] > MAX_RANKED_ROWS and near["first"] < near["last"]:
        inside = h.where(F.col("_h").between(near["first"], near["last"]))
        centre = near["first"] + (near["last"] - near["first"]) * r / near["rows"]
        ranges = _hash_ranges(inside, centre)
        if len(ranges) == 1:
            break
        near, r = _holding(ranges, r)

    pairs = h.where(F.col("_h").between(near["first"], near["last"])).groupBy("_h", "_h2").count()
    pairs = pairs.withColumn("_cum", F.sum("count").over(Window.orderBy("_h", "_h2")))
    t = pairs.filter(F.col("_cum") >= r).orderBy("_h", "_h2").limit(1).collect()[0]
    h1, h2, m = t["_h"], t["_h2"], t["count"]
    j = r - (t["_cum"] - m)

    below = (F.col("_h") < h1) | ((F.col("_h") == h1) & (F.col("_h2") < h2))
    at = (F.col("_h") == h1) & (F.col("_h2") == h2)
    if j == m:
        return h.withColumn(flag, below | at).drop("_h", "_h2")

    rest = h.filter(~at).withColumn(flag, below).drop("_h", "_h2")
    groups = h.filter(at).drop("_h", "_h2").groupBy(*cols).count()
    order = Window.orderBy(*cols)
    groups = groups.withColumn("_before", F.sum("count").over(order) - F.col("count"))
    take = F.least(F.col("count"), F.greatest(F.lit(0), F.lit(j) - F.col("_before")))
    split = groups.select(
        *cols,
        F.explode(F.array(
            F.struct(F.lit(True).alias("c"), take.alias("n")),
            F.struct(F.lit(False).alias("c"), (F.col("count") - take).alias("n")),
        )).alias("_part"),
    ).select(*cols, F.col("_part.c").alias(flag), F.col("_part.n").alias("_n")).filter(F.col("_n") > 0)
    return rest.unionByName(repeat_rows(split, "_n"))


def sample_exact(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Exactly floor(n * fraction) rows of ``df``, without replacement."""
    return mark_exact(df, fraction, seed).filter(F.col("_chosen")).drop("_chosen")


def inject_nulls(df: DataFrame, column: str, fraction: float, seed: int) -> DataFrame:
    """Set ``column`` to null in exactly floor(n * fraction) rows; keep every row."""
    marked = mark_exact(df, fraction, seed)
    dtype = df.schema[column].dataType
    return marked.select(*[
        F.when(F.col("_chosen"), F.lit(None).cast(dtype)).otherwise(F.col(f"`{c}`")).alias(c)
        if c == column else F.col(f"`{c}`")
        for c in df.columns
    ])
