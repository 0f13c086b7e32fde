"""A reproducible shuffle into equal shards, by a Feistel permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlayers.operators.changes import global_positions
from privlayers.storage import stored

ROUNDS = 6
# Further walks made before looking whether a row needs another.
WALKS = 4
SEED = 42


def _halves(rows: int) -> tuple[int, int]:
    """The smallest (a, b) near the square root with a * b >= ``rows``."""
    a = max(1, int(rows**0.5))
    while a * a < rows:
        a += 1
    return a, max(1, -(-rows // a))


def permuted(number: Column, rows: int, seed: int = SEED) -> Column:
    """A permutation of the numbers 0 to a * b - 1 (a * b is ``rows`` or slightly more).

    A number is split into two halves, and each round adds a hash of one half to the other.
    Each round can be undone, so no two numbers meet.
    """
    a, b = _halves(rows)

    def turn(halves: Column, n: Column) -> Column:
        left, right = halves["left"], halves["right"]
        drawn = F.xxhash64(F.lit(seed), n, F.when(n % 2 == 0, right).otherwise(left))
        return F.struct(
            F.when(n % 2 == 0, F.pmod(left + F.pmod(drawn, F.lit(a)), F.lit(a))).otherwise(left).alias("left"),
            F.when(n % 2 == 0, right).otherwise(F.pmod(right + F.pmod(drawn, F.lit(b)), F.lit(b))).alias("right"),
        )

    number = number.cast("long")
    halves = F.struct((number % a).alias("left"), F.floor(number / a).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda h: h["left"] + h["right"] * a)


def shuffled_places(numbered: DataFrame, column: str, rows: int, seed: int = SEED) -> DataFrame:
    """``numbered`` with the row numbers 0 to ``rows`` - 1 in ``column`` permuted.

    The permutation also covers a few numbers from ``rows`` on. A row sent there walks on
    along its cycle until it is back below ``rows``, which keeps places distinct. Only about
    one row in sqrt(``rows``) needs a second walk, so looking for rows still outside seldom
    finds one.
    """
    def walked(place: Column) -> Column:
        step = lambda at, _: F.when(at < rows, at).otherwise(permuted(at, rows, seed))
        return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), place, step)

    placed = numbered.withColumn(column, walked(permuted(F.col(column), rows, seed)))
    while not placed.where(F.col(column) >= rows).isEmpty():
        placed = placed.withColumn(column, walked(F.col(column)))
    return placed


def assign_shards(df: DataFrame, shards: int, order: list[str], seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0
    on without gaps. Shards differ by one row at most.

    Rows are numbered in the sequence of ``order`` (nulls first), ties by a hash of the whole
    row, and the numbers permuted. The result depends on the rows and the seed alone, not on
    how they are partitioned; rows that are equal in all columns may change places. Give
    narrow rows where the other columns aren't needed, because all are sorted. Columns of
    ``df`` named ``shard`` or ``slot`` are replaced. An empty table gives none.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    keyed = df.select(*[F.col(f"`{c}`") for c in kept], whole.alias("_whole"))
    numbered = stored(global_positions(keyed, [*order, "_whole"]).drop("_whole"), "row_numbers")
    rows = numbered.count()
    placed = shuffled_places(numbered, "_pos", rows, seed)
    out: list[Column] = [F.col(f"`{c}`") for c in kept]
    return placed.select(
        *out, (F.col("_pos") % shards).cast("int").alias("shard"), F.floor(F.col("_pos") / shards).alias("slot")
    )


def write_shards(df: DataFrame, path: str, shards: int, order: list[str], seed: int = SEED) -> None:
    """Write ``df`` as Parquet with a folder ``shard=N`` per shard, whose files hold its
    rows by slot: reading them in order reads the shuffle. Fails if ``path`` exists."""
    placed = assign_shards(df, shards, order, seed)
    # Ranges of slots split a large shard over tasks and files.
    ranged = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").parquet(path)
