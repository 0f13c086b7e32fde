"""History per key: what was known at a moment, and periods of unchanged values.

As in ``changes``, rows are ordered by a range-partitioned sort that can split one key over
many tasks, so a key that holds a large share of the rows never lands whole in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.operators.changes import global_positions
from privlayers.operators.tables import newest_row


def _of_continued_keys(placed: DataFrame) -> DataFrame:
    """Rows of the keys that may fill more than one partition of ``placed``, which is sorted by key
    ``_k`` over partitions ``_part``. A key that goes on in the next partition is the last of its own."""
    last = placed.groupBy("_part").agg(F.max("_k").alias("_k")).select("_k").distinct()
    return placed.join(F.broadcast(last), "_k", "left_semi")


def latest_known(
    rows: DataFrame, facts: DataFrame, key: str, at: str, known_from: str, newest_first: Sequence[str]
) -> DataFrame:
    """Each of ``rows`` with ``fact``: the newest of the ``facts`` of its key that were known
    at its time ``at``, that is, with ``known_from`` not after it.

    Newest means greatest ``newest_first`` values in order, then the smallest row comparing all
    columns in table order, nulls first. Rows without a known fact, and null keys, are left out.

    Facts known from the same moment are reduced to their newest first. Facts and rows are then
    sorted together by key and time, and each row takes the newest fact before it: from its own
    partition, or carried over from the partitions before. Only a key that continues from an
    earlier partition has facts carried over, so that table has at most a row per partition.
    What is sorted holds the key and ``at`` once, not again inside each row and fact.
    """
    spark = rows.sparkSession
    known = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"), F.col(known_from).alias("_at"))
    known = known.agg(F.min(newest_row(facts.drop(key), newest_first)).alias("_new"))
    inner = [F.col(f"`{c}`") for c in rows.columns if c not in (key, at)]
    asked = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(at).alias("_at"), F.struct(F.lit(True).alias("_asked"), *inner).alias("_row")
    )
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    order = ["_k", "_at", "_asks", F.xxhash64("_row")]
    both = both.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    storage.ensure_checkpoint_dir(spark)
    both = both.withColumn("_part", F.spark_partition_id()).checkpoint()

    own = Window.partitionBy("_part", "_k").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = _of_continued_keys(both).groupBy("_k", "_part").agg(F.min("_new").alias("_new"))
    carried = carried.select("_k", "_part", F.min("_new").over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    found = both.withColumn("_own", F.min("_new").over(own)).where("_asks")
    found = found.join(F.broadcast(carried), ["_k", "_part"], "left").withColumn("_best", F.least("_own", "_carried"))
    fact = F.struct(*[(F.col("_k") if c == key else F.col("_best").getField(c)).alias(c) for c in facts.columns])
    outer = {key: F.col("_k"), at: F.col("_at")}
    row = [outer[c].alias(c) if c in outer else F.col("_row").getField(c).alias(c) for c in rows.columns]
    return found.where(F.col("_best").isNotNull()).select(*row, fact.alias("fact"))


def known_totals(rows: DataFrame, facts: DataFrame, key: str, at: str, known_from: str, totals: Mapping[str, str]) -> DataFrame:
    """Each of ``rows`` with totals over the ``facts`` of its key that were known at its time ``at``.

    ``totals`` maps columns of ``facts`` to ``sum``, ``min`` or ``max``; a sum without facts is 0,
    the others are null. Rows with a null key are left out, and so are facts without a key or ``known_from``.

    Facts are added up per key and moment, sorted with the rows, and totalled within each
    partition; what a key had before the partition is carried over, as in ``latest_known``.
    """
    spark = rows.sparkSession
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    merge = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}
    known = facts.where(F.col(key).isNotNull() & F.col(known_from).isNotNull())
    known = known.groupBy(F.col(key).alias("_k"), F.col(known_from).alias("_at"))
    known = known.agg(*[combine[how](c).alias(c) for c, how in totals.items()])
    asked = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(at).alias("_at"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")
    )
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    order = ["_k", "_at", "_asks", F.xxhash64("_row")]
    both = both.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    storage.ensure_checkpoint_dir(spark)
    both = both.withColumn("_part", F.spark_partition_id()).checkpoint()

    own = Window.partitionBy("_part", "_k").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = _of_continued_keys(both).groupBy("_k", "_part").agg(*[combine[how](c).alias(c) for c, how in totals.items()])
    carried = carried.select("_k", "_part", F.count(F.lit(1)).over(earlier).alias("_before"), *[
        combine[how](c).over(earlier).alias(f"_carried_{c}") for c, how in totals.items()
    ]).where("_before > 0")
    found = both.select("_k", "_part", "_asks", "_row", *[combine[how](c).over(own).alias(c) for c, how in totals.items()])
    found = found.where("_asks").join(F.broadcast(carried), ["_k", "_part"], "left")
    return found.select("_row.*", *[merge[how](F.col(c), F.col(f"_carried_{c}")).alias(c) for c, how in totals.items()])


def unchanged_periods(states: DataFrame, key: str, time: str) -> DataFrame:
    """Periods in which a key's values stay the same: the key, ``valid_from``, ``valid_to``
    (the start of its next period, null for the last) and the values.

    ``states`` has at most one row per key and time. Null equals null; a state that returns
    after another one starts a new period.
    """
    values = [c for c in states.columns if c not in (key, time)]
    state = F.struct(*[F.col(f"`{c}`") for c in values])
    placed = global_positions(states.select(key, time, state.alias("_state")), [key, time])
    before = placed.select(F.col(key).alias("_k"), (F.col("_pos") + 1).alias("_pos"), F.col("_state").alias("_before"))
    joined = placed.join(before, "_pos", "left")
    same = F.col("_k").eqNullSafe(F.col(key)) & F.col("_before").eqNullSafe(F.col("_state"))
    starts = global_positions(joined.where(~same).select(key, time, "_state"), [key, time])
    after = starts.select(F.col(key).alias("_k"), (F.col("_pos") - 1).alias("_pos"), F.col(time).alias("_next"))
    valid_to = F.when(F.col("_k") == F.col(key), F.col("_next"))
    return starts.join(after, "_pos", "left").select(
        key, F.col(time).alias("valid_from"), valid_to.alias("valid_to"), "_state.*"
    )
