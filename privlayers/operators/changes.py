"""Consecutive rows per key, and per-field change counts between them.

The usual way to pair each row with the one before it in its key is
``lag`` over a window partitioned by the key. That puts every row of a key
into one task, and one key (a generic account, a bulk import) may hold a large
share of the rows. Here the rows are instead sorted by (key, order) with a
range-partitioned sort, which can split one key over many tasks, and every row
gets its global position in that order. A row's predecessor is then the row
at position - 1 if it has the same key: an equi-join on a unique position,
which hashes evenly whatever the key distribution.

Positions come from the sorted partitions: each row's index inside its
partition plus the sizes of the partitions before it. Only the partition
sizes (one row per partition, a number set by configuration) are combined in
one place. The sorted rows are checkpointed first, so that positions are
fixed even if a task is retried or an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.amounts import parse_amount

_INDEX_BITS = 33  # monotonically_increasing_id: partition index above, row index below


def global_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos``, its 0-based position when sorted by ``order``
    (ascending, nulls first), without gathering rows into one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    storage.ensure_checkpoint_dir(spark)
    marked = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = marked.groupBy(part.alias("_part")).count()
    # One row per non-empty partition, so this table is bounded by ``n``.
    offsets = sizes.select(
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_offset")
    )
    out = [F.col(f"`{c}`") for c in df.columns]
    return marked.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        *out, (F.col("_offset") + index).alias("_pos")
    )


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Every row that has a predecessor in its key, with that predecessor.

    Rows of a key are ordered by ``order`` (ascending, nulls first); include
    enough columns to make the order total, or ties are broken arbitrarily.
    Rows with a null key are left out. The output holds the columns of the
    row, then those of its predecessor (key excepted) renamed ``prefix + name``.
    The first row of each key has no predecessor and is not returned.

    A range sort splits one key over tasks only where its order values
    differ; rows equal in key and order share a task. Remove exact copies
    first (a grouped ``distinct``), as the reports below do.
    """
    order = [c for c in order if c != key]
    rows = df.filter(F.col(key).isNotNull())
    pos = global_positions(rows, [key, *order])
    others = [c for c in df.columns if c != key]
    prev = pos.select(
        F.col(key).alias("_pkey"), (F.col("_pos") + 1).alias("_next"),
        *[F.col(f"`{c}`").alias(prefix + c) for c in others],
    )
    joined = pos.join(
        prev, (F.col("_pos") == F.col("_next")) & (F.col(key) == F.col("_pkey")), "inner"
    )
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col(f"`{prefix + c}`") for c in others]
    )


def field_changes(
    df: DataFrame, key: str, time: str, fields: Sequence[str], key_label: str = "customers"
) -> DataFrame:
    """Per calendar month of the later row and per field: consecutive pairs of
    distinct rows of a key, pairs in which the field differs (null and a value
    differ; two nulls do not), and distinct keys with such a change.

    Exact copies are removed first with a grouped aggregate, so a group of
    copies collapses before any shuffle. Values never reach the output.
    """
    states = df.select(key, time, *fields).filter(F.col(key).isNotNull()).distinct()
    pairs = consecutive_pairs(states, key, [time, *fields])
    flags = F.array(*[
        F.struct(F.lit(f).alias("field"), (~F.col(f).eqNullSafe(F.col("prev_" + f))).alias("changed"))
        for f in fields
    ])
    per_field = pairs.select(
        key, F.trunc(F.to_date(F.col(time)), "month").alias("month"), F.explode(flags).alias("_f")
    ).select(key, "month", "_f.field", "_f.changed")
    return per_field.groupBy("month", "field").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("changed")).alias("changes"),
        F.count_distinct(F.when(F.col("changed"), F.col(key))).alias(key_label),
    )


def billing_sequence_breaks(
    erp: DataFrame, key: str = "customer_id", time: str = "extracted_at", landed: str = "landed_at",
    counter: str = "tenure", amount: str = "TotalCharges",
) -> DataFrame:
    """Per calendar month of the later row: consecutive pairs of distinct
    billing rows of a key, and the pairs that break the monthly sequence.

    Rows of a key are ordered by extraction, then landing time, then the other
    columns. A customer's months as a customer (``counter``) and amount billed
    so far (``amount``, parsed leniently) never fall from one extract to the
    next, and one extract holds one row per customer. Breaks point at a key
    shared by several people (the walk-in account), a reused key, or a faulty
    extract: ``same_extract`` (two different rows with the same extraction
    time), ``<counter>_down`` and ``amount_down`` (both values present, amounts
    not NaN), and ``customers`` with any break. Exact copies are removed first.
    """
    rest = [c for c in erp.columns if c not in (key, time, landed)]
    states = erp.filter(F.col(key).isNotNull()).distinct()
    pairs = consecutive_pairs(states, key, [time, landed, *rest])
    now, before = parse_amount(amount), parse_amount("prev_" + amount)
    same = F.col(time) == F.col("prev_" + time)
    counter_down = F.coalesce(F.col(counter) < F.col("prev_" + counter), F.lit(False))
    amount_down = F.coalesce((now < before) & ~F.isnan(now) & ~F.isnan(before), F.lit(False))
    flagged = pairs.select(
        key, F.trunc(F.to_date(F.col(time)), "month").alias("month"),
        same.alias("_same"), counter_down.alias("_counter"), amount_down.alias("_amount"),
    )
    broken = F.col("_same") | F.col("_counter") | F.col("_amount")
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("_same").alias("same_extract"),
        F.count_if("_counter").alias(f"{counter}_down"),
        F.count_if("_amount").alias("amount_down"),
        F.count_distinct(F.when(broken, F.col(key))).alias("customers"),
    )
