"""Profiles and reports over raw extracts and feature tables.

Every report is one or two grouped aggregations with map-side partial
aggregation, so hot keys and shared placeholders collapse before a shuffle,
and multi-column counters are computed in a single scan and unpivoted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers.functions.times import epoch_micros
from privlayers.operators.tables import missing

BLANK_TEXT = r"^[ \t\n\r]*\z"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _unpivot(row: DataFrame, cells: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: every row of ``df`` counted (a partial count per
    task, then one final sum)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, every row counted."""
    return _union([
        row_count(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()
    ])


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, NaN (doubles) and blank text (strings)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}") if is_float else F.lit(0).cast("long").alias(f"x{i}"))
            is_text = isinstance(f.dataType, T.StringType)
            aggs.append(F.count_if(c.rlike(BLANK_TEXT)).alias(f"b{i}") if is_text else F.lit(0).cast("long").alias(f"b{i}"))
        row = df.agg(*aggs)
        parts.append(_unpivot(row, [
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.col("_rows").alias("row_count"), F.col(f"n{i}").alias("null_count"),
                     F.col(f"x{i}").alias("nan_count"), F.col(f"b{i}").alias("blank_count"))
            for i, f in enumerate(df.schema.fields)
        ]))
    return _union(parts)


def category_variants(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], documented: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Per table, category column and distinct raw value (null included): the
    row count and whether the value is one of the documented ones.

    All tables are unpivoted to (table, column, value) cells and counted in a
    single grouped aggregation, so the job has one shuffle of pre-aggregated
    cells however many tables and columns it covers.
    """
    cells = _union([
        df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("value"))
            for c in cols
        ])).alias("c")).select("c.*")
        for name, (df, cols) in tables.items()
    ])
    counted = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    allowed = F.create_map(*[x for c, vs in documented.items() for x in (F.lit(c), F.array(*[F.lit(v) for v in vs]))])
    return counted.select(
        "table_name", "column_name", "value", "row_count",
        F.coalesce(F.array_contains(allowed[F.col("column_name")], F.col("value")), F.lit(False)).alias("documented"),
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null key included as one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def silo_key_profile(silos: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per silo: rows, null keys, distinct keys, repeated keys and the most rows of one key."""
    parts = []
    for name, df in silos.items():
        k = key_counts(df, key)
        present = F.col(key).isNotNull()
        parts.append(k.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(~present, F.col("_rows"))), F.lit(0)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            F.count_if(present & (F.col("_rows") >= 2)).alias("repeated_keys"),
            F.coalesce(F.max(F.when(present, F.col("_rows"))), F.lit(0)).alias("max_rows_per_key"),
        ).select(F.lit(name).alias("silo"), *[F.col(c).cast("long") for c in
                 ("row_count", "null_keys", "distinct_keys", "repeated_keys", "max_rows_per_key")]))
    return _union(parts)


def silo_orphans(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Distinct non-null keys present in exactly one of the two tables, with the side they are in."""
    sides = left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    ).filter(F.col(key).isNotNull())
    seen = sides.groupBy(key).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    return seen.filter(F.col("_l") != F.col("_r")).select(
        key, F.when(F.col("_l") == 1, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side")
    )


def join_fanout(left: DataFrame, right: DataFrame, key: str, top: int = 20) -> DataFrame:
    """Keys in both tables with their row counts and the rows they make in the
    inner join, the ``top`` largest first (ties by key)."""
    lk = left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("crm_rows"))
    rk = right.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("erp_rows"))
    both = lk.join(rk, key).withColumn("joined_rows", F.col("crm_rows") * F.col("erp_rows"))
    return both.orderBy(F.desc("joined_rows"), F.asc(key)).limit(top)


def layer_reconciliation(crm: DataFrame, erp: DataFrame, key: str, required: str) -> DataFrame:
    """Row counts from the raw extracts to Silver and Gold, with the reasons for loss.

    Silver rows are the sum over keys of CRM rows times charged billing rows,
    computed from per-key counts without running the join itself.
    """
    ck = crm.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    charged = ~missing(erp, required)
    ek = erp.groupBy(key).agg(F.count(F.lit(1)).alias("_e"), F.count_if(charged).alias("_ec"),
                              F.count_if(~charged).alias("_em"))
    k = ck.join(ek, key, "full_outer").select(
        key, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("_c", "_e", "_ec", "_em")]
    )
    present = F.col(key).isNotNull()
    row = k.agg(
        F.sum("_c").alias("crm_rows"),
        F.sum("_e").alias("erp_rows"),
        F.sum(F.when(~present, F.col("_c")).otherwise(0)).alias("crm_null_keys"),
        F.sum(F.when(~present, F.col("_e")).otherwise(0)).alias("erp_null_keys"),
        F.sum("_em").alias("erp_missing_charge"),
        F.count_if(present & (F.col("_c") > 0) & (F.col("_ec") == 0)).alias("keys_crm_only"),
        F.count_if(present & (F.col("_c") == 0) & (F.col("_ec") > 0)).alias("keys_erp_only"),
        F.sum(F.when(present, F.col("_c") * F.col("_ec")).otherwise(0)).alias("silver_rows"),
    ).withColumn("gold_rows", F.col("silver_rows"))
    names = ["crm_rows", "erp_rows", "crm_null_keys", "erp_null_keys", "erp_missing_charge",
             "keys_crm_only", "keys_erp_only", "silver_rows", "gold_rows"]
    return _unpivot(row, [F.struct(F.lit(n).alias("metric"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("value"))
                           for n in names])


def delay_micros(df: DataFrame, start: str, end: str) -> Column:
    """``end - start`` in microseconds, independent of the session time zone."""
    return epoch_micros(end, df.schema[end].dataType) - epoch_micros(start, df.schema[start].dataType)


def late_rows_report(df: DataFrame, extracted: str, landed: str, allowed_seconds: int) -> DataFrame:
    """Per calendar month of extraction: rows, rows landed later than allowed,
    and the largest delay in hours."""
    delay = delay_micros(df, extracted, landed)
    return df.groupBy(F.trunc(F.to_date(F.col(extracted)), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > F.lit(allowed_seconds * 1_000_000)).alias("late_rows"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def small_groups(df: DataFrame, quasi_identifiers: Sequence[str], key: str, k: int) -> DataFrame:
    """Groups of the quasi-identifiers with fewer than ``k`` distinct keys.

    Counted in two steps (per group and key, then per group); null is a value.
    """
    per_key = df.groupBy(*quasi_identifiers, key).agg(F.count(F.lit(1)).alias("_rows"))
    groups = per_key.groupBy(*quasi_identifiers).agg(
        F.count(key).alias("customers"), F.sum("_rows").cast("long").alias("row_count")
    )
    return groups.filter(F.col("customers") < k)


def approx_distinct(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per table and column (HyperLogLog++).

    With relative standard deviation ``rsd`` = 1%, an error above 5% is a
    five-sigma event; one scan per table, a fixed-size sketch per column.
    """
    parts = []
    for name, (df, cols) in tables.items():
        row = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"e{i}") for i, c in enumerate(cols)])
        parts.append(_unpivot(row, [
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"e{i}").cast("double").alias("estimate"))
            for i, c in enumerate(cols)
        ]))
    return _union(parts)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: rows, nulls, mean, min and max over non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count_if(v.isNull()).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _unpivot(row, [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                 F.col(f"n{i}").alias("null_count"), F.col(f"a{i}").alias("mean"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(columns)
    ])


def summary_drift(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: rows, nulls and mean before and after, and the change of the mean."""
    b = numeric_summary(before, columns).select(
        "column_name", F.col("row_count").alias("rows_before"), F.col("null_count").alias("nulls_before"),
        F.col("mean").alias("mean_before"))
    a = numeric_summary(after, columns).select(
        "column_name", F.col("row_count").alias("rows_after"), F.col("null_count").alias("nulls_after"),
        F.col("mean").alias("mean_after"))
    # One row per column on each side.
    return b.join(a, "column_name").withColumn("mean_change", F.col("mean_after") - F.col("mean_before"))
