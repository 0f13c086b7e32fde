"""Privacy audit of a protected table against the raw extracts it came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers.functions.shapes import HASH_SHAPE, MASKED_EMAIL_SHAPE, MASKED_PHONE_SHAPE
from privlayers.plans.policy import HASH, MASK_EMAIL, MASK_PHONE, ProtectionPolicy

_SHAPES = {HASH: HASH_SHAPE, MASK_EMAIL: MASKED_EMAIL_SHAPE, MASK_PHONE: MASKED_PHONE_SHAPE}


def audit_preview(df: DataFrame, key: str, columns: list[str], n: int = 3) -> DataFrame:
    """The key and the given columns of the first ``n`` rows in sorted order
    (ascending, nulls first, text by UTF-8 bytes); values are never shortened.
    A top-n sort: each task keeps its n best rows before they are merged."""
    cols = [key, *columns]
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def privacy_audit(
    silver: DataFrame, raw: dict[str, DataFrame], policy: ProtectionPolicy
) -> DataFrame:
    """One row per check: ``check_name, checked, violations, passed``.

    * ``raw_pii_columns``: raw personal-data columns still in the table.
    * ``<output>_shape``: non-null protected values not of the masked shape.
    * ``<output>_raw``: protected values equal to the raw value of some raw
      row with the same key.

    ``raw`` maps each raw column name to a DataFrame holding the key and that
    column. No raw value appears in the result. Silver is read once: its
    protected values become (column, key, value) rows counted per distinct
    triple, so the walk-in key and shared placeholders collapse map-side;
    they meet the distinct raw triples in one left join, and one grouped
    aggregate yields every count.
    """
    key = policy.key
    rules = policy.protected
    present = [c for c in policy.raw_columns if c in silver.columns]
    cells = F.explode(F.array(*[
        F.struct(F.lit(r.output).alias("_c"), F.col(r.output).alias("_v")) for r in rules
    ])).alias("cell")
    triples = (
        silver.select(F.col(key), cells)
        .select(key, "cell._c", "cell._v")
        .filter(F.col("_v").isNotNull())
        .groupBy(key, "_c", "_v").count()
    )
    originals = reduce(DataFrame.unionByName, [
        raw[r.source].select(F.col(key), F.lit(r.output).alias("_c"), F.col(r.source).alias("_v"))
        for r in rules
    ]).filter(F.col(key).isNotNull() & F.col("_v").isNotNull()).distinct().withColumn("_raw", F.lit(True))
    matched = triples.join(originals, [key, "_c", "_v"], "left")
    shape = F.coalesce(*[F.when(F.col("_c") == r.output, F.col("_v").rlike(_SHAPES[r.action])) for r in rules])
    per_column = matched.groupBy("_c").agg(
        F.sum("count").alias("checked"),
        F.sum(F.when(~shape, F.col("count")).otherwise(0)).alias("shape_bad"),
        F.sum(F.when(F.col("_raw"), F.col("count")).otherwise(0)).alias("raw_bad"),
    )
    # Columns without any non-null value still get their rows, with zeros.
    names = silver.sparkSession.createDataFrame([(r.output,) for r in rules], "_c string")
    per_column = names.join(per_column, "_c", "left").select(
        "_c", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("checked", "shape_bad", "raw_bad")]
    )
    rows = per_column.select(F.explode(F.array(
        F.struct(F.concat(F.col("_c"), F.lit("_shape")).alias("check_name"), "checked",
                 F.col("shape_bad").alias("violations")),
        F.struct(F.concat(F.col("_c"), F.lit("_raw")).alias("check_name"), "checked",
                 F.col("raw_bad").alias("violations")),
    )).alias("r")).select("r.*")
    columns_row = silver.sparkSession.createDataFrame(
        [("raw_pii_columns", len(policy.raw_columns), len(present))],
        "check_name string, checked long, violations long",
    )
    result = columns_row.unionByName(rows)
    return result.select("check_name", "checked", "violations", (F.col("violations") == 0).alias("passed"))


def linkability(protected: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per protected column: how well its values still single out a customer.

    Hashing keeps equal inputs equal, and masks keep most of the value (the
    e-mail's first letter and domain, all but four phone digits), so a
    protected value held by one customer links that customer across tables.
    Columns: ``column_name``, ``row_count`` (rows with a value and a key),
    ``customers`` (distinct keys with a value), ``distinct_values``,
    ``single_customer_values`` (values held by exactly one customer) and
    ``largest_group`` (most customers sharing one value).

    Counted per (column, value, key) first, so the rows of a hot key or a
    shared placeholder collapse map-side; every later step sees one row per
    value or per key.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("_v")) for c in columns
    ])).alias("cell")
    per_key = (
        protected.select(key, cells).select(key, "cell.column_name", "cell._v")
        .filter(F.col(key).isNotNull() & F.col("_v").isNotNull())
        .groupBy("column_name", "_v", key).agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_value = per_key.groupBy("column_name", "_v").agg(
        F.count(F.lit(1)).alias("_customers"), F.sum("_rows").alias("_rows")
    )
    values = per_value.groupBy("column_name").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("_customers") == 1).alias("single_customer_values"),
        F.max("_customers").alias("largest_group"),
    )
    keys = per_key.select("column_name", key).distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("customers")
    )
    # Columns without any value still get a row, with zeros.
    names = protected.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    joined = names.join(values, "column_name", "left").join(keys, "column_name", "left")
    counts = ("row_count", "customers", "distinct_values", "single_customer_values", "largest_group")
    return joined.select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
