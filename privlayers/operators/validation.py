"""Checks of raw identifiers before Silver, and scans of protected tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers.functions.amounts import parse_amount
from privlayers.functions.cpf import cpf_digits, cpf_repair_kind, cpf_valid, format_digits
from privlayers.functions.privacy import check_salt, salted_hash
from privlayers.functions.shapes import LEAK_PATTERNS, email_ok, phone_ok


def cpf_validate(df: DataFrame, column: str = "cpf", keep: Iterable[str] = ("customer_id",)) -> DataFrame:
    """Kept columns, the CPF unchanged, its eleven digits and whether it is valid."""
    d = f"{column}_digits"
    staged = df.select(*keep, column, cpf_digits(column).alias(d))
    return staged.select("*", cpf_valid(column, d).alias(f"{column}_valid"))


def pii_shape_check(df: DataFrame, email: str = "email_pessoal", phone: str = "telefone") -> DataFrame:
    """``df`` with ``email_ok``, ``phone_ok`` and ``quarantined`` (a check is false)."""
    e, p = email_ok(email), phone_ok(phone)
    bad = (F.coalesce(~e, F.lit(False))) | (F.coalesce(~p, F.lit(False)))
    return df.select("*", e.alias("email_ok"), p.alias("phone_ok"), bad.alias("quarantined"))


def billing_row_check(df: DataFrame) -> DataFrame:
    """``df`` with ``key_ok``, ``charge_ok``, ``total_ok``, ``cpf_ok`` and
    ``quarantined``: rows the protected join would lose (no key or no charge).
    ``total_ok`` and ``cpf_ok`` only inform."""
    charge = F.col("MonthlyCharges")
    total = parse_amount("TotalCharges")
    blank_new = (F.col("TotalCharges") == " ") & (F.col("tenure") == 0)
    key_ok = F.col("customer_id").isNotNull()
    charge_ok = charge.isNotNull() & ~F.isnan(charge)
    staged = df.select("*", cpf_digits("cpf").alias("_cpf_digits"), total.alias("_total"))
    t = F.col("_total")
    finite = t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    return staged.select(
        *[F.col(f"`{c}`") for c in df.columns],
        key_ok.alias("key_ok"),
        charge_ok.alias("charge_ok"),
        F.coalesce(finite | blank_new, F.lit(False)).alias("total_ok"),
        cpf_valid("cpf", "_cpf_digits").alias("cpf_ok"),
        (~key_ok | ~charge_ok).alias("quarantined"),
    )


def shared_identifiers(
    sources: Mapping[str, tuple[DataFrame, str]], key: str, salt: str
) -> DataFrame:
    """Identifier values held by two or more distinct keys, shown only as salted digests.

    ``sources`` maps a kind to (table, column). Null and empty values are
    ignored. Counted in two grouped steps (per value and key, then per value),
    so placeholders shared by many rows collapse map-side before each shuffle.
    """
    check_salt(salt)
    parts = [
        df.select(F.lit(kind).alias("kind"), F.col(col).alias("value"), F.col(key).alias("_k"))
        for kind, (df, col) in sources.items()
    ]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    ids = ids.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    per_key = ids.groupBy("kind", "value", "_k").agg(F.count(F.lit(1)).alias("_rows"))
    per_value = per_key.groupBy("kind", "value").agg(
        F.count("_k").alias("customers"), F.sum("_rows").alias("row_count")
    ).filter(F.col("customers") >= 2)
    return per_value.select(
        "kind", salted_hash("value", salt, "value_hash"), "customers", F.col("row_count").cast("long")
    )


def pii_leak_scan(df: DataFrame, patterns: Mapping[str, str] = LEAK_PATTERNS) -> DataFrame:
    """For every text column and pattern, the rows whose value contains it.

    One scan and one aggregation compute all counters; the result is unpivoted.
    The counters run in the input's own partitions: Silver comes from a join,
    whose output is already spread over tasks.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [
        F.count_if(F.col(f"`{c}`").rlike(p)).alias(f"{i}:{name}")
        for i, c in enumerate(text) for name, p in patterns.items()
    ]
    counts = df.agg(*aggs)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("pattern"),
                 F.col(f"`{i}:{name}`").cast("long").alias("matching_rows"))
        for i, c in enumerate(text) for name in patterns
    ]
    return counts.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def shared_pseudonyms(protected: DataFrame, column: str, key: str) -> DataFrame:
    """Pseudonyms (hashed identifiers) held by two or more distinct keys.

    Equal raw values hash to equal digests, so a placeholder CPF shared by
    many customers makes unrelated customers linkable through the protected
    table. Counted per (digest, key) first, then per digest.
    """
    per_key = protected.filter(F.col(column).isNotNull() & F.col(key).isNotNull()).groupBy(column, key).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_key.groupBy(column).agg(
        F.count(key).alias("customers"), F.sum("_rows").cast("long").alias("silver_rows")
    ).filter(F.col("customers") >= 2)


def cpf_repair(df: DataFrame, column: str = "cpf", keep: Iterable[str] = ("customer_id",)) -> DataFrame:
    """Kept columns, the CPF, its repair kind and the repaired CPF.

    ``cpf_repaired`` is the valid CPF as ddd.ddd.ddd-dd when the value is
    valid or a repair makes it valid (punctuation, spaces, lost leading
    zeros); null otherwise. Placeholders are never repaired.
    """
    stripped = F.translate(F.col(column), ".- ", "")
    staged = df.select(*keep, column, stripped.alias("_s")).withColumn(
        "_p", F.when(F.col("_s").rlike(r"^[0-9]{1,10}\z"), F.lpad(F.col("_s"), 11, "0"))
    )
    kind = cpf_repair_kind(column, "_s", "_p")
    staged = staged.withColumn("repair", kind)
    repaired = (
        F.when(F.col("repair").isin("valid", "unpunctuated", "reformatted"), format_digits("_s"))
        .when(F.col("repair") == "leading_zeros", format_digits("_p"))
    )
    return staged.select(*keep, column, "repair", repaired.alias("cpf_repaired"))


def repair_summary(repaired: DataFrame, column: str = "cpf") -> DataFrame:
    """Rows and distinct raw values per repair kind."""
    return repaired.groupBy("repair").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(column).alias("distinct_values")
    )
