"""Persons behind customer keys: keys that belong together, lost keys, and all that is held about someone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers.operators.components import connected_components

FOUND, NO_IDENTIFIER, UNKNOWN, AMBIGUOUS = "found", "no valid identifier", "identifier without a key", "several keys"


def person_groups(holders: Iterable[DataFrame], key: str, identifier: str, shared_keys: Iterable[str] = ()) -> DataFrame:
    """One row per distinct key: the key, ``person_key`` (the smallest key of its group) and
    ``key_count`` (keys in the group).

    Each of ``holders`` has the columns ``key`` and ``identifier``, of one kind of identifier.
    Keys that share a value are linked, and links chain. Null identifiers link nothing, and
    neither do ``shared_keys``, which stand for many people; null keys are left out.

    Every key is linked to the smallest one with the same value, so a value held by n keys
    gives n links. Only keys are stored on the way, no identifiers.
    """
    shared = list(shared_keys)
    pairs = reduce(DataFrame.union, [
        df.select(F.lit(kind).alias("kind"), F.col(key).alias("_key"), F.col(identifier).alias("value"))
        for kind, df in enumerate(holders)
    ]).where("_key is not null").distinct()
    linking = pairs.where(F.col("value").isNotNull() & ~F.col("_key").isin(shared))
    first = linking.groupBy("kind", "value").agg(F.min("_key").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = linking.join(first, ["kind", "value"]).where("_key <> first")
    roots = connected_components(links.select(F.col("_key").alias("a"), F.col("first").alias("b")))
    sizes = roots.groupBy("root").agg(F.count("*").alias("n"))
    grouped = roots.join(sizes, "root").withColumnRenamed("node", "_key")
    return pairs.select("_key").distinct().join(grouped, "_key", "left").select(
        F.col("_key").alias(key),
        F.coalesce("root", "_key").alias("person_key"),
        F.coalesce("n", F.lit(1)).cast("long").alias("key_count"),
    )


def recover_keys(df: DataFrame, key: str, identifier: str) -> DataFrame:
    """``df`` with its missing keys filled in from rows with the same ``identifier``, and
    ``key_recovery``: null if the row had a key, else whether one was found or why not.

    A key is taken only if all rows with that identifier that have a key have the same one. Given keys never
    change, and recovered ones are no evidence for others. The identifier column is dropped.
    """
    known = df.where(F.col(key).isNotNull() & F.col(identifier).isNotNull()).groupBy(F.col(identifier).alias("_id"))
    known = known.agg(F.min(key).alias("_least"), F.max(key).alias("_most"))
    others = [F.col(f"`{c}`") for c in df.columns if c not in (key, identifier)]
    # Only rows that lack a key are joined; those without an identifier can't match and stay out, too.
    asks = F.col(key).isNull() & F.col(identifier).isNotNull()
    found = df.where(asks).join(known, F.col(identifier) == F.col("_id"), "left")
    state = F.when(F.col("_id").isNull(), UNKNOWN).when(F.col("_least") == F.col("_most"), FOUND).otherwise(AMBIGUOUS)
    found = found.select(F.when(state == FOUND, F.col("_least")).alias(key), *others, state.alias("key_recovery"))
    rest = df.where(~asks).select(key, *others, F.when(F.col(key).isNull(), NO_IDENTIFIER).alias("key_recovery"))
    return rest.union(found).select(*[F.col(f"`{c}`") for c in df.columns if c != identifier], "key_recovery")


def held_values(tables: Mapping[str, DataFrame], subjects: DataFrame, key: str, time: str, skip: Iterable[str] = ()) -> DataFrame:
    """All that ``tables`` hold about ``subjects`` (distinct keys): a row per subject, table,
    column and distinct value that is not null, with the rows that have it and the earliest and latest ``time``.

    Text stands in ``value_text``, numbers in ``value_number``. Columns in ``skip`` are left out.
    A subject without any value has one row with the count 0.
    """
    without = {key, time, *skip}
    parts = []
    for name, df in tables.items():
        cells = []
        for f in df.schema.fields:
            if f.name in without:
                continue
            text = isinstance(f.dataType, T.StringType)
            cells.append(F.struct(
                F.lit(f.name).alias("column_name"),
                (F.col(f"`{f.name}`") if text else F.lit(None).cast("string")).alias("value_text"),
                (F.lit(None) if text else F.col(f"`{f.name}`")).cast("double").alias("value_number"),
            ))
        rows = df.join(subjects, key, "left_semi").select(key, F.col(time).alias("_at"), F.explode(F.array(*cells)).alias("_cell"))
        parts.append(rows.select(key, F.lit(name).alias("table_name"), "_cell.*", "_at"))
    values = reduce(DataFrame.unionByName, parts).where("value_text is not null or value_number is not null")
    held = values.groupBy(key, "table_name", "column_name", "value_text", "value_number").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_at").alias(f"first_{time}"), F.max("_at").alias(f"last_{time}")
    )
    columns = [F.coalesce("row_count", F.lit(0)).alias(c) if c == "row_count" else F.col(c) for c in held.columns]
    return subjects.join(held, key, "left").select(*columns)
