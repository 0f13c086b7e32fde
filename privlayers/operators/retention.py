"""What stored versions still hold: raw personal data by age, and customers to erase."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.operators.profiling import BLANK_TEXT
from privlayers.sources.snapshots import SnapshotError, SnapshotTable


def retention_report(tables: Mapping[str, SnapshotTable], personal: Mapping[str, str]) -> DataFrame:
    """One row per live version of each table: when it was loaded, its age in days at the
    latest load of all tables, its rows, and per entry of ``personal`` (output column to raw
    column) the rows with a value that is not blank; 0 if the table lacks the column.

    ``purge_from`` is the time from which a newer version replaced one that holds such values;
    it is null for the current version and for versions without any. The versions of a table
    are read in one scan of those columns and counted per data folder. Tables without a version have no rows.
    """
    latest = max((x.loaded_at for t in tables.values() for x in t.loads()), default=None)
    parts = []
    for name, table in tables.items():
        loads = table.loads()
        listed = [
            (name, x.version, x.loaded_at, (latest - x.loaded_at).days, x.row_count, x.data_dir.rsplit("/", 1)[-1],
             after.loaded_at if after else None)
            for x, after in zip(loads, [*loads[1:], None])
        ]
        versions = table.spark.createDataFrame(
            listed, "table_name string, version bigint, loaded_at timestamp_ntz, age_days bigint, "
                    "row_count bigint, data_dir string, replaced_at timestamp_ntz")
        held = {out: raw for out, raw in personal.items() if loads and raw in table.read().columns}
        if held:
            filled = [F.count_if(~F.col(raw).rlike(BLANK_TEXT)).alias(out) for out, raw in held.items()]
            counts = table.all_versions(list(held.values())).groupBy("data_dir").agg(*filled)
            versions = versions.join(counts, "data_dir", "left")
        found = [F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out) if out in held else F.lit(0).cast("long").alias(out)
                 for out in personal]
        parts.append(versions.select("table_name", "version", "loaded_at", "age_days", "row_count", *found, "replaced_at"))
    report = reduce(DataFrame.unionByName, parts)
    any_held = reduce(lambda a, b: a | b, [F.col(out) > 0 for out in personal])
    return report.withColumn("purge_from", F.when(any_held, F.col("replaced_at"))).drop("replaced_at")


def erase_keys(tables: Mapping[str, SnapshotTable], requests: DataFrame, key: str, requested_at: str) -> DataFrame:
    """Remove every row of the requested keys from all versions of ``tables``.

    Each table that holds such a row gets a new version without them; older versions that hold
    one are then removed with their data. Rows with a null key stay. Running it again changes
    nothing, so a run that stopped midway is simply repeated.

    The library deletes no folders that another process wrote. While such a folder may still
    hold erased rows, ``SnapshotError`` names it: its owner deletes it and runs this again.

    Returns one row per requested key: the key, ``first_requested_at`` and, named as in
    ``tables``, the rows removed from each table's current version. The report is stored
    with the session's checkpoints, as its source is gone afterwards.
    """
    storage.ensure_checkpoint_dir(requests.sparkSession)
    asked = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(requested_at).alias("first_requested_at"))
    keys = asked.select(key)
    per_table = [
        table.read().groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).select(key, F.lit(name).alias("_table"), "_rows")
        for name, table in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, per_table).groupBy(key).agg(
        *[F.sum(F.when(F.col("_table") == name, F.col("_rows"))).alias(name) for name in tables]
    )
    report = asked.join(counts, key, "left").select(
        key, "first_requested_at", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in tables]
    ).checkpoint()
    removed = report.agg(*[F.sum(name).alias(name) for name in tables]).first()
    for name, table in tables.items():
        if removed[name]:
            table.write(table.read().join(keys, key, "left_anti"))
    remove_versions_with(tables.values(), keys, key)
    return report


def remove_versions_with(tables: Iterable[SnapshotTable], values: DataFrame, column: str) -> None:
    """Remove all versions with a row whose ``column`` is among ``values``, and their data. The
    current version must hold none. ``SnapshotError`` names folders that another process wrote."""
    left = []
    for table in tables:
        holding = table.all_versions([column]).join(values, column, "left_semi").select("data_dir").distinct()
        found = {r.data_dir for r in holding.collect()}
        table.remove([x.version for x in table.loads() if x.data_dir.rsplit("/", 1)[-1] in found])
        left += table.unused_data()
    if left:
        raise SnapshotError(f"removed rows may remain in folders that another process wrote; delete them: {left}")
