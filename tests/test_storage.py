"""Snapshot tables and CSV files."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.sources.csv import NoCsvFiles, csv_scan, csv_sink
from privlayers.sources.snapshots import SnapshotError, SnapshotTable


def table(spark):
    return SnapshotTable(spark, f"{storage.new_run_root(spark, 'test')}/t")


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_versions_time_travel_diff_rollback_purge(spark):
    t = table(spark)
    with pytest.raises(SnapshotError):
        t.read()
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    assert t.write(a) == 0 and t.write(b) == 1
    assert rows(t.read()) == rows(b) and rows(t.as_of(0)) == rows(a)
    assert rows(t.diff(0, 1)) == Counter({("removed", 1, "x"): 1, ("removed", 2, None): 1, ("added", 3, "y"): 1})
    assert t.rollback(0) == 2 and rows(t.read()) == rows(a) and rows(t.as_of(1)) == rows(b)
    with pytest.raises(SnapshotError):
        t.as_of(7)
    with pytest.raises(SnapshotError):
        t.rollback(7)
    history = t.purge(1)
    assert [tuple(r) for r in history.collect()] == [(2, 3)]
    assert rows(t.read()) == rows(a)
    with pytest.raises(SnapshotError):
        t.as_of(1)


def test_purge_deletes_unreferenced_data(spark):
    t = table(spark)
    t.write(spark.createDataFrame([(1,)], "k int"))
    first = t.loads()[0].data_dir
    t.write(spark.createDataFrame([(2,)], "k int"))
    t.purge(1)
    assert not storage.path_exists(spark, first)
    assert [r.k for r in t.read().collect()] == [2]


def test_stored_digests_take_little_more_than_their_bytes(spark):
    t = table(spark)
    t.write(spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest")).coalesce(1))
    assert storage.folder_bytes(spark, t.loads()[0].data_dir) < 20_000 * 40  # 64 characters for 32 bytes


def test_schema_change_and_failed_load_leave_table_intact(spark):
    t = table(spark)
    t.write(spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(SnapshotError):
        t.write(spark.createDataFrame([(1, 2)], "k int, v int"))
    failing = spark.range(10).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.lit("b")).cast("string").alias("v"),
    )
    with pytest.raises(Exception):
        t.write(failing)
    fresh = SnapshotTable(spark, t.path)
    assert [x.version for x in fresh.loads()] == [0]
    assert len(fresh.unused_data()) == 1, "the failed load's folder is not listed"
    assert [tuple(r) for r in fresh.read().collect()] == [(1, "a")]


def test_csv_round_trip_keeps_odd_text(spark):
    # Invented values with deliberately awkward text.
    data = [(" lead", float("nan"), 1, dt.datetime(2025, 1, 1, 0, 0, 0, 123456)), ("", None, None, None),
            (None, 1.5, 2, None), ('a"b,c', float("inf"), 3, None), ("x\r\ny", -2.0, 4, None), (" ", 2.0, 5, None),
            ("ação", 1e300, 0, dt.datetime(2026, 6, 30, 23, 59, 59))]
    schema = "s string, d double, i int, ts timestamp_ntz"
    df = spark.createDataFrame(data, schema)
    path = f"{storage.new_run_root(spark, 'csv')}/out"
    csv_sink(df.limit(1), path)
    csv_sink(df.repartition(3), path)
    back = csv_scan(spark, path, schema)
    norm = lambda rs: Counter(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in rs)
    assert norm(back.collect()) == norm(df.collect())
    inferred = csv_scan(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["string", "double", "int", "timestamp_ntz"]


def test_csv_scan_without_files_fails(spark):
    empty = tempfile.mkdtemp(prefix="privlayers-empty-")
    with pytest.raises(NoCsvFiles):
        csv_scan(spark, empty)
    with pytest.raises(Exception):
        csv_scan(spark, os.path.join(empty, "missing"))
