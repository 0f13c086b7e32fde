"""Merges, changes and streams that touch only the stored partitions of a batch's customers."""

import glob
import os
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers.operators.joins import key_partition, silo_join
from privlayers.plans import layers
from privlayers.plans.changes import ChangedLayers
from privlayers.plans.current import CurrentSilver
from privlayers.plans.history_jobs import CustomerHistory, gold_point_in_time_job
from privlayers.plans.layers import BRONZE, GOLD, GOLD_TABLE, SILVER, SILVER_TABLE, gold_features, layer_table, silver_protect
from privlayers.sources.extracts import read_extract
from privlayers.sources.keyed import KeyedTable
from privlayers.sources.snapshots import SnapshotTable
from privlayers.storage import new_run_root
from privlayers.streaming.layers import stream_layers

SALT = "fixture-salt"


def rows(df):
    return Counter(map(str, df.collect()))


def files(table):
    return set(glob.glob(f"{table.path.removeprefix('file:')}/buckets=*/_bucket=*/*.parquet"))


@pytest.fixture(scope="module")
def silos(spark, data_dir):
    return [read_extract(spark, f"{data_dir}/odd", name) for name in ("crm_customers", "erp_billing")]


def test_rows_are_replaced_by_key(spark):
    table = KeyedTable(spark, f"{new_run_root(spark, 'test')}/t", "k")
    frame = lambda data: spark.createDataFrame(data, "k string, v int")
    data = frame([(f"k{i}", i) for i in range(40)] + [(None, 40)])
    table.replace(data, data.select("k").distinct())
    before = files(table)
    table.replace(frame([("k7", 70), ("k7", 71)]), frame([("k7", 0)]))
    assert len(before - files(table)) == 1
    assert rows(table.rows_of(frame([("k7", 0), ("other", 0)]))) == rows(frame([("k7", 70), ("k7", 71)]))
    assert table.read().count() == 42
    # Taking all rows away leaves no stale partition.
    table.replace(data.limit(0), table.read().where("k IS NOT NULL").select("k").distinct())
    assert rows(table.read()) == rows(frame([(None, 40)]))


def test_partitions_follow_the_size_of_the_table(spark):
    table = KeyedTable(spark, f"{new_run_root(spark, 'test')}/t", "k", bucket_bytes=3000)
    data = spark.range(20_000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    table.replace(data, data.select("k"))
    assert rows(table.read()) == rows(data) and table.unused_data() == []
    before = files(table)
    few = data.where("k % 1000 = 0")
    table.replace(few, few.select("k"))
    # 20 keys of 20,000 rewrite a small part of the table.
    assert 0 < len(before - files(table)) <= 20 < len(before) / 10
    assert rows(table.read()) == rows(data)


def test_a_large_new_table_is_written_once_and_a_grown_one_divided(spark, monkeypatch):
    data = spark.range(20_000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    divided, divide = [], KeyedTable._divide
    monkeypatch.setattr(KeyedTable, "_divide", lambda self, *a: (divided.append(self.path), divide(self, *a)))
    root = new_run_root(spark, "test")
    large, grown = (KeyedTable(spark, f"{root}/{name}", "k", bucket_bytes=30_000) for name in ("large", "grown"))
    large.replace(data, data.select("k"))
    assert divided == []
    for rows_now in (data.where("k < 10"), data):
        grown.replace(rows_now, rows_now.select("k"))
    assert divided == [grown.path]
    assert rows(large.read()) == rows(grown.read()) == rows(data)


def test_repeated_stream_batches_are_added_once(spark):
    table = SnapshotTable(spark, f"{new_run_root(spark, 'test')}/t")
    for batch in (0, 1, 1, 0, 2, 3):
        table.append(spark.createDataFrame([(batch,)] * (batch < 3), "v int"), batch)
    SnapshotTable(spark, table.path).append(spark.createDataFrame([(2,)], "v int"), 2)
    assert sorted(r.v for r in table.read().collect()) == [0, 1, 2] and len(table.loads()) == 1
    table.write(spark.createDataFrame([(9,)], "v int"))
    assert [r.v for r in table.read().collect()] == [9] and table.as_of(0).count() == 3


def test_current_silver_in_any_order(spark, silos):
    parts = [[df.where(f"month(extracted_at) % 2 = {m}") for df in silos] for m in (0, 1)]
    merged = []
    for batches in ([silos], [parts[1], parts[0], parts[1]]):
        current = CurrentSilver(spark, new_run_root(spark, "test"), SALT)
        for batch in batches:
            result = current.merge(*batch)
        merged.append(rows(result))
    assert merged[0] == merged[1] and merged[0]
    # The extracts of one customer again: nothing changes, and one partition per table is new.
    tables = (current.crm_state, current.erp_state, current.silver)
    one, before = result.first().customer_id, [files(t) for t in tables]
    again = current.merge(*[df.where(df.customer_id == one) for df in silos])
    assert rows(again) == merged[0]
    assert [len(old - files(t)) for t, old in zip(tables, before)] == [1, 1, 1]


def test_history_of_one_customer_touches_one_partition(spark, silos):
    history = CustomerHistory(spark, new_run_root(spark, "test"))
    whole = history.merge(silos[0])
    expected, one, before = rows(whole), whole.first().customer_id, files(history.periods)
    again = history.merge(silos[0].where(silos[0].customer_id == one))
    assert rows(again) == expected and len(before - files(history.periods)) == 1


def test_layer_stream_equals_batch_layers(spark, silos):
    root = new_run_root(spark, "test")
    early, late = ([df.where(f"month(extracted_at) % 2 = {m}") for df in silos] for m in (0, 1))
    nothing = [df.limit(0) for df in silos]
    # CRM rows alone, then billing rows alone, then both.
    for n, (crm, erp) in enumerate([(early[0], nothing[1]), (nothing[0], early[1]), (late[0], late[1])]):
        crm.write.parquet(f"{root}/crm/{n}")
        erp.write.parquet(f"{root}/erp/{n}")
        for query in stream_layers(spark, f"{root}/crm/*", f"{root}/erp/*", root, f"{root}/progress", SALT):
            query.awaitTermination()
    assert not glob.glob(f"{root}/progress/**/state", recursive=True)
    silver = silver_protect(*silos, SALT)
    assert rows(layer_table(spark, root, SILVER, SILVER_TABLE).read()) == rows(silver)
    assert rows(layer_table(spark, root, GOLD, GOLD_TABLE).read()) == rows(gold_features(silver))
    for name, df in zip(("crm_customers", "erp_billing"), silos):
        assert rows(layer_table(spark, root, BRONZE, name).read()) == rows(df)


# Made-up customers: a corrected one, one with two CRM rows of one extract, a deleted one, and rows without a key.
CRM = [("a", 1, "Yes"), ("a", 3, "No"), ("b", 2, "No"), ("b", 2, "No"), ("c", 1, "Yes"), (None, 1, "No"), ("c", 4, "No")]
ERP = [("a", 1, 10.0), ("a", 2, 20.0), ("a", 2, 20.0), ("b", 1, None), ("b", 3, 5.0), ("c", 2, 7.0), ("c", 4, 8.0), (None, 2, 1.0)]
REQUESTS = [("c", 3), (None, 1), ("unknown", 2)]


def extracts(spark, silos):
    """The made-up customers with all columns of the extracts."""
    out = []
    for df, data, column in zip(silos, (CRM, ERP), ("Churn", "MonthlyCharges")):
        few = spark.createDataFrame(data, f"customer_id string, day int, value {df.schema[column].dataType.simpleString()}")
        given = {"customer_id": F.col("customer_id"), column: F.col("value")}
        when = F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
        given |= {c: when for c in ("extracted_at", "landed_at")}
        other = lambda f: F.lit("1" if f.dataType.simpleString() == "string" else 1).cast(f.dataType)
        out.append(few.select("day", *[given.get(f.name, other(f)).alias(f.name) for f in df.schema]))
    return out


@pytest.mark.parametrize("order", [[1, 2, 3, 4], [4, 3, 2, 1], [2, 2, 4, 1, 3, 3]])
def test_changed_layers_equal_a_rebuild_after_each_batch(spark, silos, order):
    crm, erp = extracts(spark, silos)
    requests = spark.createDataFrame(REQUESTS, "customer_id string, day int")
    live, seen = ChangedLayers(spark, new_run_root(spark, "test"), SALT), set()
    for day in order:
        seen.add(day)
        live.apply(day, *[df.where(df.day == day).drop("day") for df in (crm, erp, requests)])
        asked = {k for k, d in REQUESTS if d in seen}
        newest = {}
        for key, at, _ in CRM:
            if at in seen and key:
                newest[key] = max(at, newest.get(key, 0))
        kept = [crm.where((crm.customer_id == k) & (crm.day == at)) for k, at in newest.items() if k not in asked]
        kept = reduce(DataFrame.union, kept, crm.limit(0))
        silver = silver_protect(kept, erp.where(erp.day.isin(*seen)), SALT)
        assert rows(live.silver.read()) == rows(silver), day
        assert rows(live.gold.read()) == rows(gold_features(silver)), day


def test_leaky_silver_is_not_published(spark, silos):
    root = new_run_root(spark, "test")
    crm, erp = silos
    raw = {"cpf": erp, "email_pessoal": crm, "telefone": crm}
    clean = silver_protect(crm.where("email_pessoal LIKE '_%@example.com' AND telefone RLIKE '[0-9]{4}$'"), erp, SALT).limit(50)
    silver, gold = (layer_table(spark, root, *at) for at in ((SILVER, SILVER_TABLE), (GOLD, GOLD_TABLE)))
    leaky = clean.withColumn("email_mascarado", F.lit("ana@example.org"))
    with pytest.raises(layers.AuditFailed, match="email_mascarado_shape"):
        layers.publish_layers(spark, leaky, raw, root)
    assert silver.loads() == [] and silver.unused_data() == []
    layers.publish_layers(spark, clean, raw, root)
    for table in (silver, gold):
        table.refresh()
    before = rows(silver.read()), rows(gold.read())
    with pytest.raises(layers.AuditFailed):
        layers.publish_layers(spark, leaky, raw, root)
    for table in (silver, gold):
        table.refresh()
    assert (rows(silver.read()), rows(gold.read())) == before


def test_stored_steps_hold_no_raw_contacts(spark, data_dir):
    before = set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/**/part-*", recursive=True))
    gold_point_in_time_job(spark, f"{data_dir}/odd", SALT).collect()
    after = set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/**/part-*", recursive=True)) - before
    emails = [r[0].encode() for r in read_extract(spark, f"{data_dir}/odd", "crm_customers")
              .where("email_pessoal RLIKE '^[A-Za-z0-9._]{6,}@'").select("email_pessoal").distinct().collect()]
    stored = b"".join(open(f, "rb").read() for f in after if os.path.getsize(f))
    assert after and emails and not any(e in stored for e in emails)


def test_a_batch_that_stopped_is_made_good_and_a_finished_one_passed_over(spark, silos, monkeypatch):
    crm, erp = (df.drop("day") for df in extracts(spark, silos))
    requests = spark.createDataFrame(REQUESTS, "customer_id string, day int")
    live = ChangedLayers(spark, new_run_root(spark, "test"), SALT)
    with monkeypatch.context() as broken:
        broken.setattr("privlayers.plans.changes.gold_features", lambda silver: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            live.apply(1, crm, erp, requests)
    live.apply(1, crm, erp, requests)
    gold, before = rows(live.gold.read()), [files(t) for t in (live.crm, live.erp, live.silver, live.gold)]
    # Customer a: three billing rows and the newer CRM row; b: one charged billing row and two equal CRM rows.
    assert sum(gold.values()) == 5
    live.apply(1, crm, erp, requests)
    assert before == [files(t) for t in (live.crm, live.erp, live.silver, live.gold)]


def test_joined_rows_lie_by_partition_but_for_hot_keys(spark):
    left = spark.range(400).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("a"))
    right = left.select("k", F.col("k").alias("b")).union(spark.range(4000).select(F.lit("7"), F.col("id").cast("string")))
    joined = silo_join(left, right, "k", partitions=16)
    places = joined.withColumn("task", F.spark_partition_id()).groupBy(key_partition("k", 16).alias("part"), (F.col("k") == "7").alias("hot"))
    tasks = {(r.part, r.hot): r.n for r in places.agg(F.countDistinct("task").alias("n")).collect()}
    assert {n for (_, hot), n in tasks.items() if not hot} == {1} and max(tasks.values()) > 1
    assert rows(joined) == rows(silo_join(left, right, "k"))
