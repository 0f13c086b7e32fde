"""Small inputs with expected rows written by hand, for values and settings that are easy to get wrong."""

from collections import Counter

import pytest

from privlayers.functions.cpf import cpf_digits, cpf_valid
from privlayers.operators.joins import silo_join
from privlayers.operators.profiling import layer_reconciliation, silo_key_profile
from privlayers.operators.sampling import inject_nulls
from privlayers.operators.validation import cpf_repair
from privlayers.plans.model_jobs import churn_score_model_job
from privlayers.plans.synthetic_jobs import chaos_silos, synthetic_unique_ids_job
from privlayers.sources.csv import csv_scan, csv_sink
from privlayers.sources.extracts import read_extract
from privlayers.sources.landing import _timestamp
from privlayers.sources.snapshots import SnapshotTable
from privlayers.storage import new_run_root


@pytest.fixture
def conf(spark):
    """Sets configuration values for one test."""
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.set(key, value)


def test_identities_and_blanks_do_not_depend_on_partitions(spark, sf, conf):
    results = []
    for partitions in ("4", "7", "200"):
        conf("spark.sql.shuffle.partitions", partitions)
        erp = chaos_silos(read_extract(spark, sf, "churn_base").repartition(int(partitions) % 13 + 1))["erp"]
        results.append((Counter(map(tuple, synthetic_unique_ids_job(spark, sf).collect())), Counter(map(tuple, erp.collect()))))
    assert results[0] == results[1] == results[2]


def test_blanks_exactly_the_share_and_changes_nothing_else(spark):
    rows = spark.createDataFrame([(i // 2, float(i // 2)) for i in range(1000)], "k int, v double")
    blanked = inject_nulls(rows, "v", 0.03, 1).collect()
    assert sum(r.v is None for r in blanked) == 30
    assert Counter(r.k for r in blanked) == Counter({i: 2 for i in range(500)})
    assert all(r.v in (None, float(r.k)) for r in blanked)


def test_churn_scores_after_a_snapshot_write(spark, sf):
    SnapshotTable(spark, new_run_root(spark, "before_scores")).write(spark.range(3))
    scores = churn_score_model_job(spark, sf, "fixture-salt").collect()
    assert scores and all(0 <= r.churn_score <= 1 for r in scores)


def test_csv_keeps_times_that_a_time_zone_skips(spark, conf):
    conf("spark.sql.session.timeZone", "America/New_York")
    rows = spark.sql("SELECT timestamp_ntz'2025-03-09 02:38:33' AS t, ' a,\"b\"\n' AS s, '' AS e, CAST(NULL AS STRING) AS n")
    path = f"{new_run_root(spark, 'csv_times')}/t"
    csv_sink(rows, path)
    read = csv_scan(spark, path)
    assert read.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert read.collect() == rows.collect()
    csv_sink(rows.where("false"), path)
    assert csv_scan(spark, path).columns == ["t", "s", "e", "n"] and csv_scan(spark, path, rows.schema).count() == 0


def test_cpf_with_a_line_break_or_lost_zeros(spark):
    # Invented numbers with correct check digits.
    rows = spark.createDataFrame([("529.982.247-25",), ("52998224725\n",), ("000.000.001-91",), ("191",), ("",)], "cpf string")
    got = rows.select(cpf_digits("cpf").alias("d"), cpf_valid("cpf").alias("v")).collect()
    assert [tuple(r) for r in got] == [("52998224725", True), (None, False), ("00000000191", True), (None, False), (None, False)]
    repaired = {r.cpf: (r.repair, r.cpf_repaired) for r in cpf_repair(rows, keep=()).collect()}
    assert repaired["191"] == ("leading_zeros", "000.000.001-91") and repaired["52998224725\n"][0] == "unrepairable"


def test_landing_time_has_sixty_seconds(spark):
    rows = spark.createDataFrame([("2025-01-01 10:00:59",), ("2025-01-01 10:00:60",)], "v string")
    assert [r.t is None for r in rows.select(_timestamp(rows.v).alias("t")).collect()] == [False, True]


def test_empty_tables_count_zero_rows(spark):
    empty = spark.createDataFrame([], "k string, c double")
    assert silo_key_profile({"crm": empty}, "k").first()["row_count"] == 0
    assert {r.value for r in layer_reconciliation(empty, empty, "k", "c").collect()} == {0}


def test_purge_deletes_what_an_earlier_purge_left(spark, monkeypatch):
    table = SnapshotTable(spark, new_run_root(spark, "purge"))
    for n in range(3):
        table.write(spark.range(n))
    with monkeypatch.context() as broken:
        broken.setattr("privlayers.storage.delete_made_here", lambda *_: False)
        with pytest.raises(Exception, match="could not be deleted"):
            table.purge(1)
    assert len(table.unused_data()) == 2
    table.purge(1)
    assert table.unused_data() == [] and table.read().count() == 2


def test_join_with_hot_keys_on_both_sides_reads_each_side_once(spark):
    left = spark.createDataFrame([("a" if i % 2 else f"l{i % 50}", i) for i in range(400)] + [(None, 1)], "k string, v int")
    right = spark.createDataFrame([("l2" if i % 3 else f"l{i % 50}", i) for i in range(300)] + [("a", 1), (None, 2)], "k string, w int")
    joined = silo_join(left, right, "k")
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, left.join(right, "k").collect()))
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
