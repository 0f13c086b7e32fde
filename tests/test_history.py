"""History, release, retention and erasure on small invented rows, and against SQL."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from compare import assert_same

from privlayers.operators.history import _of_continued_keys, latest_known
from privlayers.operators.release import k_anonymous
from privlayers.operators.retention import erase_keys, retention_report
from privlayers.plans import cleaning_jobs as cj
from privlayers.plans import history_jobs as hj
from privlayers.sources.extracts import read_extract
from privlayers.sources.snapshots import SnapshotError, SnapshotTable
from privlayers.storage import new_run_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (hj.silver_customer_history_job, hj.CUSTOMER_HISTORY_SQL),
    (hj.gold_point_in_time_job, hj.GOLD_POINT_IN_TIME_SQL),
    (hj.gold_k_anonymous_release_job, hj.K_ANONYMOUS_RELEASE_SQL),
    (hj.customer_erasure_job, hj.CUSTOMER_ERASURE_SQL),
    (cj.clean_silver_refresh_job, cj.CLEAN_SILVER_SQL),
])
def test_jobs_match_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)


def test_latest_known_fact_of_a_key_that_fills_many_partitions(spark):
    draw = random.Random(1)
    facts = [(draw.choice("aaaaab"), draw.randrange(300), draw.randrange(40), draw.randrange(5)) for _ in range(600)]
    rows = [(draw.choice("aaaaabc"), draw.randrange(300), n) for n in range(400)] + [(None, 5, 400), ("b", None, 401)]
    got = latest_known(
        spark.createDataFrame(rows, "k string, at int, n int"),
        spark.createDataFrame([*facts, (None, 0, 0, 0)], "k string, landed int, made int, v int"),
        "k", "at", "landed", ["made"],
    )
    expected = {}
    for k, at, n in rows:
        known = [f for f in facts if f[0] == k and at is not None and f[1] <= at]
        if known:
            expected[n] = min(known, key=lambda f: (-f[2], f))
    assert {r.n: tuple(r.fact) for r in got.collect()} == expected


def test_only_keys_that_may_go_on_in_the_next_partition_are_carried_over(spark):
    placed = [(0, "a"), (0, "b"), (0, "c"), (1, "c"), (2, "c"), (2, "d"), (2, "e")]
    kept = _of_continued_keys(spark.createDataFrame(placed, "_part int, _k string"))
    assert sorted((r["_part"], r["_k"]) for r in kept.collect()) == [(0, "c"), (1, "c"), (2, "c"), (2, "e")]


def test_history_is_the_same_for_batches_in_any_order(spark, data_dir):
    crm = read_extract(spark, os.path.join(data_dir, "sf0.001"), "crm_customers")
    months = [crm.where(f"month(extracted_at) % 3 = {m}") for m in range(3)]
    results = []
    for order in ((0, 1, 2), (2, 0, 1, 0)):
        history = hj.CustomerHistory(spark, new_run_root(spark, "history"))
        for m in order:
            periods = history.merge(months[m])
        results.append(Counter(map(tuple, periods.collect())))
    assert results[0] == results[1]


def test_release_blanks_no_more_traits_than_needed(spark):
    rows = [("x", 1)] * 3 + [("y", 1), ("y", 2), ("y", None)] + [("z", 1), (None, 2), (None, 2)] + [("w", 9)]
    got = k_anonymous(spark.createDataFrame(rows, "a string, b int"), ["a", "b"], ["b", "a"], 3)
    assert Counter(map(tuple, got.collect())) == Counter({("x", 1, 0): 3, ("y", None, 1): 3, (None, None, 2): 4})
    withheld = k_anonymous(spark.createDataFrame(rows[:2], "a string, b int"), ["a", "b"], ["b", "a"], 3)
    assert withheld.count() == 0


def test_retention_report_and_erasure_cover_old_versions(spark):
    table = SnapshotTable(spark, f"{new_run_root(spark, 'erasure')}/t")
    days = [dt.datetime(2025, 1, d) for d in (1, 4, 9)]
    table.write(spark.createDataFrame([("a", "1"), ("b", " ")], "k string, cpf string"), days[0])
    table.write(spark.createDataFrame([("b", None)], "k string, cpf string"), days[1])
    table.write(spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), (None, "4")], "k string, cpf string"), days[2])
    report = retention_report({"t": table}, {"cpf_rows": "cpf", "phone_rows": "phone"})
    assert sorted(map(tuple, report.collect())) == [
        ("t", 0, days[0], 8, 2, 1, 0, days[1]), ("t", 1, days[1], 5, 1, 0, 0, None), ("t", 2, days[2], 0, 4, 4, 0, None),
    ]
    asked = spark.createDataFrame([("a", days[1]), ("a", days[0]), ("gone", days[2]), (None, days[0])],
                                  "k string, requested_at timestamp_ntz")
    first = erase_keys({"rows": table}, asked, "k", "requested_at")
    assert sorted(map(tuple, first.collect())) == [("a", days[0], 2), ("gone", days[2], 0)]
    assert [x.version for x in table.loads()] == [1, 3] and table.unused_data() == []
    assert Counter(map(tuple, table.read().collect())) == Counter([("b", "3"), (None, "4")])
    again = erase_keys({"rows": table}, asked, "k", "requested_at")
    assert {r.rows for r in again.collect()} == {0} and table.current_version() == 3
    with pytest.raises(SnapshotError):
        table.remove([3])
