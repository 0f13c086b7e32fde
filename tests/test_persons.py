"""Jobs about persons and lasting keys, on small invented rows and against SQL."""

import os

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from privlayers.functions.privacy import SaltError
from privlayers.operators.history import known_totals
from privlayers.operators.model_inputs import ModelInputs
from privlayers.operators.persons import held_values, person_groups, recover_keys
from privlayers.plans import history_jobs, layers, model_jobs, person_jobs
from privlayers.plans.salts import rotate_salt
from privlayers.sources.extracts import read_extract
from privlayers.sources.snapshots import SnapshotError
from privlayers.sources.surrogates import SurrogateKeys
from privlayers.storage import list_names, new_run_root, shared_dir


@pytest.mark.parametrize("job, sql", [
    (person_jobs.subject_access_report_job, person_jobs.SUBJECT_ACCESS_SQL),
    (person_jobs.person_key_groups_job, person_jobs.PERSON_KEYS_SQL),
    (person_jobs.silver_key_recovery_job, person_jobs.RECOVERED_SILVER_SQL),
    (history_jobs.gold_surrogate_keys_job, history_jobs.SURROGATE_GOLD_SQL),
    (model_jobs.gold_billing_history_job, model_jobs.BILLING_HISTORY_SQL),
    (model_jobs.fitted_model_inputs_job, model_jobs.MODEL_INPUTS_SQL),
])
def test_jobs_match_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.001")
    assert_same(job(spark, folder), folder, sql)


def test_links_chain_over_many_keys_but_not_through_shared_ones(spark):
    chain = [(f"k{i:03}", f"v{(i + 1) // 2}") for i in range(0, 60)]
    other = [(f"k{i:03}", f"w{i // 2}") for i in range(0, 60)]
    more = [("walk-in", "v0"), ("walk-in", "x"), ("z", "x"), ("alone", None), (None, "x")]
    tables = [spark.createDataFrame(rows, "k string, v string") for rows in (chain + more, other)]
    got = {r.k: (r.person_key, r.key_count) for r in person_groups(tables, "k", "v", ["walk-in"]).collect()}
    assert got == {k: ("k000", 60) for k, _ in chain} | {k: (k, 1) for k in ("walk-in", "z", "alone")}


def test_keys_are_recovered_only_from_rows_that_agree(spark):
    rows = [("a", "1"), ("a", "1"), (None, "1"), ("b", "2"), ("c", "2"), (None, "2"), (None, "3"), (None, None), ("d", None)]
    got = recover_keys(spark.createDataFrame(rows, "k string, v string").withColumn("was", F.col("v")), "k", "v")
    found = {(r.was, r.k, r.key_recovery) for r in got.where("key_recovery is not null").collect()}
    assert found == {
        ("1", "a", "found"), ("2", None, "several keys"), ("3", None, "identifier without a key"), (None, None, "no valid identifier"),
    }
    assert got.count() == len(rows)


def test_held_values_of_subjects_with_and_without_rows(spark):
    table = spark.createDataFrame([("a", "", float("nan"), 1), ("a", "", float("nan"), 3), ("b", "x", 1.0, 2)], "k string, t string, n double, at int")
    subjects = spark.createDataFrame([("a",), ("nobody",)], "k string")
    got = {tuple(r)[1:] if r.value_number is None else r.row_count for r in held_values({"t": table}, subjects, "k", "at").collect()}
    assert got == {("t", "t", "", None, 2, 1, 3), 2, (None, None, None, None, 0, None, None)}


def test_totals_of_a_key_that_fills_many_partitions(spark):
    facts = [("hot", i % 97, i) for i in range(500)] + [("b", 5, 1), (None, 0, 9), ("b", None, 9)]
    rows = [("hot", i) for i in range(120)] + [("b", 4), ("b", 5), ("c", 1), (None, 1)]
    tables = spark.createDataFrame(rows, "k string, at int"), spark.createDataFrame(facts, "k string, landed int, v int")
    totals = known_totals(tables[0], tables[1].withColumn("least", F.col("v")), "k", "at", "landed", {"v": "sum", "least": "min"})
    expected = set()
    for k, at in rows:
        known = [v for key, landed, v in facts if key == k and landed is not None and landed <= at]
        if k:
            expected.add((k, at, sum(known), min(known, default=None)))
    assert {tuple(r) for r in totals.collect()} == expected


def test_surrogate_keys_stay_when_customers_join(spark):
    numbers = SurrogateKeys(spark, f"{new_run_root(spark, 'keys')}/customers", "k")
    seen = spark.range(60).select(F.col("id").cast("string").alias("k"), F.expr("timestamp'2025-01-31' + make_dt_interval(id)").alias("since"))
    first = {r.k: r.customer_key for r in numbers.add(seen.where("since < '2025-03-01'"), "since", "salt").collect()}
    later = {r.k: r.customer_key for r in numbers.add(seen, "since", "salt").collect()}
    assert later.items() >= first.items() and sorted(later.values()) == list(range(1, 61))
    assert first["0"] == 1 and min(int(k) for k, n in later.items() if n > len(first)) == len(first)


def test_model_inputs_ignore_values_that_come_later(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, float("inf"))], "c string, n double")
    path = f"{new_run_root(spark, 'inputs')}/fitted"
    ModelInputs.fit(rows, ["c"], ["n"]).save(spark, path)
    inputs = ModelInputs.load(spark, path)
    later = spark.createDataFrame([("b", 4.0), ("new", None), (None, float("inf"))], "c string, n double")
    assert [tuple(r) for r in later.select(inputs.one_hot("c"), inputs.scaled("n")).collect()] == [([0, 1], 2.0), ([0, 0], None), ([0, 0], None)]
    nothing = ModelInputs.fit(rows.where("false"), ["c"], ["n"])
    assert tuple(later.select(nothing.one_hot("c"), nothing.scaled("n")).first()) == ([], None)


def test_rotated_salt_leaves_no_old_digest(spark, data_dir):
    root = new_run_root(spark, "rotation")
    crm, erp = (read_extract(spark, os.path.join(data_dir, "sf0.001"), name) for name in ("crm_customers", "erp_billing"))
    layers.medallion_refresh(spark, crm, erp, root, "old", refuse_leaks=False)
    for salts in (("old", ""), ("old", "old")):
        with pytest.raises(SaltError):
            rotate_salt(spark, root, *salts)
    tables = [layers.layer_table(spark, root, *at) for at in ((layers.SILVER, layers.SILVER_TABLE), (layers.GOLD, layers.GOLD_TABLE))]
    before = tables[0].read().drop("cpf_anonimizado").collect()
    for _ in range(2):  # the second run finds nothing left to change
        rotate_salt(spark, root, "old", "new")
    digests = {salt: {r[0] for r in erp.select(F.sha2(F.concat("cpf", F.lit(salt)), 256)).distinct().collect()} - {None} for salt in ("old", "new")}
    for table in tables:
        table.refresh()
        held = {r[0] for r in table.all_versions(["cpf_anonimizado"]).distinct().collect()} - {None}
        assert held and held <= digests["new"] and not held & digests["old"]
        assert not table.unused_data()
    assert sorted(map(str, before)) == sorted(map(str, tables[0].read().drop("cpf_anonimizado").collect()))


def test_salt_is_not_rotated_if_bronze_lacks_a_cpf(spark):
    root = new_run_root(spark, "rotation")
    table = lambda *at: layers.layer_table(spark, root, *at)
    # Made-up CPFs: Bronze lacks the second one.
    table(layers.BRONZE, "erp_billing").write(spark.createDataFrame([("111",), (None,)], "cpf string"))
    held = spark.createDataFrame([("111",), ("222",), (None,)], "cpf string").select(F.sha2(F.concat("cpf", F.lit("old")), 256).alias("cpf_anonimizado"))
    stored = [table(layers.GOLD, layers.GOLD_TABLE), table(layers.SILVER, layers.SILVER_TABLE)]
    for layer, rows in zip(stored, (held, held.limit(1))):
        layer.write(rows)
    with pytest.raises(SnapshotError):
        rotate_salt(spark, root, "old", "new")
    for layer in stored:
        layer.refresh()
        assert layer.current_version() == 0 and not layer.unused_data()


def test_stored_features_hold_only_what_model_inputs_use(spark, data_dir):
    runs = f"{shared_dir(spark)}/privlayers/fitted_model_inputs"
    before = set(list_names(spark, runs, folders=True))
    model_jobs.fitted_model_inputs_job(spark, os.path.join(data_dir, "sf0.001"))
    (run,) = set(list_names(spark, runs, folders=True)) - before
    assert not {"cpf_anonimizado", "email_mascarado", "telefone_mascarado"} & set(spark.read.parquet(f"{runs}/{run}/features").columns)
