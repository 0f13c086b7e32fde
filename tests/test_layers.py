"""Layer jobs against SQL statements of the same results, audits, plans and failure handling."""

import os

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.privacy import SaltError
from privlayers.operators.audit import privacy_audit
from privlayers.plans import layers
from privlayers.plans import protection_jobs as xj
from privlayers.plans.policy import CHURN_POLICY
from privlayers.sources.extracts import read_extract


def extracts(spark, d):
    return read_extract(spark, d, "crm_customers"), read_extract(spark, d, "erp_billing")


def test_silver_and_gold_match_sql(spark, sf):
    crm, erp = extracts(spark, sf)
    silver = layers.silver_protect(crm, erp, "fixture-salt")
    assert_same(silver, sf, xj.PROTECTED_SILVER_SQL)
    assert_same(layers.gold_features(silver), sf, xj.GOLD_FEATURES_SQL)


def test_silver_is_the_same_after_repartition(spark, sf):
    crm, erp = extracts(spark, sf)
    a = layers.silver_protect(crm, erp, "fixture-salt")
    b = layers.silver_protect(crm.repartition(7), erp.repartition(5, "cpf"), "fixture-salt")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_prune_columns_and_use_no_python(spark, sf):
    crm, erp = extracts(spark, sf)
    gold = layers.gold_features(layers.silver_protect(crm, erp, "fixture-salt"))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "nome_completo" not in plan and "extracted_at" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "IsNotNull(MonthlyCharges)" in plan


def test_audit_flags_a_leaky_silver(spark):
    crm = spark.createDataFrame(
        [("1", "ana@example.org", "+55 11 91234-5678"), ("2", "bia@example.org", "+55 11 99999-0000")],
        "customer_id string, email_pessoal string, telefone string",
    )  # invented contacts for this test
    erp = spark.createDataFrame([("1", "529.982.247-25"), ("2", "111.444.777-35")], "customer_id string, cpf string")
    from privlayers.plans.layers import protect_columns

    joined = crm.join(erp, "customer_id").withColumn("nome_completo", F.lit("x"))
    silver = protect_columns(joined, "fixture-salt")
    leaky = silver.withColumn(
        "telefone_mascarado",
        F.when(F.col("customer_id") == "2", F.lit("+55 11 99999-0000")).otherwise(F.col("telefone_mascarado")),
    )
    raw = {"cpf": erp, "email_pessoal": crm, "telefone": crm}
    clean = {r.check_name: (r.violations, r.passed) for r in privacy_audit(silver, raw, CHURN_POLICY).collect()}
    assert all(p for _, p in clean.values()) and len(clean) == 7
    bad = {r.check_name: r.violations for r in privacy_audit(leaky, raw, CHURN_POLICY).collect()}
    assert bad["telefone_mascarado_shape"] == 1 and bad["telefone_mascarado_raw"] == 1
    assert sum(bad.values()) == 2


def test_medallion_checks_salt_and_sources_before_storing(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    crm, erp = extracts(spark, d)
    root = storage.new_run_root(spark, "test_medallion")
    with pytest.raises(SaltError):
        layers.medallion_refresh(spark, crm, erp, root, "")
    assert not storage.path_exists(spark, root)
    with pytest.raises(Exception):
        xj.medallion_refresh_job(spark, os.path.join(data_dir, "no-such-scale"))
    out = layers.medallion_refresh(spark, crm, erp, root, "fixture-salt", refuse_leaks=False)
    assert out["gold"].count() == layers.gold_features(layers.silver_protect(crm, erp, "fixture-salt")).count()
    assert out["audit"].count() == 7


def test_shared_pseudonyms_match_sql(spark, data_dir):
    from privlayers.plans import cleaning_jobs as cj

    for scale in ("sf0.01", "odd"):
        d = os.path.join(data_dir, scale)
        assert_same(cj.shared_pseudonym_report_job(spark, d), d, cj.SHARED_PSEUDONYM_SQL)


def test_shared_pseudonyms_on_built_rows(spark):
    from privlayers.operators.validation import shared_pseudonyms

    df = spark.createDataFrame(
        [("h1", "a"), ("h1", "a"), ("h1", "b"), ("h2", "c"), (None, "d"), (None, "e"), ("h3", None), ("h3", "f")],
        "h string, k string",
    )
    assert [tuple(r) for r in shared_pseudonyms(df, "h", "k").collect()] == [("h1", 2, 3)]
