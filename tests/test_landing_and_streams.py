"""Landing-line parsing, streaming restarts and the churn model."""

import os
from collections import Counter

import landing_plain as ref
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.operators.model import customer_examples
from privlayers.plans import layers
from privlayers.plans.model_jobs import churn_score_model_job
from privlayers.sources import landing
from privlayers.sources.extracts import read_extract
from privlayers.sources.snapshots import SnapshotTable
from privlayers.streaming import billing
from privlayers.streaming import landing as landing_stream

# Invented CRM lines, several deliberately malformed.
ODD_LINES = [
    "﻿" + ref.HEADER,
    ref.HEADER,
    "",
    '1-A,"Ana ""Bia"" Lima","a@example.org","+55 11 91234-5678",Female,0,Yes,No,DSL,No,Monthly,No,2025-01-01 00:00:00',
    '2-B,"Multi\nLine",,"",Male,,No,No,No,No,"Two year",Yes,',
    '3-C,Bad "quote",x,y,Male,0,No,No,No,No,Monthly,No,2025-01-01 00:00:00',
    '4-D,"unclosed,x,y,Male,0,No,No,No,No,Monthly,No,2025-01-01 00:00:00',
    '5-E,a,b,c,Male,0,No,No,No,No,Monthly,No',
    '6-F,a,b,c,Male,0,No,No,No,No,Monthly,No,2025-01-01 00:00:00,extra',
    '7-G,a,b,c,Male,x,No,No,No,No,Monthly,No,2025-01-01 00:00:00',
    '8-H,a,b,c,Male,1,No,No,No,No,Monthly,No,2025-02-30 00:00:00',
    '9-I,"a"x,b,c,Male,1,No,No,No,No,Monthly,No,2025-02-03 00:00:00',
    '10-J, a ,b,c,Male,+1,No,No,No,No,Monthly,No,2025-02-03 04:05:06',
]


def parse_with_spark(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    return landing.classify_lines(df)


def test_landing_parse_matches_plain_reading(spark, sf):
    lines = ODD_LINES + [r.line for r in read_extract(spark, sf, "crm_landing_lines").collect()]
    classified = parse_with_spark(spark, lines).collect()
    for r in classified:
        status, values = ref.parse(r.line)
        assert r.status == status, r.line
        if status == "good":
            assert list(r)[5:] == values, r.line
    statuses = Counter(r.status for r in classified[: len(ODD_LINES)])
    assert statuses == Counter({"skipped": 3, "good": 3, "quarantined": 7})


def test_billing_streams_resume_without_loss_or_duplicates(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    erp = read_extract(spark, d, "erp_billing")
    root = storage.new_run_root(spark, "test_stream")
    first = erp.filter(F.col("landed_at") < "2025-07-01")
    later = erp.filter(F.col("landed_at") >= "2025-07-01")
    first.write.parquet(f"{root}/landing/a")
    src = f"{root}/landing/*"
    for run in range(3):
        billing.stream_bronze_billing(spark, src, f"{root}/bronze", f"{root}/ck_bronze", max_files_per_trigger=1).awaitTermination()
        billing.stream_daily_volume(spark, src, f"{root}/daily", f"{root}/ck_daily").awaitTermination()
        if run == 0:
            later.write.parquet(f"{root}/landing/b")
    bronze = spark.read.parquet(f"{root}/bronze")
    assert bronze.exceptAll(erp).count() == 0 and erp.exceptAll(bronze).count() == 0
    daily = SnapshotTable(spark, f"{root}/daily").read()
    assert daily.agg(F.sum("row_count")).first()[0] == erp.count()


def test_landing_stream_equals_batch_parse(spark, sf):
    lines = read_extract(spark, sf, "crm_landing_lines")
    root = storage.new_run_root(spark, "test_landing_stream")
    lines.repartition("file_name").write.parquet(f"{root}/landing/g0")
    landing_stream.stream_landing_parse(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck").awaitTermination()
    landing_stream.stream_landing_parse(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ck").awaitTermination()
    got = landing_stream.read_parsed(spark, f"{root}/out")
    expected = landing.parsed_rows(landing.classify_lines(lines))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_churn_model_quality_on_held_out_customers(spark, sf):
    scores = churn_score_model_job(spark, sf)
    crm, erp = read_extract(spark, sf, "crm_customers"), read_extract(spark, sf, "erp_billing")
    labels = customer_examples(layers.gold_features(layers.silver_protect(crm, erp, "fixture-salt"))).select("customer_id", "label")
    joined = scores.join(labels, "customer_id")
    assert joined.count() == scores.count() >= 500
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    assert scores.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
