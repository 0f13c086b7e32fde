"""Jobs that train and apply the churn model, and that make its features and inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.operators.features import OneHotEncoder
from privlayers.operators.history import known_totals
from privlayers.operators.model_inputs import ModelInputs
from privlayers.operators.model import customer_examples, held_out, score_customers, train_churn_model
from privlayers.plans import layers
from privlayers.plans.history_jobs import GOLD_POINT_IN_TIME_SQL, gold_point_in_time_job
from privlayers.functions.privacy import job_salt
from privlayers.sources.extracts import read_extract


def churn_score_model_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Train on customers outside the hold-out set, store the model, and
    return the churn probability of every held-out customer."""
    salt = job_salt(salt)
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    gold = layers.gold_features(layers.silver_protect(crm, erp, salt))
    # Fitting the scaler, the regression and scoring each read the examples;
    # checkpointing them once keeps the Silver join from running three times.
    storage.ensure_checkpoint_dir(spark)
    examples = customer_examples(gold).checkpoint()
    model = train_churn_model(examples.filter(~held_out()))
    # The stored model scores: the fitted one also holds its training session, which
    # tasks can't always be sent.
    path = f"{storage.new_run_root(spark, 'churn_score_model')}/model"
    model.write().save(path)
    return score_customers(PipelineModel.load(path), examples.filter(held_out()))


ENCODED = ("InternetService", "TechSupport", "Contract")


def encoded_new_extracts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rows of the latest extraction month, encoded with the categories of the months before.

    The encoder is learnt from the earlier rows, stored, and loaded again for the new
    ones, as a monthly scoring job does: a category that appears only now adds no column,
    and one that is missing now keeps its column."""
    crm = read_extract(spark, source_dir, "crm_customers")
    latest = crm.agg(F.date_trunc("month", F.max("extracted_at"))).collect()[0][0]
    path = f"{storage.new_run_root(spark, 'encoded_new_extracts')}/categories"
    OneHotEncoder.fit(crm.where(F.col("extracted_at") < F.lit(latest)), ENCODED).save(spark, path)
    new = crm.where(F.col("extracted_at") >= F.lit(latest)).select("customer_id", "extracted_at", *ENCODED)
    return OneHotEncoder.load(spark, path).transform(new)


_SLUG = "regexp_replace(regexp_replace(lower({}), '[^0-9a-z]+', '_', 'g'), '^_|_$', '', 'g')"
ENCODED_NEW_EXTRACTS_SQL = f"""
SELECT customer_id, extracted_at, InternetService, TechSupport, Contract, {", ".join(
    f"coalesce({_SLUG.format(column)} = '{name}', false)::INT AS {column.lower()}_{name}"
    for column, names in (
        ("InternetService", ("dsl", "fiber", "no")),
        ("TechSupport", ("no", "yes")),
        ("Contract", ("monthly", "one_year", "two_year")),
    )
    for name in names
)}
FROM crm_customers WHERE extracted_at >= (SELECT date_trunc('month', max(extracted_at)) FROM crm_customers)
"""


def gold_billing_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer's billing history showed at each CRM extract: bills, months billed and
    skipped, charges and payment methods, from bills that had landed by then."""
    extracts = read_extract(spark, source_dir, "crm_customers").select("customer_id", F.col("extracted_at").alias("observed_at"))
    bills = read_extract(spark, source_dir, "erp_billing").where("customer_id is not null").distinct()
    bills = bills.withColumn("month", F.year("extracted_at") * 12 + F.month("extracted_at"))
    charge = F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    one = F.lit(1).cast("long")
    each = bills.select(
        "customer_id", "landed_at", one.alias("bills"), charge.isNull().cast("long").alias("missing_charges"),
        charge.alias("lowest_charge"), charge.alias("highest_charge"), F.col("extracted_at").alias("last_billed_at"),
        F.col("month").alias("first_month"), F.col("month").alias("last_month"),
    )
    # A month or payment method counts from the moment that its first bill landed.
    months = bills.groupBy("customer_id", "month").agg(F.min("landed_at").alias("landed_at")).drop("month")
    methods = bills.where("PaymentMethod is not null").groupBy("customer_id", "PaymentMethod").agg(F.min("landed_at").alias("landed_at"))
    facts = each.unionByName(months.withColumn("billed_months", one), allowMissingColumns=True)
    facts = facts.unionByName(methods.drop("PaymentMethod").withColumn("payment_methods", one), allowMissingColumns=True)
    totals = {
        "bills": "sum", "billed_months": "sum", "first_month": "min", "last_month": "max", "last_billed_at": "max",
        "missing_charges": "sum", "lowest_charge": "min", "highest_charge": "max", "payment_methods": "sum",
    }
    known = known_totals(extracts.distinct(), facts, "customer_id", "observed_at", "landed_at", totals)
    span = F.coalesce(F.col("last_month") - F.col("first_month") + 1, F.lit(0))
    return known.select(
        "customer_id", "observed_at", "bills", "billed_months", (span - F.col("billed_months")).alias("skipped_months"),
        "last_billed_at", "missing_charges", "lowest_charge", "highest_charge", "payment_methods",
    )


BILLING_HISTORY_SQL = """
WITH seen AS (SELECT DISTINCT customer_id, extracted_at AS observed_at FROM crm_customers WHERE customer_id IS NOT NULL),
bills AS (SELECT DISTINCT *, year(extracted_at) * 12 + month(extracted_at) AS m,
                 CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS charge FROM erp_billing)
SELECT s.customer_id, observed_at, count(b.m) AS bills, count(DISTINCT b.m) AS billed_months,
       coalesce(max(b.m) - min(b.m) + 1 - count(DISTINCT b.m), 0) AS skipped_months, max(b.extracted_at) AS last_billed_at,
       count(b.m) - count(charge) AS missing_charges, min(charge) AS lowest_charge, max(charge) AS highest_charge,
       count(DISTINCT PaymentMethod) AS payment_methods
FROM seen s LEFT JOIN bills b ON b.customer_id = s.customer_id AND b.landed_at <= observed_at
GROUP BY s.customer_id, observed_at
"""


CATEGORIES = {"InternetService": "internet_service", "TechSupport": "tech_support", "Contract": "contract", "PaymentMethod": "payment_method"}
SCALED = {"tenure": "tenure_scaled", "monthly_charges_num": "monthly_scaled", "total_charges_num": "total_scaled"}
FLAGS = ("churn_label", "SeniorCitizen", "is_female", "has_partner", "has_dependents", "paperless_billing")
TRAINING_UNTIL = dt.datetime(2026, 1, 1)


def fitted_model_inputs_job(
    spark: SparkSession, source_dir: str, salt: str | None = None, training_until: dt.datetime = TRAINING_UNTIL
) -> DataFrame:
    """Numeric model inputs of all CRM extract rows with the billing known by then. Categories and
    scales are learnt from rows observed before ``training_until`` (UTC), stored, and loaded for all."""
    root = storage.new_run_root(spark, "fitted_model_inputs")
    used = ("customer_id", "observed_at", *FLAGS, *CATEGORIES, *SCALED)
    gold_point_in_time_job(spark, source_dir, salt).select(*used).write.parquet(f"{root}/features", compression=storage.CODEC)
    rows = spark.read.parquet(f"{root}/features")
    training = F.col("observed_at") < F.lit(training_until).cast("timestamp_ntz")
    ModelInputs.fit(rows.where(training), list(CATEGORIES), list(SCALED)).save(spark, f"{root}/inputs")
    inputs = ModelInputs.load(spark, f"{root}/inputs")
    return rows.select(
        "customer_id", "observed_at", *FLAGS, training.alias("training"),
        *[inputs.one_hot(c).alias(name) for c, name in CATEGORIES.items()],
        *[inputs.scaled(c).alias(name) for c, name in SCALED.items()],
    )


def _inputs_sql() -> str:
    lists = [f"list_transform((SELECT coalesce(list(DISTINCT {c} ORDER BY {c}), []) FROM training WHERE {c} IS NOT NULL), "
             f"lambda x: coalesce(x = {c}, false)::INT) AS {name}" for c, name in CATEGORIES.items()]
    finite = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
    scaled = [f"({finite.format(c)} - (SELECT avg({finite.format(c)}) FROM training)) / "
              f"nullif((SELECT stddev_pop({finite.format(c)}) FROM training), 0) AS {name}" for c, name in SCALED.items()]
    return f"""
WITH features AS ({GOLD_POINT_IN_TIME_SQL}), training AS (FROM features WHERE observed_at < TIMESTAMP '{TRAINING_UNTIL}')
SELECT customer_id, observed_at, {', '.join(FLAGS)}, observed_at < TIMESTAMP '{TRAINING_UNTIL}' AS training,
       {', '.join(lists)}, {', '.join(scaled)} FROM features
"""


MODEL_INPUTS_SQL = _inputs_sql()
