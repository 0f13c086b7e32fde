"""Churn model on the Gold feature table (Spark MLlib, trained on the cluster).

One example per customer: the label is 1 if any of its Gold rows is labelled
churned; features are per-customer aggregates of its Gold rows (means of the
numbers and flags, shares of each documented category). Protected columns
and the label itself are never features. Customers whose SHA-256 key digest
starts with 0, 1 or 2 (about 3/16 of them) are held out: the model is
trained only on the others and scores the held-out ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers.operators.features import category_column_name
from privlayers.plans.policy import CHURN_ONE_HOT

NUMERIC = ("SeniorCitizen", "tenure", "is_female", "has_partner", "has_dependents",
           "paperless_billing", "monthly_charges_num", "total_charges_num")


def held_out(key: str = "customer_id"):
    return F.substring(F.sha2(F.col(key), 256), 1, 1).isin("0", "1", "2")


def customer_examples(gold: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per customer: label and aggregated features (map-side partial
    aggregation, so a customer with very many rows costs no single task)."""
    aggs = [F.max("churn_label").alias("label")]
    feats = []
    for c in NUMERIC:
        v = F.col(c).cast("double")
        clean = F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), None).otherwise(v)
        aggs.append(F.coalesce(F.avg(clean), F.lit(0.0)).alias(f"f_{c}"))
        feats.append(f"f_{c}")
    for src, cats in CHURN_ONE_HOT:
        for cat in cats:
            name = category_column_name(src, cat)
            aggs.append(F.avg((F.col(src) == cat).cast("double")).alias(f"f_{name}"))
            feats.append(f"f_{name}")
    examples = gold.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return examples.select(key, F.col("label").cast("double"), *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in feats])


def feature_columns(examples: DataFrame) -> list[str]:
    return [c for c in examples.columns if c.startswith("f_")]


def train_churn_model(examples: DataFrame) -> PipelineModel:
    """Standardised logistic regression fitted on the training customers."""
    feats = feature_columns(examples)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(examples)


def score_customers(model: PipelineModel, examples: DataFrame, key: str = "customer_id") -> DataFrame:
    scored = model.transform(examples)
    return scored.select(key, vector_to_array("probability").getItem(1).alias("churn_score"))
