"""Jobs that build test data from the source churn extract.

``chaos_silos_setup`` is the test-data generator of the pipeline: synthetic
personal data, the CRM/billing split, 3% of charges blanked, CSV exports.
The other jobs expose its steps one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privlayers import storage
from privlayers.operators import tables
from privlayers.operators.sampling import inject_nulls, sample_exact
from privlayers.operators.synthetic import assigned_numbers, synthetic_contacts, synthetic_unique_ids
from privlayers.sources.csv import csv_scan, csv_sink
from privlayers.sources.extracts import ERP_SCHEMA, read_extract

SEED = 42
NULL_FRACTION = 0.03
CRM_COLUMNS = ("nome_completo", "email_pessoal", "telefone", "gender", "SeniorCitizen", "Partner",
               "Dependents", "InternetService", "TechSupport", "Contract", "Churn")
ERP_COLUMNS = ("cpf", "PaymentMethod", "MonthlyCharges", "TotalCharges", "PaperlessBilling", "tenure")


def synthetic_contacts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn key with a seeded synthetic full name and mobile number."""
    base = read_extract(spark, source_dir, "churn_base").select("customerID")
    return synthetic_contacts(base, "customerID", SEED)


def synthetic_unique_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn key with a synthetic CPF and e-mail, distinct per customer, by stored numbers
    that customers keep when others join."""
    base = read_extract(spark, source_dir, "churn_base").select("customerID")
    path = f"{storage.new_run_root(spark, 'synthetic_unique_ids')}/numbers"
    return synthetic_unique_ids(base, "customerID", SEED, assigned_numbers(base, "customerID", path))


def inject_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn extract with MonthlyCharges blanked in exactly 3% of rows (floor)."""
    return inject_nulls(read_extract(spark, source_dir, "churn_base"), "MonthlyCharges", NULL_FRACTION, SEED)


def sample_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly floor(0.03 n) seeded rows of the churn extract."""
    return sample_exact(read_extract(spark, source_dir, "churn_base"), NULL_FRACTION, SEED)


def chaos_silos(base: DataFrame, seed: int = SEED, fraction: float = NULL_FRACTION) -> dict[str, DataFrame]:
    """CRM and billing silos with synthetic personal data and blanked charges."""
    # Rows to blank are chosen before identities are added: the choice then depends on
    # the source alone, and counting rows doesn't repeat the identity join.
    blanked = inject_nulls(base, "MonthlyCharges", fraction, seed)
    enriched = synthetic_unique_ids(synthetic_contacts(blanked, "customerID", seed), "customerID", seed)
    return tables.silo_split(enriched, "customerID", {"crm": CRM_COLUMNS, "erp": ERP_COLUMNS}, "customer_id")


def chaos_silos_setup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both silos from the churn extract, export them as CSV and return
    the billing export read back with its schema."""
    base = read_extract(spark, source_dir, "churn_base")
    silos = chaos_silos(base)
    root = storage.new_run_root(spark, "chaos_silos_setup")
    csv_sink(silos["crm"], f"{root}/crm_customers.csv")
    csv_sink(silos["erp"], f"{root}/erp_billing.csv")
    erp_schema = ("customer_id string, cpf string, PaymentMethod string, MonthlyCharges double, "
                  "TotalCharges string, PaperlessBilling string, tenure int")
    return csv_scan(spark, f"{root}/erp_billing.csv", erp_schema)


def csv_sink_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the billing extract as CSV over an older export of the CRM extract,
    and return the files read back with the billing schema."""
    erp = read_extract(spark, source_dir, "erp_billing")
    path = f"{storage.new_run_root(spark, 'csv_sink')}/erp_billing"
    csv_sink(read_extract(spark, source_dir, "crm_customers"), path)
    csv_sink(erp, path)
    return csv_scan(spark, path, ERP_SCHEMA)


BILLING_ROUND_TRIP_SQL = "SELECT * FROM erp_billing"
