"""Declared schemas of the raw extracts, and reading them from a folder.

Reading with the declared schema means no type guessing: keys and CPFs stay
text, so leading zeros and punctuation survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, TS, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRM_SCHEMA = _schema(
    ("customer_id", S), ("nome_completo", S), ("email_pessoal", S), ("telefone", S),
    ("gender", S), ("SeniorCitizen", I), ("Partner", S), ("Dependents", S),
    ("InternetService", S), ("TechSupport", S), ("Contract", S), ("Churn", S),
    ("extracted_at", TS),
)
ERP_SCHEMA = _schema(
    ("customer_id", S), ("cpf", S), ("PaymentMethod", S), ("MonthlyCharges", D),
    ("TotalCharges", S), ("PaperlessBilling", S), ("tenure", I),
    ("extracted_at", TS), ("landed_at", TS),
)
CHURN_SCHEMA = _schema(
    ("customerID", S), ("gender", S), ("SeniorCitizen", I), ("Partner", S),
    ("Dependents", S), ("InternetService", S), ("TechSupport", S), ("Contract", S),
    ("Churn", S), ("PaymentMethod", S), ("MonthlyCharges", D), ("TotalCharges", S),
    ("PaperlessBilling", S), ("tenure", I),
)
LANDING_SCHEMA = _schema(("file_name", S), ("line_no", L), ("line", S))

DELETION_SCHEMA = _schema(("customer_id", S), ("requested_at", TS))

SCHEMAS = {
    "crm_customers": CRM_SCHEMA,
    "erp_billing": ERP_SCHEMA,
    "churn_base": CHURN_SCHEMA,
    "crm_landing_lines": LANDING_SCHEMA,
    "deletion_requests": DELETION_SCHEMA,
}


def extract_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` with the table's declared schema.

    Fails (``AnalysisException``) when the source does not exist.
    """
    return spark.read.schema(SCHEMAS[table]).parquet(extract_path(source_dir, table))
