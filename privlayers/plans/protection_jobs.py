"""Jobs over a folder of raw extracts (``<dir>/<table>.parquet``): protection.

Each job takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that store
tables do so under a fresh folder in the session's shared checkpoint folder.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the extracts; the tests compare the jobs with them.

Salted jobs take their secret as an argument or from the environment variable
``PRIVLAYERS_SALT``, and fail without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.privacy import job_salt, mask_email, mask_phone, salted_hash
from privlayers.operators.audit import audit_preview, linkability, privacy_audit
from privlayers.operators.joins import smallest_shared_keys
from privlayers.operators.tables import drop_incomplete
from privlayers.plans import layers
from privlayers.plans.policy import CHURN_FEATURES, CHURN_ONE_HOT, CHURN_POLICY, FeatureSpec
from privlayers.sources.csv import csv_scan, csv_sink
from privlayers.sources.extracts import CRM_SCHEMA, ERP_SCHEMA, read_extract


def _crm(spark, d):
    return read_extract(spark, d, "crm_customers")


def _erp(spark, d):
    return read_extract(spark, d, "erp_billing")


def salted_hash_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Billing key with the CPF replaced by its salted SHA-256 digest."""
    salt = job_salt(salt)
    return _erp(spark, source_dir).select("customer_id", salted_hash("cpf", salt, "cpf_anonimizado"))


SALTED_CPF_SQL = """
SELECT customer_id, lower(sha256(cpf || 'fixture-salt')) AS cpf_anonimizado FROM erp_billing
"""


def mask_email_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM key with the masked e-mail."""
    return _crm(spark, source_dir).select("customer_id", mask_email("email_pessoal").alias("email_mascarado"))


MASKED_EMAIL_SQL = """
SELECT customer_id,
       CASE WHEN strpos(substr(email_pessoal, 2), '@') > 0
            THEN substr(email_pessoal, 1, 1) || '***@' || split_part(email_pessoal, '@', -1)
            ELSE email_pessoal END AS email_mascarado
FROM crm_customers
"""


def mask_phone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM key with the masked phone."""
    return _crm(spark, source_dir).select("customer_id", mask_phone("telefone").alias("telefone_mascarado"))


MASKED_PHONE_SQL = r"""
SELECT customer_id, regexp_replace(telefone, '[0-9]{4}(\n?)$', '****\1') AS telefone_mascarado
FROM crm_customers
"""


def silver_protect_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Protected Silver, stored as a new version and read back."""
    salt = job_salt(salt)
    silver = layers.silver_protect(_crm(spark, source_dir), _erp(spark, source_dir), salt)
    table = layers.layer_table(spark, storage.new_run_root(spark, "silver_protect"), layers.SILVER, layers.SILVER_TABLE)
    table.write(silver)
    return table.read()


PROTECTED_SILVER_SQL = r"""
SELECT c.customer_id, c.gender, c.SeniorCitizen, c.Partner, c.Dependents, c.InternetService,
       c.TechSupport, c.Contract, c.Churn, e.PaymentMethod, e.MonthlyCharges, e.TotalCharges,
       e.PaperlessBilling, e.tenure,
       lower(sha256(e.cpf || 'fixture-salt')) AS cpf_anonimizado,
       CASE WHEN strpos(substr(c.email_pessoal, 2), '@') > 0
            THEN substr(c.email_pessoal, 1, 1) || '***@' || split_part(c.email_pessoal, '@', -1)
            ELSE c.email_pessoal END AS email_mascarado,
       regexp_replace(c.telefone, '[0-9]{4}(\n?)$', '****\1') AS telefone_mascarado
FROM crm_customers c
JOIN erp_billing e ON c.customer_id = e.customer_id
WHERE e.MonthlyCharges IS NOT NULL AND NOT isnan(e.MonthlyCharges)
"""

_AMOUNT_SQL = r"""
CASE WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                            '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
     WHEN lower(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('nan', '+nan', '-nan')
     THEN CAST('NaN' AS DOUBLE)
     WHEN lower(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('infinity', '+infinity')
     THEN CAST('Infinity' AS DOUBLE)
     WHEN lower(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = '-infinity'
     THEN CAST('-Infinity' AS DOUBLE)
END"""


def amount_sql(column: str) -> str:
    """DuckDB expression equal to ``parse_amount`` on ``column``."""
    return _AMOUNT_SQL.format(c=column)


GOLD_FEATURES_SQL = f"""
WITH silver AS ({PROTECTED_SILVER_SQL}),
parsed AS (SELECT *, {amount_sql('TotalCharges')} AS total_num FROM silver)
SELECT customer_id, SeniorCitizen, InternetService, TechSupport, Contract, PaymentMethod, tenure,
       cpf_anonimizado, email_mascarado, telefone_mascarado,
       CAST(coalesce(Churn = 'Yes', false) AS INTEGER) AS churn_label,
       CAST(coalesce(gender = 'Female', false) AS INTEGER) AS is_female,
       CAST(coalesce(Partner = 'Yes', false) AS INTEGER) AS has_partner,
       CAST(coalesce(Dependents = 'Yes', false) AS INTEGER) AS has_dependents,
       CAST(coalesce(PaperlessBilling = 'Yes', false) AS INTEGER) AS paperless_billing,
       CAST(MonthlyCharges AS DOUBLE) AS monthly_charges_num,
       CASE WHEN total_num IS NULL OR isnan(total_num) THEN 0.0 ELSE total_num END AS total_charges_num
FROM parsed
"""


def gold_table_from(spark: SparkSession, source_dir: str, salt: str, spec: FeatureSpec, job: str, name: str) -> DataFrame:
    silver = layers.silver_protect(_crm(spark, source_dir), _erp(spark, source_dir), salt)
    table = layers.layer_table(spark, storage.new_run_root(spark, job), layers.GOLD, name)
    table.write(layers.gold_features(silver, spec))
    return table.read()


def gold_features_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """The churn feature table, stored as a new Gold version and read back."""
    salt = job_salt(salt)
    return gold_table_from(spark, source_dir, salt, CHURN_FEATURES, "gold_features", layers.GOLD_TABLE)


def gold_one_hot_features_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Gold plus one 0/1 column per documented category of internet service,
    tech support, contract and payment method; stored and read back."""
    salt = job_salt(salt)
    spec = FeatureSpec(CHURN_FEATURES.flags, CHURN_FEATURES.casts, CHURN_FEATURES.fills,
                       CHURN_FEATURES.drop, CHURN_ONE_HOT)
    return gold_table_from(spark, source_dir, salt, spec, "gold_one_hot_features", layers.GOLD_ONE_HOT_TABLE)


def _one_hot_sql(column: str, values: tuple[str, ...]) -> str:
    from privlayers.operators.features import category_column_name

    return ", ".join(
        f"CAST(coalesce({column} = '{v}', false) AS INTEGER) AS {category_column_name(column, v)}"
        for v in sorted(values)
    )


GOLD_ONE_HOT_SQL = (
    f"WITH gold AS ({GOLD_FEATURES_SQL}) SELECT *, "
    + ", ".join(_one_hot_sql(c, v) for c, v in CHURN_ONE_HOT)
    + " FROM gold"
)


def medallion_refresh_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Bronze, Silver, Gold and the audit stored in one run; Gold read back. Malformed contacts,
    which the masks leave as they are, show in the audit and don't stop the run."""
    salt = job_salt(salt)
    crm, erp = _crm(spark, source_dir), _erp(spark, source_dir)
    result = layers.medallion_refresh(spark, crm, erp, storage.new_run_root(spark, "medallion_refresh"), salt, refuse_leaks=False)
    return result["gold"]


def csv_to_gold_refresh_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Stored Gold, built from CSV exports of both silos: the files feed Bronze,
    and only stored Bronze feeds Silver, Gold and the privacy audit."""
    salt = job_salt(salt)
    root = storage.new_run_root(spark, "csv_to_gold_refresh")
    csv_sink(_crm(spark, source_dir), f"{root}/landing/crm_customers")
    csv_sink(_erp(spark, source_dir), f"{root}/landing/erp_billing")
    crm = csv_scan(spark, f"{root}/landing/crm_customers", CRM_SCHEMA)
    erp = csv_scan(spark, f"{root}/landing/erp_billing", ERP_SCHEMA)
    return layers.medallion_refresh(spark, crm, erp, root, salt, refuse_leaks=False)["gold"]


def bronze_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both extracts stored unchanged as Bronze; the billing table read back."""
    sources = {"crm_customers": _crm(spark, source_dir), "erp_billing": _erp(spark, source_dir)}
    return layers.bronze_ingest(spark, sources, storage.new_run_root(spark, "bronze_ingest"))["erp_billing"]


BRONZE_BILLING_SQL = "SELECT * FROM erp_billing"


def _silver_and_raw(spark, source_dir, salt):
    crm, erp = _crm(spark, source_dir), _erp(spark, source_dir)
    silver = layers.silver_protect(crm, erp, salt)
    return silver, {"cpf": erp, "email_pessoal": crm, "telefone": crm}


def privacy_audit_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """The seven privacy checks of Silver against the raw extracts, stored
    next to Silver and read back."""
    salt = job_salt(salt)
    silver, raw = _silver_and_raw(spark, source_dir, salt)
    table = layers.layer_table(spark, storage.new_run_root(spark, "privacy_audit"), layers.SILVER, layers.AUDIT_TABLE)
    table.write(privacy_audit(silver, raw, CHURN_POLICY))
    return table.read()


PRIVACY_AUDIT_SQL = rf"""
WITH silver AS ({PROTECTED_SILVER_SQL}),
raw_cpf AS (SELECT DISTINCT customer_id, cpf AS v FROM erp_billing),
raw_email AS (SELECT DISTINCT customer_id, email_pessoal AS v FROM crm_customers),
raw_phone AS (SELECT DISTINCT customer_id, telefone AS v FROM crm_customers)
SELECT 'raw_pii_columns' AS check_name, CAST(4 AS BIGINT) AS checked, CAST(0 AS BIGINT) AS violations
UNION ALL
SELECT 'cpf_anonimizado_shape', count(cpf_anonimizado),
       count(*) FILTER (WHERE cpf_anonimizado IS NOT NULL AND NOT regexp_full_match(cpf_anonimizado, '[0-9a-f]{{64}}'))
FROM silver
UNION ALL
SELECT 'email_mascarado_shape', count(email_mascarado),
       count(*) FILTER (WHERE email_mascarado IS NOT NULL AND NOT regexp_full_match(email_mascarado, '(?s).\*\*\*@[^@]*'))
FROM silver
UNION ALL
SELECT 'telefone_mascarado_shape', count(telefone_mascarado),
       count(*) FILTER (WHERE telefone_mascarado IS NOT NULL AND NOT regexp_matches(telefone_mascarado, '\*\*\*\*\n?$'))
FROM silver
UNION ALL
SELECT 'cpf_anonimizado_raw', count(cpf_anonimizado),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM raw_cpf r WHERE r.customer_id = silver.customer_id AND r.v = silver.cpf_anonimizado))
FROM silver
UNION ALL
SELECT 'email_mascarado_raw', count(email_mascarado),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM raw_email r WHERE r.customer_id = silver.customer_id AND r.v = silver.email_mascarado))
FROM silver
UNION ALL
SELECT 'telefone_mascarado_raw', count(telefone_mascarado),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM raw_phone r WHERE r.customer_id = silver.customer_id AND r.v = silver.telefone_mascarado))
FROM silver
"""
PRIVACY_AUDIT_SQL = f"SELECT check_name, checked, violations, violations = 0 AS passed FROM ({PRIVACY_AUDIT_SQL})"


def audit_preview_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Key and protected columns of the first three Silver rows in sorted order.

    They belong to the three smallest keys that both silos hold, so Silver is built for these only."""
    salt = job_salt(salt)
    crm, erp = _crm(spark, source_dir), drop_incomplete(_erp(spark, source_dir), CHURN_POLICY.required)
    first = smallest_shared_keys(crm, erp, "customer_id", 3)
    crm, erp = (silo.where(F.col("customer_id").isin(first)) for silo in (crm, erp))
    silver = layers.silver_protect(crm, erp, salt)
    return audit_preview(silver, "customer_id", ["cpf_anonimizado", "email_mascarado", "telefone_mascarado"], 3)


AUDIT_PREVIEW_SQL = f"""
SELECT customer_id, cpf_anonimizado, email_mascarado, telefone_mascarado FROM ({PROTECTED_SILVER_SQL})
ORDER BY customer_id NULLS FIRST, cpf_anonimizado NULLS FIRST, email_mascarado NULLS FIRST,
         telefone_mascarado NULLS FIRST
LIMIT 3
"""


def silver_current_upsert_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Merge all CRM and billing extracts into a stored current Silver (one
    protected record per customer) and return its 17 Silver columns."""
    salt = job_salt(salt)
    from privlayers.plans.current import CurrentSilver

    current = CurrentSilver(spark, storage.new_run_root(spark, "silver_current_upsert"), salt)
    merged = current.merge(_crm(spark, source_dir), _erp(spark, source_dir))
    return merged.drop("crm_extracted_at", "erp_extracted_at")


_ERP_COLS = "customer_id, cpf, PaymentMethod, MonthlyCharges, TotalCharges, PaperlessBilling, tenure, extracted_at, landed_at"
CURRENT_SILVER_SQL = rf"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC,
             customer_id, nome_completo NULLS FIRST, email_pessoal NULLS FIRST, telefone NULLS FIRST,
             gender NULLS FIRST, SeniorCitizen NULLS FIRST, Partner NULLS FIRST, Dependents NULLS FIRST,
             InternetService NULLS FIRST, TechSupport NULLS FIRST, Contract NULLS FIRST, Churn NULLS FIRST) AS rn
           FROM crm_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, landed_at DESC,
             customer_id, cpf NULLS FIRST, PaymentMethod NULLS FIRST, MonthlyCharges NULLS FIRST,
             TotalCharges NULLS FIRST, PaperlessBilling NULLS FIRST, tenure NULLS FIRST) AS rn
           FROM erp_billing WHERE customer_id IS NOT NULL AND MonthlyCharges IS NOT NULL
             AND NOT isnan(MonthlyCharges)) WHERE rn = 1)
SELECT c.customer_id, c.gender, c.SeniorCitizen, c.Partner, c.Dependents, c.InternetService,
       c.TechSupport, c.Contract, c.Churn, e.PaymentMethod, e.MonthlyCharges, e.TotalCharges,
       e.PaperlessBilling, e.tenure,
       lower(sha256(e.cpf || 'fixture-salt')) AS cpf_anonimizado,
       CASE WHEN strpos(substr(c.email_pessoal, 2), '@') > 0
            THEN substr(c.email_pessoal, 1, 1) || '***@' || split_part(c.email_pessoal, '@', -1)
            ELSE c.email_pessoal END AS email_mascarado,
       regexp_replace(c.telefone, '[0-9]{{4}}(\n?)$', '****\1') AS telefone_mascarado
FROM c JOIN e ON c.customer_id = e.customer_id
"""


PROTECTED_COLUMNS = ["cpf_anonimizado", "email_mascarado", "telefone_mascarado"]


def protected_value_linkability_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Per protected Silver column: customers, distinct values, values held by
    one customer only and the largest group sharing a value. Quantifies that
    hashing and masking pseudonymise rather than anonymise."""
    salt = job_salt(salt)
    silver = layers.silver_protect(_crm(spark, source_dir), _erp(spark, source_dir), salt)
    return linkability(silver, "customer_id", PROTECTED_COLUMNS)


PROTECTED_LINKABILITY_SQL = f"WITH silver AS ({PROTECTED_SILVER_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, coalesce(sum(n), 0) AS row_count,
       (SELECT count(DISTINCT customer_id) FROM silver WHERE {c} IS NOT NULL) AS customers,
       count(*) AS distinct_values, count(*) FILTER (WHERE k = 1) AS single_customer_values,
       coalesce(max(k), 0) AS largest_group
FROM (SELECT {c}, count(*) AS n, count(DISTINCT customer_id) AS k FROM silver
      WHERE {c} IS NOT NULL AND customer_id IS NOT NULL GROUP BY {c})"""
    for c in PROTECTED_COLUMNS
)
