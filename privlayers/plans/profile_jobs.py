"""Jobs over a folder of raw extracts: profiles, reconciliation and summaries.

Each job takes ``(spark, source_dir)``; ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.functions.privacy import job_salt
from privlayers.operators import changes, profiling
from privlayers.plans import layers
from privlayers.plans.policy import CHURN_FEATURES, DOCUMENTED_VALUES
from privlayers.plans.protection_jobs import GOLD_FEATURES_SQL, amount_sql
from privlayers.sources.extracts import SCHEMAS, read_extract

RAW_TABLES = ("crm_customers", "erp_billing", "churn_base", "crm_landing_lines")


def _read_all(spark, d, names=RAW_TABLES):
    return {n: read_extract(spark, d, n) for n in names}


def row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each raw extract."""
    return profiling.row_counts(_read_all(spark, source_dir))


ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
)


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, NaN and blank text per column of every raw extract."""
    return profiling.null_profile(_read_all(spark, source_dir))


def _null_profile_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        for f in SCHEMAS[t].fields:
            c = f.name
            nan = f"count(*) FILTER (WHERE isnan({c}))" if f.dataType.simpleString() == "double" else "0"
            blank = (f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\r]*'))"
                     if f.dataType.simpleString() == "string" else "0")
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, CAST({nan} AS BIGINT) AS nan_count, "
                         f"CAST({blank} AS BIGINT) AS blank_count FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

CATEGORY_COLUMNS = {
    "crm_customers": ("gender", "Partner", "Dependents", "InternetService", "TechSupport", "Contract", "Churn"),
    "erp_billing": ("PaymentMethod", "PaperlessBilling"),
    "churn_base": ("gender", "Partner", "Dependents", "InternetService", "TechSupport", "Contract", "Churn",
                   "PaymentMethod", "PaperlessBilling"),
}


def category_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value of each category column with its count and whether it is documented."""
    tables = {t: (read_extract(spark, source_dir, t), cols) for t, cols in CATEGORY_COLUMNS.items()}
    return profiling.category_variants(tables, DOCUMENTED_VALUES)


def _category_sql() -> str:
    parts = []
    for t, cols in CATEGORY_COLUMNS.items():
        for c in cols:
            allowed = ", ".join(f"'{v}'" for v in DOCUMENTED_VALUES[c])
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count, "
                         f"coalesce({c} IN ({allowed}), false) AS documented FROM {t} GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


CATEGORY_VARIANTS_SQL = _category_sql()


def silo_key_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key profile of each silo before the join."""
    return profiling.silo_key_profile(_read_all(spark, source_dir, ("crm_customers", "erp_billing")), "customer_id")


SILO_KEY_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS silo, sum(n) AS row_count, coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS null_keys,
       count(customer_id) AS distinct_keys, count(*) FILTER (WHERE customer_id IS NOT NULL AND n >= 2) AS repeated_keys,
       coalesce(max(n) FILTER (WHERE customer_id IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT customer_id, count(*) AS n FROM {t} GROUP BY customer_id)""" for t in ("crm_customers", "erp_billing"))
SILO_KEY_PROFILE_SQL = f"""SELECT silo, CAST(row_count AS BIGINT) AS row_count, CAST(null_keys AS BIGINT) AS null_keys,
  distinct_keys, repeated_keys, CAST(max_rows_per_key AS BIGINT) AS max_rows_per_key FROM ({SILO_KEY_PROFILE_SQL})"""


def silo_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers present in only one silo."""
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    return profiling.silo_orphans(crm, erp, "customer_id", "crm_only", "erp_only")


SILO_ORPHANS_SQL = """
SELECT customer_id, 'crm_only' AS side FROM (SELECT customer_id FROM crm_customers EXCEPT SELECT customer_id FROM erp_billing)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT customer_id, 'erp_only' FROM (SELECT customer_id FROM erp_billing EXCEPT SELECT customer_id FROM crm_customers)
WHERE customer_id IS NOT NULL
"""


def join_fanout_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 keys that multiply most in the CRM-billing join."""
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    return profiling.join_fanout(crm, erp, "customer_id", 20)


JOIN_FANOUT_SQL = """
SELECT customer_id, crm_rows, erp_rows, crm_rows * erp_rows AS joined_rows
FROM (SELECT customer_id, count(*) AS crm_rows FROM crm_customers WHERE customer_id IS NOT NULL GROUP BY 1)
JOIN (SELECT customer_id, count(*) AS erp_rows FROM erp_billing WHERE customer_id IS NOT NULL GROUP BY 1) USING (customer_id)
ORDER BY joined_rows DESC, customer_id ASC LIMIT 20
"""


def layer_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts from raw extracts to Silver and Gold, with the reasons for loss."""
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    return profiling.layer_reconciliation(crm, erp, "customer_id", "MonthlyCharges")


_CHARGED = "MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)"
LAYER_RECONCILIATION_SQL = f"""
WITH charged AS (SELECT * FROM erp_billing WHERE {_CHARGED}),
silver AS (SELECT 1 FROM crm_customers c JOIN charged e ON c.customer_id = e.customer_id)
SELECT 'crm_rows' AS metric, count(*) AS value FROM crm_customers
UNION ALL SELECT 'erp_rows', count(*) FROM erp_billing
UNION ALL SELECT 'crm_null_keys', count(*) FROM crm_customers WHERE customer_id IS NULL
UNION ALL SELECT 'erp_null_keys', count(*) FROM erp_billing WHERE customer_id IS NULL
UNION ALL SELECT 'erp_missing_charge', count(*) FROM erp_billing WHERE NOT ({_CHARGED})
UNION ALL SELECT 'keys_crm_only', count(*) FROM (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL
                                                 EXCEPT SELECT customer_id FROM charged)
UNION ALL SELECT 'keys_erp_only', count(*) FROM (SELECT customer_id FROM charged WHERE customer_id IS NOT NULL
                                                 EXCEPT SELECT customer_id FROM crm_customers)
UNION ALL SELECT 'silver_rows', count(*) FROM silver
UNION ALL SELECT 'gold_rows', count(*) FROM silver
"""


def late_rows_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extraction month: billing rows, rows landed over two days late, worst delay."""
    erp = read_extract(spark, source_dir, "erp_billing")
    return profiling.late_rows_report(erp, "extracted_at", "landed_at", 2 * 24 * 3600)


LATE_ROWS_SQL = """
SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(extracted_at) > 172800000000) AS late_rows,
       max(epoch_us(landed_at) - epoch_us(extracted_at)) / 3600000000.0 AS max_delay_hours
FROM erp_billing GROUP BY 1
"""

QUASI_IDENTIFIERS = ("SeniorCitizen", "is_female", "has_partner", "has_dependents", "tenure", "Contract")


def _gold(spark, source_dir, salt):
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    return layers.gold_features(layers.silver_protect(crm, erp, salt), CHURN_FEATURES)


def quasi_identifier_classes_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Gold quasi-identifier groups with fewer than five distinct customers."""
    salt = job_salt(salt)
    return profiling.small_groups(_gold(spark, source_dir, salt), QUASI_IDENTIFIERS, "customer_id", 5)


QUASI_IDENTIFIER_SQL = f"""
SELECT {', '.join(QUASI_IDENTIFIERS)}, count(DISTINCT customer_id) AS customers, count(*) AS row_count
FROM ({GOLD_FEATURES_SQL}) GROUP BY {', '.join(QUASI_IDENTIFIERS)}
HAVING count(DISTINCT customer_id) < 5
"""

IDENTIFIER_COLUMNS = {
    "crm_customers": ("customer_id", "email_pessoal", "telefone"),
    "erp_billing": ("customer_id", "cpf"),
}


def approx_distinct_identifiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct keys and identifiers of each raw extract (within 5%)."""
    tables = {t: (read_extract(spark, source_dir, t), cols) for t, cols in IDENTIFIER_COLUMNS.items()}
    return profiling.approx_distinct(tables)


GOLD_NUMERIC = ("SeniorCitizen", "tenure", "churn_label", "is_female", "has_partner", "has_dependents",
                "paperless_billing", "monthly_charges_num", "total_charges_num")


def gold_feature_summary_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Rows, nulls, mean, min and max of every numeric Gold column."""
    salt = job_salt(salt)
    return profiling.numeric_summary(_gold(spark, source_dir, salt), GOLD_NUMERIC)


GOLD_SUMMARY_SQL = "WITH gold AS (" + GOLD_FEATURES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, min(CAST({c} AS DOUBLE)) AS min_value, max(CAST({c} AS DOUBLE)) AS max_value FROM gold"
    for c in GOLD_NUMERIC
)


def _latest_month_start(erp: DataFrame):
    return erp.agg(F.max(F.trunc(F.to_date("extracted_at"), "month"))).first()[0]


def gold_latest_month_drift_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """How each numeric Gold column moves when the latest extraction month
    arrives: Gold from extracts before that month against Gold from all
    extracts (row and null counts, means and the change of the mean)."""
    salt = job_salt(salt)
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    cut = _latest_month_start(erp)
    earlier = F.col("extracted_at") < F.lit(cut).cast("timestamp_ntz")
    before = layers.gold_features(layers.silver_protect(crm.filter(earlier), erp.filter(earlier), salt), CHURN_FEATURES)
    after = layers.gold_features(layers.silver_protect(crm, erp, salt), CHURN_FEATURES)
    return profiling.summary_drift(before, after, GOLD_NUMERIC)


def _gold_sql_before() -> str:
    cut = "(SELECT max(date_trunc('month', extracted_at)) FROM erp_billing)"
    return (GOLD_FEATURES_SQL
            .replace("FROM crm_customers c", f"FROM (SELECT * FROM crm_customers WHERE extracted_at < {cut}) c")
            .replace("JOIN erp_billing e", f"JOIN (SELECT * FROM erp_billing WHERE extracted_at < {cut}) e"))


def _summary_cte(name: str, gold_sql: str) -> str:
    return f"{name} AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"avg(CAST({c} AS DOUBLE)) AS mean FROM ({gold_sql})" for c in GOLD_NUMERIC) + ")"


GOLD_DRIFT_SQL = f"""
WITH {_summary_cte('b', _gold_sql_before())}, {_summary_cte('a', GOLD_FEATURES_SQL)}
SELECT b.column_name, b.n AS rows_before, b.nulls AS nulls_before, b.mean AS mean_before,
       a.n AS rows_after, a.nulls AS nulls_after, a.mean AS mean_after, a.mean - b.mean AS mean_change
FROM b JOIN a USING (column_name)
"""


CRM_TRACKED_FIELDS = ("nome_completo", "email_pessoal", "telefone", "gender", "SeniorCitizen", "Partner",
                      "Dependents", "InternetService", "TechSupport", "Contract", "Churn")


def crm_change_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and CRM field: consecutive extract pairs of a customer, how
    many changed the field, and how many customers had such a change. Shows
    how often contact data, contracts and churn move between extracts,
    without any raw value."""
    crm = read_extract(spark, source_dir, "crm_customers")
    return changes.field_changes(crm, "customer_id", "extracted_at", CRM_TRACKED_FIELDS)


def _crm_change_log_sql() -> str:
    cols = ", ".join(CRM_TRACKED_FIELDS)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ("extracted_at", *CRM_TRACKED_FIELDS))
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in CRM_TRACKED_FIELDS)
    per_field = "\nUNION ALL\n".join(
        f"SELECT month, '{c}' AS field, count(*) AS pairs, "
        f"count(*) FILTER (WHERE {c} IS DISTINCT FROM p_{c}) AS changes, "
        f"count(DISTINCT customer_id) FILTER (WHERE {c} IS DISTINCT FROM p_{c}) AS customers "
        f"FROM o WHERE rn > 1 GROUP BY month"
        for c in CRM_TRACKED_FIELDS
    )
    return f"""
WITH s AS (SELECT DISTINCT customer_id, extracted_at, {cols} FROM crm_customers WHERE customer_id IS NOT NULL),
o AS (SELECT *, CAST(date_trunc('month', extracted_at) AS DATE) AS month, {lags}, row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY {order}))
{per_field}
"""


CRM_CHANGE_LOG_SQL = _crm_change_log_sql()


def billing_sequence_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: consecutive billing rows of a customer, and those where two
    rows share one extract, tenure falls or the amount billed so far falls,
    to find keys that are not one customer before they reach Silver."""
    erp = read_extract(spark, source_dir, "erp_billing")
    return changes.billing_sequence_breaks(erp)


def _billing_sequence_sql() -> str:
    cols = [f.name for f in SCHEMAS["erp_billing"].fields]
    rest = [c for c in cols if c not in ("customer_id", "extracted_at", "landed_at")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ("extracted_at", "landed_at", *rest))
    now, before = amount_sql("TotalCharges"), amount_sql("p_total")
    return f"""
WITH s AS (SELECT DISTINCT * FROM erp_billing WHERE customer_id IS NOT NULL),
o AS (SELECT *, lag(extracted_at) OVER w AS p_extracted, lag(tenure) OVER w AS p_tenure,
             lag(TotalCharges) OVER w AS p_total, row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY {order})),
a AS (SELECT *, {now} AS t_now, {before} AS t_before FROM o WHERE rn > 1),
f AS (SELECT customer_id, CAST(date_trunc('month', extracted_at) AS DATE) AS month,
             extracted_at = p_extracted AS same_extract,
             coalesce(tenure < p_tenure, false) AS tenure_down,
             coalesce(t_now < t_before AND NOT isnan(t_now) AND NOT isnan(t_before), false) AS amount_down
      FROM a)
SELECT month, count(*) AS pairs, count(*) FILTER (WHERE same_extract) AS same_extract,
       count(*) FILTER (WHERE tenure_down) AS tenure_down, count(*) FILTER (WHERE amount_down) AS amount_down,
       count(DISTINCT customer_id) FILTER (WHERE same_extract OR tenure_down OR amount_down) AS customers
FROM f GROUP BY month
"""


BILLING_SEQUENCE_SQL = _billing_sequence_sql()
