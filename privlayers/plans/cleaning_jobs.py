"""Jobs over a folder of raw extracts: cleaning, features and validation.

Each job takes ``(spark, source_dir)``; ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.privacy import job_salt, mask_email, mask_phone
from privlayers.operators import tables
from privlayers.operators.features import binary_flags, lenient_cast, one_hot
from privlayers.operators.joins import silo_join
from privlayers.operators.validation import (
    billing_row_check, cpf_repair, cpf_validate, pii_leak_scan, pii_shape_check, repair_summary,
    shared_identifiers, shared_pseudonyms,
)
from privlayers.plans import layers
from privlayers.plans.policy import CHURN_POLICY
from privlayers.plans.protection_jobs import PROTECTED_SILVER_SQL, amount_sql
from privlayers.sources.extracts import read_extract
from privlayers.sources.snapshots import SnapshotTable

CRM_SILO = ("gender", "SeniorCitizen", "Partner", "Dependents", "InternetService", "TechSupport", "Contract", "Churn")
ERP_SILO = ("PaymentMethod", "MonthlyCharges", "TotalCharges", "PaperlessBilling", "tenure")


def silo_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn extract split into CRM and billing silos, stacked with a silo label."""
    base = read_extract(spark, source_dir, "churn_base")
    silos = tables.silo_split(base, "customerID", {"crm": CRM_SILO, "erp": ERP_SILO}, "customer_id")
    return tables.stack_silos(silos)


SILO_SPLIT_SQL = f"""
SELECT 'crm' AS silo, customerID AS customer_id, {', '.join(CRM_SILO)},
       NULL::VARCHAR AS PaymentMethod, NULL::DOUBLE AS MonthlyCharges, NULL::VARCHAR AS TotalCharges,
       NULL::VARCHAR AS PaperlessBilling, NULL::INTEGER AS tenure
FROM churn_base
UNION ALL
SELECT 'erp', customerID, NULL, NULL::INTEGER, NULL, NULL, NULL, NULL, NULL, NULL, {', '.join(ERP_SILO)}
FROM churn_base
"""


def drop_incomplete_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing rows whose monthly charge is present (not null, not NaN)."""
    return tables.drop_incomplete(read_extract(spark, source_dir, "erp_billing"), ["MonthlyCharges"])


CHARGED_BILLING_SQL = "SELECT * FROM erp_billing WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)"


def drop_identifiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rows without name, e-mail and phone."""
    crm = read_extract(spark, source_dir, "crm_customers")
    return tables.drop_identifiers(crm, ["nome_completo", "email_pessoal", "telefone"])


CRM_WITHOUT_CONTACTS_SQL = """
SELECT customer_id, gender, SeniorCitizen, Partner, Dependents, InternetService, TechSupport,
       Contract, Churn, extracted_at FROM crm_customers
"""


def fill_missing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing rows with a missing monthly charge set to 0.0."""
    return tables.fill_missing(read_extract(spark, source_dir, "erp_billing"), {"MonthlyCharges": 0.0})


FILLED_CHARGES_SQL = """
SELECT customer_id, cpf, PaymentMethod,
       CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN 0.0 ELSE MonthlyCharges END AS MonthlyCharges,
       TotalCharges, PaperlessBilling, tenure, extracted_at, landed_at
FROM erp_billing
"""


def silo_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM silo joined to billing silo on the customer key (hot keys split)."""
    crm = read_extract(spark, source_dir, "crm_customers").select("customer_id", *CHURN_POLICY.crm_columns)
    erp = read_extract(spark, source_dir, "erp_billing").select("customer_id", *CHURN_POLICY.erp_columns)
    return silo_join(crm, erp, "customer_id")


SILO_JOIN_SQL = f"""
SELECT c.customer_id, {', '.join('c.' + x for x in CHURN_POLICY.crm_columns)},
       {', '.join('e.' + x for x in CHURN_POLICY.erp_columns)}
FROM crm_customers c JOIN erp_billing e ON c.customer_id = e.customer_id
"""


def exact_duplicate_drop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct billing row once."""
    return tables.exact_duplicate_drop(read_extract(spark, source_dir, "erp_billing"))


DISTINCT_BILLING_SQL = "SELECT DISTINCT * FROM erp_billing"


def crm_latest_per_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest CRM extract row of each customer."""
    crm = read_extract(spark, source_dir, "crm_customers")
    return tables.latest_per_key(crm, "customer_id", ["extracted_at"])


_CRM_COLS = ("customer_id, nome_completo, email_pessoal, telefone, gender, SeniorCitizen, Partner, "
             "Dependents, InternetService, TechSupport, Contract, Churn, extracted_at")
LATEST_CRM_SQL = f"""
SELECT {_CRM_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC,
    {', '.join(c.strip() + ' ASC NULLS FIRST' for c in _CRM_COLS.split(','))}) AS rn
  FROM crm_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
"""


def lenient_cast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing key and total text with the total parsed leniently to double."""
    erp = read_extract(spark, source_dir, "erp_billing").select("customer_id", "TotalCharges")
    return lenient_cast(erp, {"TotalCharges": "total_charges_num"})


PARSED_TOTALS_SQL = f"SELECT customer_id, TotalCharges, {amount_sql('TotalCharges')} AS total_charges_num FROM erp_billing"


def binary_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM key with the churn label and three 0/1 features."""
    crm = read_extract(spark, source_dir, "crm_customers").select("customer_id", "Churn", "gender", "Partner", "Dependents")
    flags = [("Churn", "Yes", "churn_label"), ("gender", "Female", "is_female"),
             ("Partner", "Yes", "has_partner"), ("Dependents", "Yes", "has_dependents")]
    return binary_flags(crm, flags).select("customer_id", "churn_label", "is_female", "has_partner", "has_dependents")


CRM_FLAGS_SQL = """
SELECT customer_id,
       CAST(coalesce(Churn = 'Yes', false) AS INTEGER) AS churn_label,
       CAST(coalesce(gender = 'Female', false) AS INTEGER) AS is_female,
       CAST(coalesce(Partner = 'Yes', false) AS INTEGER) AS has_partner,
       CAST(coalesce(Dependents = 'Yes', false) AS INTEGER) AS has_dependents
FROM crm_customers
"""


def one_hot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM key and contract with one 0/1 column per documented contract type."""
    crm = read_extract(spark, source_dir, "crm_customers").select("customer_id", "Contract")
    return one_hot(crm, "Contract", ["Monthly", "One year", "Two year"])


CONTRACT_ONE_HOT_SQL = """
SELECT customer_id, Contract,
       CAST(coalesce(Contract = 'Monthly', false) AS INTEGER) AS contract_monthly,
       CAST(coalesce(Contract = 'One year', false) AS INTEGER) AS contract_one_year,
       CAST(coalesce(Contract = 'Two year', false) AS INTEGER) AS contract_two_year
FROM crm_customers
"""


def cpf_validate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each billing CPF normalised to eleven digits and checked."""
    return cpf_validate(read_extract(spark, source_dir, "erp_billing"))


def cpf_digits_sql(c: str) -> str:
    """DuckDB expression equal to ``cpf_digits`` on column ``c``."""
    return f"(CASE WHEN regexp_full_match(translate({c}, '.- ', ''), '[0-9]{{11}}') THEN translate({c}, '.- ', '') END)"


def cpf_valid_sql(c: str) -> str:
    """DuckDB expression equal to ``cpf_valid`` on column ``c``."""
    d = cpf_digits_sql(c)
    dig = [f"CAST(substr({d}, {i}, 1) AS INTEGER)" for i in range(1, 12)]
    c1 = "((" + " + ".join(f"{dig[i]} * {10 - i}" for i in range(9)) + ") * 10 % 11 % 10)"
    c2 = "((" + " + ".join(f"{dig[i]} * {11 - i}" for i in range(10)) + ") * 10 % 11 % 10)"
    repeated = "|".join(f"{k}{{11}}" for k in range(10))
    return (f"(CASE WHEN {c} IS NULL THEN NULL WHEN {d} IS NULL THEN false "
            f"WHEN regexp_full_match({d}, '{repeated}') THEN false "
            f"ELSE {c1} = {dig[9]} AND {c2} = {dig[10]} END)")


CPF_CHECK_SQL = f"""
SELECT customer_id, cpf, {cpf_digits_sql('cpf')} AS cpf_digits, {cpf_valid_sql('cpf')} AS cpf_valid
FROM erp_billing
"""


def pii_shape_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per CRM row, whether e-mail and phone have a shape the masks protect;
    failing rows also go to a quarantine table, the others unchanged to a clean one."""
    rows = read_extract(spark, source_dir, "crm_customers")
    checked, root = pii_shape_check(rows), storage.new_run_root(spark, "pii_shape_quarantine")
    SnapshotTable(spark, f"{root}/crm_quarantine").write(checked.filter("quarantined"))
    SnapshotTable(spark, f"{root}/crm_clean").write(checked.filter("not quarantined").select(*rows.columns))
    return checked.select("customer_id", "extracted_at", "email_ok", "phone_ok", "quarantined")


_WS = r"[^@\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0000}-\x{001F}\x{007F}-\x{009F}]"


def email_ok_sql(c: str) -> str:
    """DuckDB expression equal to ``email_ok`` on column ``c``."""
    return rf"regexp_full_match({c}, '{_WS}+@{_WS}+\.{_WS}+', 's')"


PII_SHAPE_SQL = rf"""
SELECT customer_id, extracted_at, email_ok, phone_ok,
       coalesce(NOT email_ok, false) OR coalesce(NOT phone_ok, false) AS quarantined
FROM (SELECT customer_id, extracted_at,
        {email_ok_sql('email_pessoal')} AS email_ok,
        regexp_full_match(telefone, '[0-9 +()\-]*[0-9]', 's')
          AND length(regexp_replace(telefone, '[^0-9]', '', 'g')) BETWEEN 10 AND 13 AS phone_ok
      FROM crm_customers)
"""


def billing_row_validate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per billing row, which checks it passes; rows without key or charge are
    also written to a quarantine table, the others unchanged to a clean one."""
    rows = read_extract(spark, source_dir, "erp_billing")
    checked, root = billing_row_check(rows), storage.new_run_root(spark, "billing_row_validate")
    SnapshotTable(spark, f"{root}/billing_quarantine").write(checked.filter("quarantined"))
    SnapshotTable(spark, f"{root}/billing_clean").write(checked.filter("not quarantined").select(*rows.columns))
    return checked.select("customer_id", "extracted_at", "landed_at", "key_ok", "charge_ok", "total_ok", "cpf_ok", "quarantined")


BILLING_CHECKS_SQL = f"""
WITH v AS (SELECT *, {amount_sql('TotalCharges')} AS t, {cpf_valid_sql('cpf')} AS cpf_valid FROM erp_billing)
SELECT customer_id, extracted_at, landed_at,
       customer_id IS NOT NULL AS key_ok,
       MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges) AS charge_ok,
       coalesce((t IS NOT NULL AND isfinite(t)) OR (TotalCharges = ' ' AND tenure = 0), false) AS total_ok,
       cpf_valid AS cpf_ok,
       customer_id IS NULL OR MonthlyCharges IS NULL OR isnan(MonthlyCharges) AS quarantined
FROM v
"""


def checked_silos(crm: DataFrame, erp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CRM and billing rows with their checks; ``quarantined`` are those that fail
    ``pii_shape_check`` or ``billing_row_check``, or that a mask would not change."""
    unmasked = F.coalesce(mask_email("email_pessoal") == F.col("email_pessoal"), F.lit(False)) | F.coalesce(
        mask_phone("telefone") == F.col("telefone"), F.lit(False)
    )
    checked = pii_shape_check(crm).withColumn("unmasked", unmasked)
    return checked.withColumn("quarantined", F.col("quarantined") | F.col("unmasked")), billing_row_check(erp)


def clean_silver_refresh_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Silver from clean rows only, stored and read back: no e-mail or phone in it is
    unmasked. Rows that ``checked_silos`` finds faulty go to quarantine tables with their checks."""
    salt, root = job_salt(salt), storage.new_run_root(spark, "clean_silver_refresh")
    crm, erp = (read_extract(spark, source_dir, name) for name in ("crm_customers", "erp_billing"))
    clean = []
    for name, rows, checked in zip(("crm_customers", "erp_billing"), (crm, erp), checked_silos(crm, erp)):
        layers.layer_table(spark, root, layers.BRONZE, f"{name}_quarantine").write(checked.filter("quarantined"))
        table = layers.layer_table(spark, root, layers.BRONZE, f"{name}_clean")
        table.write(checked.filter("not quarantined").select(*rows.columns))
        clean.append(table.read())
    silver = layers.layer_table(spark, root, layers.SILVER, layers.SILVER_TABLE)
    silver.write(layers.silver_protect(*clean, salt))
    return silver.read()


CLEAN_SILVER_SQL = f"""
WITH clean_crm AS (SELECT * FROM crm_customers
  WHERE coalesce(regexp_full_match(email_pessoal, '{_WS}+@{_WS}+\\.{_WS}+', 's'), true)
    AND coalesce(regexp_full_match(telefone, '[0-9 +()\\-]*[0-9]', 's')
      AND length(regexp_replace(telefone, '[^0-9]', '', 'g')) BETWEEN 10 AND 13, true)
    AND coalesce(strpos(substr(email_pessoal, 2), '@') > 0 AND NOT regexp_full_match(email_pessoal, '.\\*\\*\\*@[^@]*', 's'), true)
    AND coalesce(regexp_matches(telefone, '[0-9]{{4}}\\n?$'), true))
{PROTECTED_SILVER_SQL.replace("FROM crm_customers c", "FROM clean_crm c")}
"""


def shared_identifier_report_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """CPFs, e-mails and phones held by two or more customers, as salted digests."""
    salt = job_salt(salt)
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    sources = {"cpf": (erp, "cpf"), "email": (crm, "email_pessoal"), "phone": (crm, "telefone")}
    return shared_identifiers(sources, "customer_id", salt)


SHARED_IDENTIFIERS_SQL = """
WITH ids AS (
  SELECT 'cpf' AS kind, cpf AS value, customer_id FROM erp_billing
  UNION ALL SELECT 'email', email_pessoal, customer_id FROM crm_customers
  UNION ALL SELECT 'phone', telefone, customer_id FROM crm_customers)
SELECT kind, lower(sha256(value || 'fixture-salt')) AS value_hash,
       count(DISTINCT customer_id) AS customers, count(*) AS row_count
FROM ids WHERE value IS NOT NULL AND value <> ''
GROUP BY kind, value HAVING count(DISTINCT customer_id) >= 2
"""


def pii_leak_scan_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Per Silver text column and pattern, rows that still look like a raw identifier."""
    salt = job_salt(salt)
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    return pii_leak_scan(layers.silver_protect(crm, erp, salt))


_SILVER_TEXT = ("customer_id", "gender", "Partner", "Dependents", "InternetService", "TechSupport", "Contract",
                "Churn", "PaymentMethod", "TotalCharges", "PaperlessBilling", "cpf_anonimizado",
                "email_mascarado", "telefone_mascarado")
_LEAK_SQL = {
    "cpf": r"regexp_matches({c}, '[0-9]{{3}}\.[0-9]{{3}}\.[0-9]{{3}}-[0-9]{{2}}|(^|[^0-9])[0-9]{{11}}([^0-9]|$)')",
    "email": r"regexp_matches({c}, '[^*@\s]@\S')",
    "phone": r"regexp_matches({c}, '[0-9]{{8,}}|[0-9]{{4,5}}-[0-9]{{4}}')",
}
PII_LEAK_SQL = f"WITH silver AS ({PROTECTED_SILVER_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{p}' AS pattern, count(*) FILTER (WHERE {e.format(c=c)}) AS matching_rows FROM silver"
    for c in _SILVER_TEXT for p, e in _LEAK_SQL.items()
)


def shared_pseudonym_report_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Hashed CPFs in Silver that link two or more customer keys, with how
    many customers and Silver rows share each one."""
    salt = job_salt(salt)
    crm = read_extract(spark, source_dir, "crm_customers")
    erp = read_extract(spark, source_dir, "erp_billing")
    silver = layers.silver_protect(crm, erp, salt)
    return shared_pseudonyms(silver, "cpf_anonimizado", "customer_id")


SHARED_PSEUDONYM_SQL = f"""
SELECT cpf_anonimizado, count(DISTINCT customer_id) AS customers, count(*) AS silver_rows
FROM ({PROTECTED_SILVER_SQL})
WHERE cpf_anonimizado IS NOT NULL AND customer_id IS NOT NULL
GROUP BY cpf_anonimizado HAVING count(DISTINCT customer_id) >= 2
"""


def cpf_shape_repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per billing row, the repair that makes its CPF valid, and the repaired CPF."""
    return cpf_repair(read_extract(spark, source_dir, "erp_billing"))


def cpf_repair_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing rows and distinct CPF values per repair kind."""
    return repair_summary(cpf_repair(read_extract(spark, source_dir, "erp_billing")))


def _valid_sql(d: str) -> str:
    dig = [f"CAST(substr({d}, {i}, 1) AS INTEGER)" for i in range(1, 12)]
    c1 = "((" + " + ".join(f"{dig[i]} * {10 - i}" for i in range(9)) + ") * 10 % 11 % 10)"
    c2 = "((" + " + ".join(f"{dig[i]} * {11 - i}" for i in range(10)) + ") * 10 % 11 % 10)"
    repeated = "|".join(f"{k}{{11}}" for k in range(10))
    return f"(NOT regexp_full_match({d}, '{repeated}') AND {c1} = {dig[9]} AND {c2} = {dig[10]})"


_REPEATED = "|".join(f"{k}{{11}}" for k in range(10))
CPF_REPAIR_SQL = rf"""
WITH s AS (SELECT customer_id, cpf, translate(cpf, '.- ', '') AS st FROM erp_billing),
p AS (SELECT *, CASE WHEN regexp_full_match(st, '[0-9]{{1,10}}') THEN lpad(st, 11, '0') END AS pd FROM s),
k AS (SELECT *, CASE
    WHEN cpf IS NULL OR cpf = '' THEN 'missing'
    WHEN regexp_full_match(st, '[0-9]{{11}}') AND regexp_full_match(st, '{_REPEATED}') THEN 'placeholder'
    WHEN regexp_full_match(cpf, '[0-9]{{3}}\.[0-9]{{3}}\.[0-9]{{3}}-[0-9]{{2}}') AND {_valid_sql('st')} THEN 'valid'
    WHEN regexp_full_match(cpf, '[0-9]{{11}}') AND {_valid_sql('st')} THEN 'unpunctuated'
    WHEN regexp_full_match(st, '[0-9]{{11}}') AND {_valid_sql('st')} THEN 'reformatted'
    WHEN regexp_full_match(st, '[0-9]{{11}}') THEN 'bad_check_digit'
    WHEN pd IS NOT NULL AND {_valid_sql('pd')} THEN 'leading_zeros'
    ELSE 'unrepairable' END AS repair FROM p)
SELECT customer_id, cpf, repair,
       CASE WHEN repair IN ('valid', 'unpunctuated', 'reformatted')
              THEN substr(st, 1, 3) || '.' || substr(st, 4, 3) || '.' || substr(st, 7, 3) || '-' || substr(st, 10, 2)
            WHEN repair = 'leading_zeros'
              THEN substr(pd, 1, 3) || '.' || substr(pd, 4, 3) || '.' || substr(pd, 7, 3) || '-' || substr(pd, 10, 2)
       END AS cpf_repaired
FROM k
"""
CPF_REPAIR_SUMMARY_SQL = f"""
SELECT repair, count(*) AS row_count, count(DISTINCT cpf) AS distinct_values FROM ({CPF_REPAIR_SQL}) GROUP BY repair
"""


def raw_pii_discovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column of the raw CRM and billing extracts and per pattern,
    rows holding something shaped like a CPF, e-mail address or phone number,
    to find personal data in columns a protection policy does not cover."""
    parts = []
    for table in ("crm_customers", "erp_billing"):
        scan = pii_leak_scan(read_extract(spark, source_dir, table))
        parts.append(scan.select(F.lit(table).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


_RAW_TEXT = {
    "crm_customers": ("customer_id", "nome_completo", "email_pessoal", "telefone", "gender", "Partner",
                      "Dependents", "InternetService", "TechSupport", "Contract", "Churn"),
    "erp_billing": ("customer_id", "cpf", "PaymentMethod", "TotalCharges", "PaperlessBilling"),
}
RAW_PII_DISCOVERY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS pattern, "
    f"count(*) FILTER (WHERE {e.format(c=c)}) AS matching_rows FROM {t}"
    for t, cols in _RAW_TEXT.items() for c in cols for p, e in _LEAK_SQL.items()
)
