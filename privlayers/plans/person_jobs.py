"""Jobs about the people behind customer keys: access requests, keys of one person, lost keys.

Each job takes ``(spark, source_dir)``; ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.cpf import cpf_digits, cpf_valid
from privlayers.functions.privacy import job_salt
from privlayers.functions.shapes import email_ok
from privlayers.operators.persons import held_values, person_groups, recover_keys
from privlayers.plans import layers
from privlayers.plans.cleaning_jobs import cpf_digits_sql, cpf_valid_sql, email_ok_sql
from privlayers.plans.policy import WALK_IN_KEY
from privlayers.plans.protection_jobs import PROTECTED_SILVER_SQL
from privlayers.sources.extracts import CRM_SCHEMA, ERP_SCHEMA, read_extract


def _valid_cpf() -> Column:
    return F.when(cpf_valid("cpf"), cpf_digits("cpf"))


def _valid_email() -> Column:
    return F.when(email_ok("email_pessoal"), F.lower("email_pessoal"))


def subject_access_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What both extracts hold about each customer who asked for deletion, field by field, in
    full. The walk-in account stands for many people and gets no report."""
    asked = read_extract(spark, source_dir, "deletion_requests").select("customer_id").distinct()
    tables = {name: read_extract(spark, source_dir, name) for name in ("crm_customers", "erp_billing")}
    subjects = asked.where(F.col("customer_id") != WALK_IN_KEY)
    return held_values(tables, subjects, "customer_id", "extracted_at", skip=["landed_at"])


def _cells_sql() -> str:
    parts = []
    for table, schema in (("crm_customers", CRM_SCHEMA), ("erp_billing", ERP_SCHEMA)):
        for f in schema.fields:
            if f.name in ("customer_id", "extracted_at", "landed_at"):
                continue
            text, number = (f.name, "NULL") if f.dataType.simpleString() == "string" else ("NULL", f.name)
            parts.append(f"SELECT customer_id, '{table}' AS table_name, '{f.name}' AS column_name, {text}::VARCHAR AS value_text, "
                         f"{number}::DOUBLE AS value_number, extracted_at FROM {table} WHERE {f.name} IS NOT NULL")
    return " UNION ALL ".join(parts)


SUBJECT_ACCESS_SQL = f"""
WITH held AS (SELECT customer_id, table_name, column_name, value_text, value_number, count(*) AS row_count,
                     min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
              FROM ({_cells_sql()}) GROUP BY ALL)
SELECT customer_id, table_name, column_name, value_text, value_number, coalesce(row_count, 0) AS row_count,
       first_extracted_at, last_extracted_at
FROM (SELECT DISTINCT customer_id FROM deletion_requests WHERE customer_id <> '{WALK_IN_KEY}') LEFT JOIN held USING (customer_id)
"""


def person_key_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customer keys that belong to one person, found by shared valid CPFs and e-mails, so
    that a request for access or deletion reaches all of that person's data."""
    holders = [
        read_extract(spark, source_dir, "erp_billing").select("customer_id", _valid_cpf().alias("identifier")),
        read_extract(spark, source_dir, "crm_customers").select("customer_id", _valid_email().alias("identifier")),
    ]
    return person_groups(holders, "customer_id", "identifier", [WALK_IN_KEY])


_CPF_SQL = f"CASE WHEN {cpf_valid_sql('cpf')} THEN {cpf_digits_sql('cpf')} END"
_MAIL_SQL = f"CASE WHEN {email_ok_sql('email_pessoal')} THEN lower(email_pessoal) END"
PERSON_KEYS_SQL = f"""
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id AS k, 'cpf' AS kind, {_CPF_SQL} AS v FROM erp_billing WHERE customer_id IS NOT NULL
  UNION SELECT customer_id, 'mail', {_MAIL_SQL} FROM crm_customers WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.k AS a, b.k AS b FROM held a JOIN held b USING (kind, v)
          WHERE a.k <> '{WALK_IN_KEY}' AND b.k <> '{WALK_IN_KEY}' AND a.k <> b.k),
reach AS (SELECT DISTINCT k AS a, k AS b FROM held UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS person_key, count(*) AS key_count FROM reach GROUP BY a
"""


def silver_key_recovery_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Silver from extracts whose lost customer keys were recovered by CPF (billing) or e-mail
    (CRM). The rows that lacked a key are stored, protected, with what became of them."""
    salt, root = job_salt(salt), storage.new_run_root(spark, "silver_key_recovery")
    silos = {}
    for name, identifier in (("crm_customers", _valid_email()), ("erp_billing", _valid_cpf())):
        raw = read_extract(spark, source_dir, name)
        silos[name] = recover_keys(raw.withColumn("_identifier", identifier), "customer_id", "_identifier")
        lacking = silos[name].where("key_recovery is not null")
        layers.layer_table(spark, root, layers.SILVER, f"{name}_without_key").write(layers.protect_silo(lacking, salt))
    table = layers.layer_table(spark, root, layers.SILVER, layers.SILVER_TABLE)
    table.write(layers.silver_protect(silos["crm_customers"], silos["erp_billing"], salt))
    return table.read()


def _recovered_sql(table: str, identifier: str) -> str:
    return f"""SELECT t.* REPLACE (coalesce(t.customer_id, f.k) AS customer_id) FROM main.{table} t LEFT JOIN (
      SELECT v, min(customer_id) AS k FROM (SELECT customer_id, {identifier} AS v FROM main.{table})
      WHERE v IS NOT NULL GROUP BY v HAVING count(DISTINCT customer_id) = 1) f ON f.v = {identifier}"""


RECOVERED_SILVER_SQL = f"""
WITH crm_customers AS ({_recovered_sql('crm_customers', _MAIL_SQL)}),
erp_billing AS ({_recovered_sql('erp_billing', _CPF_SQL)})
{PROTECTED_SILVER_SQL}
"""
