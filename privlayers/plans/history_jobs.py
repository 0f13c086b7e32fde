"""Jobs over a folder of raw extracts: history, retention, erasure and release.

Each job takes ``(spark, source_dir)``; ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.privacy import job_salt, mask_email, mask_phone
from privlayers.operators.joins import silo_join
from privlayers.operators.history import latest_known, unchanged_periods
from privlayers.operators.release import k_anonymous
from privlayers.operators.retention import erase_keys
from privlayers.operators.tables import drop_incomplete, newest_row
from privlayers.plans import layers
from privlayers.plans.current import ERP_ORDER, latest_billing, latest_crm
from privlayers.plans.policy import CHURN_POLICY
from privlayers.plans.protection_jobs import CURRENT_SILVER_SQL, GOLD_FEATURES_SQL, PROTECTED_SILVER_SQL, amount_sql
from privlayers.sources.extracts import read_extract
from privlayers.sources.keyed import KeyedTable
from privlayers.sources.surrogates import SurrogateKeys

TRAITS = ("SeniorCitizen", "is_female", "has_partner", "has_dependents", "Contract", "tenure")
SUPPRESSION_ORDER = ("tenure", "Contract", "has_dependents", "has_partner", "is_female", "SeniorCitizen")
RELEASED = ("InternetService", "TechSupport", "PaymentMethod", "paperless_billing", "churn_label")
HISTORY_COLUMNS = ("gender", "SeniorCitizen", "Partner", "Dependents", "InternetService", "TechSupport", "Contract", "Churn")


class CustomerHistory:
    """Stored history of protected CRM values, to which extracts are merged in any order.

    The state is what each extract showed of each customer, without raw personal data; periods
    are derived from it, so a late extract corrects those around it. A merge reads and rewrites
    only the partitions that its customers belong to.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.shown = KeyedTable(spark, f"{root}/02_silver/customer_states", "customer_id")
        self.periods = KeyedTable(spark, f"{root}/02_silver/customer_history", "customer_id")

    def merge(self, crm: DataFrame) -> DataFrame:
        """Merge CRM extract rows and return the history. Of different rows of a customer in
        one extract, the smallest counts, nulls first; rows without a key are ignored."""
        shown = crm.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "extracted_at", *HISTORY_COLUMNS,
            mask_email("email_pessoal").alias("email_mascarado"), mask_phone("telefone").alias("telefone_mascarado"),
        )
        keys, columns = shown.select("customer_id").distinct(), shown.columns
        if self.shown.exists():
            shown = shown.unionByName(self.shown.rows_of(keys))
        states = shown.groupBy("customer_id", "extracted_at").agg(F.min(F.struct(*columns[2:])).alias("_v"))
        self.shown.replace(states.select("customer_id", "extracted_at", "_v.*"), keys)
        self.periods.replace(unchanged_periods(self.shown.rows_of(keys), "customer_id", "extracted_at"), keys)
        return self.periods.read()


def silver_customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Protected CRM values of each customer as periods of unchanged values."""
    history = CustomerHistory(spark, storage.new_run_root(spark, "silver_customer_history"))
    return history.merge(read_extract(spark, source_dir, "crm_customers"))


_EMAIL_SQL = """CASE WHEN strpos(substr(email_pessoal, 2), '@') > 0
    THEN substr(email_pessoal, 1, 1) || '***@' || split_part(email_pessoal, '@', -1) ELSE email_pessoal END"""
_PHONE_SQL = r"regexp_replace(telefone, '[0-9]{4}(\n?)$', '****\1')"
_SHOWN = ", ".join([*HISTORY_COLUMNS, "email_mascarado", "telefone_mascarado"])
CUSTOMER_HISTORY_SQL = f"""
WITH shown AS (SELECT customer_id, extracted_at, {', '.join(HISTORY_COLUMNS)}, {_EMAIL_SQL} AS email_mascarado,
                      {_PHONE_SQL} AS telefone_mascarado FROM crm_customers WHERE customer_id IS NOT NULL),
states AS (SELECT * FROM shown QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at
           ORDER BY {', '.join(c + ' NULLS FIRST' for c in _SHOWN.split(', '))}) = 1),
starts AS (SELECT * FROM states QUALIFY row({_SHOWN}) IS DISTINCT FROM
           lag(row({_SHOWN})) OVER (PARTITION BY customer_id ORDER BY extracted_at))
SELECT customer_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to, {_SHOWN}
FROM starts
"""


def gold_point_in_time_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Churn features of each distinct CRM extract row with the newest billing row that had
    landed by then, so that nothing learned later leaks into training."""
    salt = job_salt(salt)
    crm = read_extract(spark, source_dir, "crm_customers").distinct()
    erp = drop_incomplete(read_extract(spark, source_dir, "erp_billing"), CHURN_POLICY.required)
    # Ties are settled by raw values, and only among rows that landed together. After that,
    # values are protected, because the search for the newest row stores its input.
    best = F.min(newest_row(erp.drop("customer_id", "landed_at"), ["extracted_at"])).alias("_best")
    erp = erp.where("customer_id IS NOT NULL").groupBy("customer_id", "landed_at").agg(best)
    # The grouping columns are kept as they are, so that the search groups by them without another shuffle.
    values = [F.col("_best").getField(c).alias(c) for c in ("extracted_at", *CHURN_POLICY.erp_columns)]
    erp = erp.select("customer_id", "landed_at", *values)
    crm, erp = layers.protect_silo(crm, salt), layers.protect_silo(erp, salt)
    # As bytes, digests take half the room while rows are sorted and stored.
    erp = erp.withColumn("cpf_anonimizado", F.unhex("cpf_anonimizado"))
    pairs = latest_known(crm, erp, "customer_id", "extracted_at", "landed_at", ERP_ORDER)
    facts = {c: F.col("fact").getField(c) for c in erp.columns if c != "customer_id"}
    facts["cpf_anonimizado"] = F.lower(F.hex(facts["cpf_anonimizado"]))
    columns = [facts[c].alias(c) if c in facts else F.col(c) for c in layers.silver_columns()]
    return layers.gold_features(pairs.select(columns[0], F.col("extracted_at").alias("observed_at"), *columns[1:]))


GOLD_POINT_IN_TIME_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS row_id FROM (SELECT DISTINCT * FROM crm_customers)),
pairs AS (
  SELECT c.*, e.* EXCLUDE (customer_id, extracted_at), {amount_sql('e.TotalCharges')} AS total_num
  FROM c JOIN erp_billing e ON c.customer_id = e.customer_id AND e.landed_at <= c.extracted_at
  WHERE e.MonthlyCharges IS NOT NULL AND NOT isnan(e.MonthlyCharges)
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY e.extracted_at DESC, e.landed_at DESC, e.cpf NULLS FIRST,
    e.PaymentMethod NULLS FIRST, e.MonthlyCharges NULLS FIRST, e.TotalCharges NULLS FIRST,
    e.PaperlessBilling NULLS FIRST, e.tenure NULLS FIRST) = 1)
SELECT customer_id, extracted_at AS observed_at, SeniorCitizen, InternetService, TechSupport, Contract, PaymentMethod,
       tenure, lower(sha256(cpf || 'fixture-salt')) AS cpf_anonimizado, {_EMAIL_SQL} AS email_mascarado,
       {_PHONE_SQL} AS telefone_mascarado,
       CAST(coalesce(Churn = 'Yes', false) AS INTEGER) AS churn_label,
       CAST(coalesce(gender = 'Female', false) AS INTEGER) AS is_female,
       CAST(coalesce(Partner = 'Yes', false) AS INTEGER) AS has_partner,
       CAST(coalesce(Dependents = 'Yes', false) AS INTEGER) AS has_dependents,
       CAST(coalesce(PaperlessBilling = 'Yes', false) AS INTEGER) AS paperless_billing,
       MonthlyCharges AS monthly_charges_num,
       CASE WHEN total_num IS NULL OR isnan(total_num) THEN 0.0 ELSE total_num END AS total_charges_num
FROM pairs
"""


def gold_k_anonymous_release_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Current Gold without keys, each combination of identifying traits shared by at least
    ``k`` customers; traits are blanked where needed, and customers left over withheld."""
    raw = set(CHURN_POLICY.raw_columns)
    crm = latest_crm(read_extract(spark, source_dir, "crm_customers"))
    erp = latest_billing(read_extract(spark, source_dir, "erp_billing"))
    customers = crm.select("customer_id", *[c for c in CHURN_POLICY.crm_columns if c not in raw]).join(
        erp.select("customer_id", *[c for c in CHURN_POLICY.erp_columns if c not in raw]), "customer_id"
    )
    return k_anonymous(layers.gold_features(customers).select(*TRAITS, *RELEASED), TRAITS, SUPPRESSION_ORDER, k)


def _release_sql(k: int) -> str:
    kept = ", ".join(RELEASED)
    steps, results = [], []
    for level in range(len(SUPPRESSION_ORDER) + 1):
        shown = [c for c in TRAITS if c not in SUPPRESSION_ORDER[:level]]
        source = f"(SELECT * EXCLUDE (n) FROM level{level - 1} WHERE n < {k})" if level else "gold"
        group = f"PARTITION BY {', '.join(shown)}" if shown else ""
        steps.append(f"level{level} AS (SELECT *, count(*) OVER ({group}) AS n FROM {source})")
        traits = ", ".join(c if c in shown else f"NULL AS {c}" for c in TRAITS)
        results.append(f"SELECT {traits}, {level} AS suppressed, {kept} FROM level{level} WHERE n >= {k}")
    return f"""
WITH gold AS (SELECT SeniorCitizen, Contract, tenure, InternetService, TechSupport, PaymentMethod,
       CAST(coalesce(gender = 'Female', false) AS INTEGER) AS is_female,
       CAST(coalesce(Partner = 'Yes', false) AS INTEGER) AS has_partner,
       CAST(coalesce(Dependents = 'Yes', false) AS INTEGER) AS has_dependents,
       CAST(coalesce(PaperlessBilling = 'Yes', false) AS INTEGER) AS paperless_billing,
       CAST(coalesce(Churn = 'Yes', false) AS INTEGER) AS churn_label FROM ({CURRENT_SILVER_SQL})),
{', '.join(steps)}
{' UNION ALL '.join(results)}
"""


K_ANONYMOUS_RELEASE_SQL = _release_sql(5)


def customer_erasure_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Customers who asked for deletion, removed from every version of stored Bronze, Silver
    and Gold: one row per customer with the rows removed from each table."""
    salt, root = job_salt(salt), storage.new_run_root(spark, "customer_erasure")
    crm, erp = (read_extract(spark, source_dir, name) for name in ("crm_customers", "erp_billing"))
    layers.medallion_refresh(spark, crm, erp, root, salt, refuse_leaks=False)
    tables = {
        "bronze_crm_rows": layers.layer_table(spark, root, layers.BRONZE, "crm_customers"),
        "bronze_billing_rows": layers.layer_table(spark, root, layers.BRONZE, "erp_billing"),
        "silver_rows": layers.layer_table(spark, root, layers.SILVER, layers.SILVER_TABLE),
        "gold_rows": layers.layer_table(spark, root, layers.GOLD, layers.GOLD_TABLE),
    }
    return erase_keys(tables, read_extract(spark, source_dir, "deletion_requests"), "customer_id", "requested_at")


CUSTOMER_ERASURE_SQL = f"""
WITH silver AS (SELECT customer_id, count(*) AS n FROM ({PROTECTED_SILVER_SQL}) GROUP BY customer_id),
crm AS (SELECT customer_id, count(*) AS n FROM crm_customers GROUP BY customer_id),
erp AS (SELECT customer_id, count(*) AS n FROM erp_billing GROUP BY customer_id)
SELECT r.customer_id, r.first_requested_at, coalesce(crm.n, 0) AS bronze_crm_rows,
       coalesce(erp.n, 0) AS bronze_billing_rows, coalesce(silver.n, 0) AS silver_rows, coalesce(silver.n, 0) AS gold_rows
FROM (SELECT customer_id, min(requested_at) AS first_requested_at FROM deletion_requests
      WHERE customer_id IS NOT NULL GROUP BY customer_id) r
LEFT JOIN crm USING (customer_id) LEFT JOIN erp USING (customer_id) LEFT JOIN silver USING (customer_id)
"""


def gold_surrogate_keys_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Gold with a lasting number in place of the customer key. The table of numbers is stored
    apart, and the customers of the latest month join it after the others have theirs."""
    salt, root = job_salt(salt), storage.new_run_root(spark, "gold_surrogate_keys")
    crm, erp = (read_extract(spark, source_dir, name) for name in ("crm_customers", "erp_billing"))
    seen = crm.select("customer_id", "extracted_at").union(erp.select("customer_id", "extracted_at"))
    seen = seen.where("customer_id is not null").groupBy("customer_id").agg(F.min("extracted_at").alias("since"))
    latest = seen.agg(F.date_trunc("month", F.max("since"))).first()[0]
    numbers = SurrogateKeys(spark, f"{root}/keys/customers", "customer_id")
    numbers.add(seen.where(F.col("since") < F.lit(latest)), "since", salt)
    keys = numbers.add(seen, "since", salt)
    gold = layers.layer_table(spark, root, layers.GOLD, layers.GOLD_TABLE)
    gold.write(layers.gold_features(layers.silver_protect(crm, erp, salt)))
    released = layers.layer_table(spark, root, layers.GOLD, "features_released")
    rows = silo_join(gold.read(), keys, "customer_id")
    released.write(rows.select("customer_key", *[c for c in gold.read().columns if c != "customer_id"]))
    return released.read()


SURROGATE_GOLD_SQL = f"""
WITH seen AS (SELECT customer_id, min(extracted_at) AS since FROM
  (SELECT customer_id, extracted_at FROM crm_customers UNION ALL SELECT customer_id, extracted_at FROM erp_billing)
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
keys AS (SELECT customer_id, row_number() OVER (ORDER BY date_trunc('month', since), sha256(customer_id || 'fixture-salt')) AS customer_key FROM seen)
SELECT customer_key, g.* EXCLUDE (customer_id) FROM ({GOLD_FEATURES_SQL}) g JOIN keys USING (customer_id)
"""
