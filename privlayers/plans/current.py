"""Current Silver: one protected record per customer, from each silo's latest extract.

The merge keeps, per customer and silo, the newest raw row: greatest
``extracted_at`` (billing: then greatest ``landed_at``), then the smallest row
comparing all columns in table order. That choice is a maximum, so merging is
associative, commutative and idempotent: batches of extracts in any order,
or the same batch twice, give the same current state, and a late extract
never replaces a newer one.

The state needed to keep merging is the latest raw row per customer and silo,
which holds personal data, so it is stored with Bronze. Silver is derived from
it: protected columns plus the extract time of each merged record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.functions.privacy import check_salt
from privlayers.operators.tables import drop_incomplete, latest_per_key
from privlayers.plans.layers import protect_columns
from privlayers.plans.policy import CHURN_POLICY, ProtectionPolicy
from privlayers.sources.keyed import KeyedTable

CRM_ORDER = ("extracted_at",)
ERP_ORDER = ("extracted_at", "landed_at")


def latest_crm(crm: DataFrame, key: str = "customer_id") -> DataFrame:
    return latest_per_key(crm, key, CRM_ORDER)


def latest_billing(erp: DataFrame, policy: ProtectionPolicy = CHURN_POLICY) -> DataFrame:
    return latest_per_key(drop_incomplete(erp, policy.required), policy.key, ERP_ORDER)


def current_silver(crm_state: DataFrame, erp_state: DataFrame, salt: str,
                   policy: ProtectionPolicy = CHURN_POLICY) -> DataFrame:
    """Protected record per customer present in both latest states, with the
    extract times of the two merged rows."""
    key = policy.key
    c = crm_state.select(key, *policy.crm_columns, F.col("extracted_at").alias("crm_extracted_at"))
    e = erp_state.select(key, *policy.erp_columns, F.col("extracted_at").alias("erp_extracted_at"))
    # One row per key on each side, so this join has no hot key.
    joined = c.join(e, key, "inner")
    protected = protect_columns(joined, salt, policy)
    tail = ["crm_extracted_at", "erp_extracted_at"]
    return protected.select(*[x for x in protected.columns if x not in tail], *tail)


class CurrentSilver:
    """Stored current state (raw latest rows in Bronze) and the Silver derived from it.

    A merge reads and rewrites only the partitions that the batch's customers belong to."""

    def __init__(self, spark: SparkSession, root: str, salt: str, policy: ProtectionPolicy = CHURN_POLICY):
        self.salt, self.policy = salt, policy
        keyed = lambda path: KeyedTable(spark, f"{root}/{path}", policy.key)
        self.crm_state = keyed("01_bronze/crm_current")
        self.erp_state = keyed("01_bronze/erp_current")
        self.silver = keyed("02_silver/telco_churn_silver_current")

    def merge(self, crm_batch: DataFrame, erp_batch: DataFrame) -> DataFrame:
        """Merge a batch of extracts and return the current Silver."""
        check_salt(self.salt)
        key = self.policy.key
        keys = crm_batch.select(key).union(erp_batch.select(key)).where(F.col(key).isNotNull()).distinct()

        def merged(table: KeyedTable, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
            if table.exists():
                batch = table.rows_of(keys).unionByName(batch)
            table.replace(reduce(batch), keys)
            return table.rows_of(keys)

        crm = merged(self.crm_state, crm_batch, lambda df: latest_crm(df, key))
        erp = merged(self.erp_state, erp_batch, lambda df: latest_billing(df, self.policy))
        self.silver.replace(current_silver(crm, erp, self.salt, self.policy), keys)
        return self.read()

    def read(self) -> DataFrame:
        return self.silver.read()
