"""Stored layers kept equal to a full rebuild while source rows are added, corrected and deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.privacy import check_salt
from privlayers.operators.joins import key_partition
from privlayers.plans.layers import gold_features, silver_protect
from privlayers.sources.keyed import KeyedTable

KEY = "customer_id"


class ChangedLayers:
    """Bronze, Silver and Gold to which batches of changes are applied.

    Billing rows are added. A CRM row replaces its customer's rows of earlier extracts. A
    deletion request removes its customer from every layer, for good: rows that arrive later
    stay out. A batch reads and rewrites only the partitions that its customers belong to, and
    makes these anew as a whole: looking for single customers in them would shuffle as many rows
    again. Rows without a key can't be joined and are left out.
    """

    def __init__(self, spark: SparkSession, root: str, salt: str):
        check_salt(salt)
        self.salt, self.applied = salt, f"{root}/01_bronze/applied"
        names = ("01_bronze/crm_current", "01_bronze/erp_billing", "01_bronze/erased", "02_silver/current", "03_gold/current")
        self.crm, self.erp, self.erased, self.silver, self.gold = (KeyedTable(spark, f"{root}/{n}", KEY) for n in names)

    def apply(self, batch: int, crm: DataFrame, erp: DataFrame, requests: DataFrame) -> None:
        """Apply the changes numbered ``batch``. A run that stopped midway is made good by
        applying its batch again; a batch that was applied to the end is passed over."""
        spark, done = crm.sparkSession, f"{self.applied}/{batch}"
        if storage.path_exists(spark, f"{done}/_SUCCESS"):
            return
        crm, erp = (df.where(F.col(KEY).isNotNull()).withColumn("batch", F.lit(batch)) for df in (crm, erp))
        asked = requests.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        self.erased.replace(asked, asked)
        gone = self.erased.read()

        keys = reduce(DataFrame.union, [df.select(KEY) for df in (crm, erp, asked)])
        tables = (self.crm, self.erp, self.silver, self.gold)
        first = 0 if all(t.exists() for t in tables) else self.crm.buckets(keys.distinct())
        numbers = {t: t.buckets(keys) if t.exists() else first for t in tables}
        most = max(numbers.values())
        touched = self.crm.touched(keys, most)
        # The numbers are powers of two times the same one, so the partitions of each table follow.
        parts = {t: (n, sorted({b % n for b in touched})) for t, n in numbers.items()}

        def stored(table: KeyedTable, rows: DataFrame) -> DataFrame:
            """The stored rows, without an earlier attempt at this batch and the customers who are gone."""
            kept = table.part(*parts[table]).where(F.col("batch") != batch) if table.exists() else rows.limit(0)
            return kept.join(gone, KEY, "left_anti")

        n = numbers[self.crm]
        rows = stored(self.crm, crm).unionByName(crm.join(gone, KEY, "left_anti"))
        rows = rows.withColumn("_part", key_partition(KEY, n)).repartition(n, "_part")
        latest = F.max("extracted_at").over(Window.partitionBy("_part", KEY))
        rows = rows.withColumn("_latest", latest).where("extracted_at = _latest").drop("_part", "_latest")
        self.crm.rewrite(*parts[self.crm], rows)
        self.erp.rewrite(*parts[self.erp], stored(self.erp, erp), erp.join(gone, KEY, "left_anti"))

        silos = [t.part(*parts[self.silver]) for t in (self.crm, self.erp)]
        self.silver.rewrite(*parts[self.silver], silver_protect(*silos, self.salt, partitions=numbers[self.silver]))
        self.gold.rewrite(*parts[self.gold], gold_features(self.silver.part(*parts[self.gold])))
        spark.range(0).write.mode("overwrite").parquet(done)
