"""Streaming refresh of the stored layers from landed files of both silos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from privlayers import storage
from privlayers.functions.privacy import check_salt
from privlayers.plans.layers import BRONZE, GOLD, GOLD_TABLE, SILVER, SILVER_TABLE, gold_features, layer_table, silver_protect
from privlayers.sources.extracts import CRM_SCHEMA, ERP_SCHEMA


def stream_layers(
    spark: SparkSession, crm_dir: str, erp_dir: str, root: str, checkpoint_dir: str, salt: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Add landed CRM and billing rows to stored Bronze, Silver and Gold, by one stream of both silos.

    A batch may hold rows of one silo only, and is stored once even if a restart repeats it. Its
    rows are joined to all that stored Bronze holds of the other silo, so each pair is made once, by
    the batch that brings its later row, however far apart the two arrive. No streaming state
    is kept. Every batch reads Bronze, so few large batches cost less than many small ones.
    """
    check_salt(salt)
    storage.ensure_checkpoint_dir(spark)

    def landed(folder: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    crm_table, erp_table = (layer_table(spark, root, BRONZE, name) for name in ("crm_customers", "erp_billing"))
    silver, gold = layer_table(spark, root, SILVER, SILVER_TABLE), layer_table(spark, root, GOLD, GOLD_TABLE)

    def add(batch: DataFrame, batch_id: int) -> None:
        for table, silo in ((crm_table, "crm"), (erp_table, "erp")):
            table.append(batch.where(F.col(silo).isNotNull()).select(f"{silo}.*"), batch_id)
        # A restart repeats a batch from here on, too; its partitions are then overwritten.
        crm, erp = (table.appended().where(F.col("_batch") <= batch_id) for table in (crm_table, erp_table))
        new_crm, new_erp = (rows.where(F.col("_batch") == batch_id) for rows in (crm, erp))
        pairs = silver_protect(new_crm, erp, salt)
        if not new_erp.isEmpty():
            pairs = pairs.union(silver_protect(crm.where(F.col("_batch") < batch_id), new_erp, salt))
        silver.append(pairs, batch_id)
        gold.append(gold_features(silver.appended().where(F.col("_batch") == batch_id).drop("_batch")), batch_id)

    crm, erp = landed(crm_dir, CRM_SCHEMA), landed(erp_dir, ERP_SCHEMA)
    both = crm.select(F.struct("*").alias("crm"), F.lit(None).cast(ERP_SCHEMA).alias("erp")).union(
        erp.select(F.lit(None).cast(CRM_SCHEMA).alias("crm"), F.struct("*").alias("erp"))
    )
    writer = both.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    return [writer.trigger(**(trigger or {"availableNow": True})).start()]
