"""Streaming jobs over landed billing extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from privlayers.functions.privacy import check_salt
from privlayers.operators.profiling import delay_micros
from privlayers.operators.tables import missing
from privlayers.plans.layers import silver_protect
from privlayers.sources.extracts import ERP_SCHEMA
from privlayers.sources.keyed import KeyedTable
from privlayers.sources.snapshots import SnapshotTable


def read_landed_billing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ERP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_bronze_billing(
    spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append landed billing rows to the Bronze folder unchanged, each exactly once."""
    rows = read_landed_billing(spark, landing_dir, max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", bronze_dir)
    return _start(writer.outputMode("append"), trigger)


def stream_silver_billing(
    spark: SparkSession, landing_dir: str, crm: KeyedTable, silver: SnapshotTable, checkpoint_dir: str,
    salt: str, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Protect landed billing rows against the stored CRM table and append them to Silver.

    A batch reads only the partitions of ``crm`` that hold its customers. Every joined pair is
    stored once, late rows included: a batch that a restart repeats replaces its first attempt.
    Keys that are hot in a batch are found and spread in its join.
    """
    check_salt(salt)
    rows = read_landed_billing(spark, landing_dir, max_files_per_trigger)

    def protect(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("customer_id").where("customer_id IS NOT NULL")
        silver.append(silver_protect(crm.near(keys), batch, salt), batch_id)

    return _start(rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(protect), trigger)


def daily_volume(rows: DataFrame, allowed_seconds: int = 2 * 24 * 3600) -> DataFrame:
    """Per extraction day: rows, rows without a charge, rows landed late."""
    delay = delay_micros(rows, "extracted_at", "landed_at")
    return rows.groupBy(F.to_date("extracted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(missing(rows, "MonthlyCharges")).alias("missing_charge"),
        F.count_if(delay > F.lit(allowed_seconds * 1_000_000)).alias("late_rows"),
    )


def stream_daily_volume(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, keep_versions: int = 10,
) -> StreamingQuery:
    """Keep a stored table of running daily counts up to date as rows land.

    The counts live in the checkpoint's state store (one row per day, so the
    state stays small) and no watermark is set, so late rows still update
    their day. Each batch stores the complete table as a new snapshot version;
    a replayed batch stores the same counts again, never double counts. The
    latest ``keep_versions`` versions stay readable.
    """
    rows = read_landed_billing(spark, landing_dir, max_files_per_trigger)
    table = SnapshotTable(spark, table_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)
        table.purge(keep_versions)

    writer = daily_volume(rows).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
    return _start(writer.foreachBatch(store), trigger)
