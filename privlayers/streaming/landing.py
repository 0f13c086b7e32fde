"""Streaming parse of landed CRM export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from privlayers.sources import landing
from privlayers.sources.extracts import LANDING_SCHEMA


def stream_landing_parse(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse landed line files into typed CRM rows and a quarantine.

    Each batch writes ``<out>/parsed/batch_<id>`` and
    ``<out>/quarantine/batch_<id>``, replacing that batch's folders if the
    batch is replayed after a failure, so every line is written once.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        classified = landing.classify_lines(batch).persist()
        landing.parsed_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/parsed/batch_{batch_id:09d}")
        landing.quarantined_lines(classified).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_{batch_id:09d}"
        )
        classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_parsed(spark: SparkSession, out_dir: str, part: str = "parsed") -> DataFrame:
    """All rows written so far by ``stream_landing_parse`` (``parsed`` or ``quarantine``)."""
    return spark.read.parquet(f"{out_dir}/{part}/batch_*")
