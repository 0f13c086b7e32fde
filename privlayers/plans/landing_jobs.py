"""Job over the raw landing lines of CRM exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privlayers import storage
from privlayers.sources import landing
from privlayers.sources.extracts import read_extract
from privlayers.sources.snapshots import SnapshotTable


def landing_csv_parse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed CRM rows parsed from the landing lines; the quarantine (line and
    reason) and the per-file report are stored beside them."""
    root = storage.new_run_root(spark, "landing_csv_parse")
    # Parse once: the classified lines are stored, and the quarantine, the
    # report and the typed rows are read from them without parsing again.
    stored = SnapshotTable(spark, f"{root}/crm_landing_classified")
    stored.write(landing.classify_lines(read_extract(spark, source_dir, "crm_landing_lines")))
    classified = stored.read()
    SnapshotTable(spark, f"{root}/crm_quarantine").write(landing.quarantined_lines(classified))
    SnapshotTable(spark, f"{root}/crm_landing_report").write(landing.file_report(classified))
    return landing.parsed_rows(classified)
