"""Parsing raw lines of CRM CSV export files into typed rows, with a quarantine.

Each stored line is one CSV record without its terminator (a quoted field may
hold a line break inside it). Parsing is per line with built-in expressions,
so it runs in the scan's tasks with no shuffle:

* a leading byte-order mark is ignored; empty lines and header lines are skipped;
* a line is well formed when it is a comma-separated sequence of fields, each
  either unquoted (no quote, no comma) or quoted (``"..."`` with ``""`` for
  one quote, closed right before a comma or the end);
* it then needs 13 fields, an empty or integer ``SeniorCitizen`` and an empty
  or ``yyyy-MM-dd HH:mm:ss`` ``extracted_at``;
* an empty unquoted field is null and a quoted empty field is empty text.

Patterns use possessive quantifiers over runs of characters, so very long
fields never exhaust the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlayers.operators.tables import spread
from privlayers.sources.extracts import CRM_SCHEMA

HEADER = ",".join(f.name for f in CRM_SCHEMA.fields)
N_FIELDS = len(CRM_SCHEMA.fields)
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
WELL_FORMED = rf"(?s)^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
FIELD_TOKEN = rf"(?s)(?<=^|,)({_FIELD})(?=,|\z)"
_INTEGER = r"^[+-]?[0-9]+\z"
_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

GOOD, SKIPPED, QUARANTINED = "good", "skipped", "quarantined"


def _field_value(f: Column) -> Column:
    body = F.substring(f, F.lit(2), F.length(f) - 2)
    return (
        F.when(f.startswith('"'), F.regexp_replace(body, '""', '"'))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


def _timestamp(v: Column) -> Column:
    parts = [F.regexp_extract(v, _TIMESTAMP, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*parts)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` (good, skipped, quarantined), a
    ``reason`` for quarantined lines, and the parsed CRM columns."""
    lines = spread(lines)
    line = F.regexp_replace(F.col("line"), "^\ufeff", "")
    fields = F.regexp_extract_all(line, F.lit(FIELD_TOKEN), 1)
    staged = lines.select(
        "file_name", "line_no", "line",
        line.alias("_line"),
        F.transform(fields, _field_value).alias("_v"),
    )
    v = F.col("_v")
    senior = F.get(v, 5)
    stamp = F.get(v, N_FIELDS - 1)
    senior_ok = senior.isNull() | (senior == "") | (senior.rlike(_INTEGER) & senior.try_cast("int").isNotNull())
    stamp_ok = stamp.isNull() | (stamp == "") | (stamp.rlike(_TIMESTAMP) & _timestamp(stamp).isNotNull())
    skipped = (F.col("_line") == "") | (F.col("_line") == HEADER)
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(~F.col("_line").rlike(WELL_FORMED), F.lit("malformed_quotes"))
        .when(F.size(v) != N_FIELDS, F.lit("field_count"))
        .when(~senior_ok, F.lit("bad_senior_citizen"))
        .when(~stamp_ok, F.lit("bad_extracted_at"))
    )
    status = F.when(skipped, SKIPPED).when(reason.isNotNull(), QUARANTINED).otherwise(GOOD)
    typed = []
    for i, f in enumerate(CRM_SCHEMA.fields):
        if f.name == "SeniorCitizen":
            typed.append(F.when(senior != "", senior.try_cast("int")).alias(f.name))
        elif f.name == "extracted_at":
            typed.append(F.when(stamp != "", _timestamp(stamp)).alias(f.name))
        else:
            typed.append(F.get(v, i).alias(f.name))
    return staged.select("file_name", "line_no", "line", status.alias("status"), reason.alias("reason"), *typed)


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed CRM rows of the well-formed data lines."""
    return classified.filter(F.col("status") == GOOD).select(
        "file_name", "line_no", *[f.name for f in CRM_SCHEMA.fields]
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with their reason."""
    return classified.filter(F.col("status") == QUARANTINED).select("file_name", "line_no", "line", "reason")


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: good, skipped and quarantined lines."""
    return classified.groupBy("file_name").agg(*[
        F.count_if(F.col("status") == s).alias(s) for s in (GOOD, SKIPPED, QUARANTINED)
    ])
