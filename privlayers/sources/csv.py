"""CSV extracts: writing them and reading them back exactly.

The options keep what plain defaults lose: outer spaces (no trimming on
either side), quotes inside fields (doubled), line breaks inside quoted
fields (multi-line reading), and the difference between null (an empty
field) and empty text (a quoted empty field). Each output partition becomes
one file with its own header.

A quoted field may hold line breaks, so a task that starts in the middle of a
file can't tell whether a line starts a record. Spark therefore reads such a
file in one task. A file larger than a task's share is read in blocks here:
the quotes before a block say whether it starts inside a quoted field.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers import storage

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_COMMON = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": _TS,
    "encoding": "UTF-8",
}
# Unquoted empty fields reach the reader as "no value" while quoted empty
# fields are empty text; a null marker that never occurs keeps them apart.
_NULL_MARKER = "\u0000"


_NEEDS_QUOTES = r'(?s)^\z|[,"\r\n]|^\s|\s\z'


def _render(field: T.StructField):
    """Text of one CSV field: null is an empty field; text that is empty,
    holds a comma, quote or line break, or has outer white space is quoted
    with inner quotes doubled."""
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(c.rlike(_NEEDS_QUOTES), quoted).otherwise(c)
    elif isinstance(dt, T.TimestampNTZType):
        # Formatting functions would read it in the session's time zone; a cast doesn't.
        plain = c.cast("string")
        fraction = F.when(F.contains(plain, F.lit(".")), F.substring_index(plain, ".", -1)).otherwise("")
        seconds = F.replace(F.substring_index(plain, ".", 1), F.lit(" "), F.lit("T"))
        text = F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))
    elif isinstance(dt, T.TimestampType):
        text = F.date_format(c, _TS + "XXX")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, replacing earlier output at ``path``.

    Lines are rendered by Spark expressions; each output file starts with
    the header, added per partition as its lines stream through.
    """
    header = ",".join(
        f'"{n}"' if any(ch in n for ch in ',"\r\n') else n for n in df.columns
    )
    line = F.concat_ws(",", *[_render(f) for f in df.schema.fields])
    # Row numbers start anew in each partition, which becomes a file: its first line
    # brings the header along. One more file holds the header alone, for empty tables.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    # Spark would merge it into the other file if both sides had a single partition.
    alone = df.sparkSession.range(0, 1, 1, 2).select(F.lit(header).alias("value"))
    lines.union(alone).write.mode("overwrite").option("lineSep", "\n").text(path)


def _pieces(starting_inside: frozenset[tuple[str, int]]):
    """Lines of a block as records. A record that goes on in another block, or comes from the
    one before, leaves in pieces; ``opens`` is true for its first."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, inside, opens, held, skip, made = None, False, False, [], False, []

        def cut_off() -> list[tuple]:
            return [(*at, opens, "\n".join(held))] if held else []

        for batch in batches:
            for file, block, line in zip(*[c.to_pylist() for c in batch.columns]):
                if (file, block) != at:
                    made += cut_off()
                    at, held = (file, block), []
                    inside = at in starting_inside
                    opens, skip = not inside, block == 0
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    if not skip:  # a file's first record is its header
                        made.append((*at, None if opens else False, "\n".join(held)))
                    held, opens, skip = [], True, False
            yield _as_batch(made)
            made = []
        yield _as_batch(cut_off())

    return of_batches


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"file": pa.string(), "block": pa.int64(), "opens": pa.bool_(), "record": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with a header as text, each file read by many tasks.

    Quotes may stand only around and, doubled, inside quoted fields, as ``csv_sink`` writes them."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # At most one row per block of a file reaches the driver.
    inside = blocks.withColumn("before", before).where("before % 2 = 1").select("file", "block").collect()
    pieces = lines.mapInArrow(_pieces(frozenset(map(tuple, inside))), "file string, block long, opens boolean, record string")
    # At most two pieces per block: a record's end, then another's beginning.
    parts = pieces.where("opens IS NOT NULL")
    order = Window.partitionBy("file").orderBy("block", "opens")
    parts = parts.withColumn("n", F.sum(F.col("opens").cast("int")).over(order))
    joined = parts.groupBy("file", "n").agg(F.sort_array(F.collect_list(F.struct("block", "opens", "record"))).alias("parts"))
    joined = joined.select(F.array_join("parts.record", "\n").alias("record"))
    records = pieces.where("opens IS NULL").select("record").union(joined)
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


class NoCsvFiles(FileNotFoundError):
    """The path holds no CSV file."""


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header, with ``schema`` or inferring column types.

    Inferred zone-less timestamps are typed ``timestamp_ntz`` (wall-clock
    values, as the extracts write them). A path without files is an error.
    """
    options = {**_COMMON, "timestampFormat": _TS, "emptyValue": "", "nullValue": _NULL_MARKER}
    reader = spark.read.options(**options)
    files = spark.read.text(path).inputFiles()
    if not files:
        raise NoCsvFiles(f"no CSV file under {path}")
    whole = reader.option("multiLine", True)
    share = storage.byte_setting(spark, "spark.sql.files.maxPartitionBytes")
    large = any(storage.file_bytes(spark, f) > share for f in files)
    if schema is None:
        if large:
            names = whole.csv(path).columns
            rows = csv_records(spark, path).rdd.map(lambda r: r.record)
            inferred = reader.option("header", False).option("inferSchema", True).csv(rows).schema
            inferred = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, inferred)])
        else:
            inferred = whole.option("inferSchema", True).csv(path).schema
        # Zone-less text must never pass through the session's time zone.
        schema = T.StructType([
            T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
            for f in inferred
        ])
    if not large:
        return whole.schema(schema).csv(path)
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    fields = {k: str(v) for k, v in options.items() if k != "header"}
    return csv_records(spark, path).select(F.from_csv("record", ddl, fields).alias("r")).select("r.*")
