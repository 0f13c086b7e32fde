"""Helpers shared by the text operators: words, and rows with numbers of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space is the ASCII space and the control characters tab to carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words in ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


# A number of its own for every row: ids may be missing or repeated.
ROW = "document row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``. Store it before rows are matched by it: in another plan, or
    when a task runs again, the same row may get another number."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def smallest_id(id_col: str = "id") -> Column:
    """What has the smallest id for its minimum, a missing id only if there is no other; of
    equal ids, the first row's."""
    return F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Stored, numbered ``docs`` without the rows whose numbers ``dropped`` holds."""
    return docs.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)
