"""Lenient parsing of amount text into doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with a dot and an optional exponent, after trimming.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(c: str | Column) -> Column:
    """Amount text as a double; text that does not parse gives null, never an error.

    Outer white space is trimmed. Accepted: a decimal number with a dot and an
    optional exponent (``1e3`` is 1000.0), or ``NaN`` / ``Infinity`` with an
    optional sign in any case. Blank, empty, null, a decimal comma, ``N/A``,
    ``-`` and other text give null. Spark's own cast also accepts forms such
    as ``1.5d`` or hexadecimal, so the text is checked against a pattern
    first; the cast itself is ``try_cast`` so ANSI mode never fails the job.
    """
    v = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(v, r"^\s+|\s+$", "")
    low = F.lower(t)
    return (
        F.when(t.rlike(_NUMBER), t.try_cast("double"))
        .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == "-infinity", F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
