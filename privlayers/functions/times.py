"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_micros(c: str | Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970-01-01 00:00:00.

    For ``timestamp_ntz`` the value is built from its date and clock fields,
    which read the wall clock as written, with no time-zone conversion (a
    cast to ``timestamp`` would go through the session zone and its
    daylight-saving gaps). Zone-aware timestamps use ``unix_micros``.
    """
    v = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.TimestampNTZType):
        day = F.unix_date(F.to_date(v)).cast("long")
        clock = (
            F.hour(v).cast("long") * 3_600_000_000
            + F.minute(v).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), v) * 1_000_000).cast("long")
        )
        return day * 86_400_000_000 + clock
    return F.unix_micros(v)
