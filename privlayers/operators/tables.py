"""Row and column operators of the cleaning stages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers.functions.times import epoch_micros

_FLOATS = (T.DoubleType, T.FloatType)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATS)


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy row-wise work, but only
    when the input has fewer partitions than the cluster has cores (a small
    or unsplittable source). Large inputs already arrive in many splits and
    are returned unchanged, so they pay no extra shuffle.

    Call it on a source read (scan, filter, projection) only: counting the
    partitions of a plan that holds a shuffle runs that shuffle under adaptive
    execution, so the work would be done twice."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def silo_split(
    df: DataFrame, key: str, silos: Mapping[str, Sequence[str]], key_as: str | None = None
) -> dict[str, DataFrame]:
    """Split a wide table into column subsets that keep every row.

    Each silo is the key (renamed to ``key_as``) followed by its columns; no
    row is dropped or merged, repeats included.
    """
    out = key_as or key
    return {
        name: df.select(F.col(key).alias(out), *[F.col(c) for c in cols])
        for name, cols in silos.items()
    }


def stack_silos(silos: Mapping[str, DataFrame], label: str = "silo") -> DataFrame:
    """Stack silos into one table: a label column, then the union of columns."""
    parts = [df.select(F.lit(name).alias(label), "*") for name, df in silos.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p, allowMissingColumns=True)
    return result


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Remove rows whose required column is null, or NaN for doubles.

    ``isNotNull`` is written out so that it reaches the Parquet scan as a
    pushed filter (``na.drop`` compiles to a predicate that does not).
    """
    cond = None
    for name in required:
        c = F.col(name)
        ok = c.isNotNull() & ~F.isnan(c) if _is_float(df, name) else c.isNotNull()
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)


def drop_identifiers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns; a name that is not in the table (exact match)
    raises instead of being ignored silently."""
    columns = list(columns)
    present = set(df.columns)
    unknown = [c for c in columns if c not in present]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    gone = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace null (and NaN for doubles) in the given columns by a constant."""
    unknown = [c for c in defaults if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot fill unknown columns: {unknown}")
    return df.select(*[
        F.when(missing(df, c), F.lit(defaults[c])).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in defaults else F.col(c)
        for c in df.columns
    ])


def exact_duplicate_drop(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row (null equals null, NaN equals NaN).

    Map-side partial aggregation collapses copies before the shuffle, so even
    a group of copies holding a large share of the table moves little data.
    """
    return df.distinct()


def _desc_key(df: DataFrame, name: str) -> list[Column]:
    """Sort fields that make ``min`` pick the greatest value (nulls last)."""
    c = F.col(name)
    dt = df.schema[name].dataType
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        v = epoch_micros(c, dt)
    elif isinstance(dt, T.DateType):
        v = F.unix_date(c)
    else:
        v = c
    return [c.isNull(), -v]


def newest_row(df: DataFrame, newest_first: Sequence[str]) -> Column:
    """A struct of all columns of ``df`` whose minimum is the newest row: the greatest
    ``newest_first`` values in order, then, among rows tying there, the smallest row
    comparing all columns in table order (nulls first, text by UTF-8 bytes)."""
    order = [f for n in newest_first for f in _desc_key(df, n)]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    return F.struct(*fields, *[F.col(f"`{c}`") for c in df.columns])


def latest_per_key(df: DataFrame, key: str, newest_first: Sequence[str]) -> DataFrame:
    """The newest row of each non-null key, as ``newest_row`` orders them.

    Written as one grouped ``min`` over a struct, so partial aggregation runs
    before the shuffle and a hot key never lands whole in one task.
    """
    best = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(newest_row(df.drop(key), newest_first)).alias("_best"))
    )
    return best.select(*[F.col(key) if c == key else F.col("_best").getField(c).alias(c) for c in df.columns])


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, then drop that column.

    Counts up to ``chunk`` explode in place. Larger counts first explode into
    chunk rows that a shuffle spreads over tasks, and only then into rows, so
    one huge group of copies never makes one task emit it all.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.filter(n <= chunk).withColumn("_i", F.explode(F.sequence(F.lit(1), n.cast("long"))))
    big = (
        df.filter(n > chunk)
        .withColumn("_c", F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("long") - 1)))
        .repartition(F.xxhash64(*[F.col(f"`{c}`") for c in cols], F.col("_c")))
        .withColumn(
            "_i",
            F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk).cast("long"), n - F.col("_c") * chunk))),
        )
        .drop("_c")
    )
    return small.unionByName(big).select(*[F.col(f"`{c}`") for c in cols])


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added and removed between two tables compared as multisets.

    A row occurring a times in ``old`` and b times in ``new`` appears |a-b|
    times, with ``change`` 'removed' when a > b and 'added' when b > a.
    One aggregation over both inputs (null equals null, NaN equals NaN).
    """
    cols = old.columns
    if [f.dataType for f in old.schema.fields] != [f.dataType for f in new.select(*cols).schema.fields]:
        raise ValueError("tables to compare must have the same columns and types")
    tagged = old.select("*", F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        new.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counts = tagged.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.sum("_a").alias("_a"), F.sum("_b").alias("_b")
    ).filter(F.col("_a") != F.col("_b"))
    labelled = counts.select(
        F.when(F.col("_a") > F.col("_b"), "removed").otherwise("added").alias("change"),
        *[F.col(f"`{c}`") for c in cols],
        F.abs(F.col("_a") - F.col("_b")).alias("_n"),
    )
    return repeat_rows(labelled, "_n")
