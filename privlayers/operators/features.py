"""Feature operators: 0/1 flags, one-hot columns and lenient amount casts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.functions.amounts import parse_amount

MAX_CATEGORIES = 1000


def flag(column: str, value: str) -> Column:
    """1 when ``column`` equals ``value`` exactly (case and spaces count), else 0.
    Null gives 0, never null."""
    return F.col(column).eqNullSafe(F.lit(value)).cast("int")


def binary_flags(df: DataFrame, flags: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Append one integer flag per ``(source, value, output)``."""
    return df.select("*", *[flag(src, val).alias(out) for src, val, out in flags])


def category_column_name(column: str, value: str) -> str:
    """``<column>_<value>`` in lower snake case, e.g. contract_one_year."""
    slug = re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")
    return f"{column.lower()}_{slug}"


def one_hot_columns(column: str, categories: Sequence[str]) -> list[Column]:
    """One 0/1 column per category, in sorted order; null gives all zeros."""
    cats = sorted(set(categories))
    names = [category_column_name(column, c) for c in cats]
    if len(set(names)) != len(names):
        raise ValueError(f"categories of {column} give clashing column names")
    return [flag(column, c).alias(n) for c, n in zip(cats, names)]


def one_hot(df: DataFrame, column: str, categories: Sequence[str] | None = None) -> DataFrame:
    """Expand ``column`` into one 0/1 column per category.

    Without ``categories`` the distinct non-null values are read from the data;
    more than ``MAX_CATEGORIES`` raises, so at most that many values ever reach
    the driver.
    """
    if categories is None:
        found = (
            df.select(column).filter(F.col(column).isNotNull()).distinct()
            .limit(MAX_CATEGORIES + 1).collect()
        )
        if len(found) > MAX_CATEGORIES:
            raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
        categories = [r[0] for r in found]
    new = one_hot_columns(column, categories)
    existing = set(df.columns)
    for c in categories:
        if category_column_name(column, c) in existing:
            raise ValueError(f"one-hot column {category_column_name(column, c)} already exists")
    return df.select("*", *new)


def _category_name(column: str) -> Column:
    """What ``category_column_name`` puts after the column's name, for each value of ``column``."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.col(column)), "[^0-9a-z]+", "_"), "^_|_$", "")


@dataclass(frozen=True)
class OneHotEncoder:
    """Categories learnt from one table and used for others, so that the tables a model
    is trained on and those it scores have the same columns.

    Values that differ only in case, spaces or punctuation are one category. Null, blank
    and unknown values give zeros in all columns.
    """

    categories: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES) -> OneHotEncoder:
        """Learn the categories of text ``columns`` in one read of ``df``. More than
        ``max_categories`` in all columns together raise an error."""
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("source"), _category_name(c).alias("category")) for c in columns]))
        known = df.select(cells.alias("cell")).select("cell.*").where("category <> ''").distinct()
        found = known.limit(max_categories + 1).collect()
        if len(found) > max_categories:
            raise ValueError(f"{', '.join(columns)} have more than {max_categories} categories")
        return cls({c: tuple(sorted(r.category for r in found if r.source == c)) for c in columns})

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the categories as a new table; an existing one is an error."""
        rows = [(i, c, list(names)) for i, (c, names) in enumerate(self.categories.items())]
        spark.createDataFrame(rows, "position int, source string, categories array<string>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneHotEncoder:
        return cls({r.source: tuple(r.categories) for r in spark.read.parquet(path).orderBy("position").collect()})

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with one 0/1 column per learnt category, in the same order for every table."""
        new = [
            (f"{c.lower()}_{name}", _category_name(c).eqNullSafe(F.lit(name)).cast("int"))
            for c, names in self.categories.items()
            for name in names
        ]
        taken = [name for name, n in Counter([*df.columns, *(name for name, _ in new)]).items() if n > 1]
        if taken:
            raise ValueError(f"one-hot columns already exist: {taken}")
        return df.select("*", *[value.alias(name) for name, value in new])


def lenient_cast(df: DataFrame, casts: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Append amount text parsed to double under new names; text that does not
    parse becomes null instead of failing the job (see ``parse_amount``)."""
    pairs = casts.items() if isinstance(casts, Mapping) else casts
    return df.select("*", *[parse_amount(src).alias(out) for src, out in pairs])
