"""Numeric model inputs: categories and scales learnt from training rows and applied to any others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers.operators.features import MAX_CATEGORIES, flag


def _finite(column: str) -> Column:
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


@dataclass(frozen=True)
class ModelInputs:
    """Categories of text columns, and mean and population standard deviation of numeric ones.

    Rows that come after fitting change neither, so a model always gets inputs of the same meaning.
    """

    categories: Mapping[str, tuple[str, ...]]
    scales: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, training: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> ModelInputs:
        """Learn from ``training``: distinct values of ``texts``, compared exactly and ordered by
        their UTF-8 bytes, and the finite values of ``numbers``. Nulls don't count. More than
        ``MAX_CATEGORIES`` values in all text columns together raise an error."""
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("category")) for c in texts]))
        found = training.select(cells.alias("cell")).select("cell.*").where("category is not null").distinct()
        found = found.limit(MAX_CATEGORIES + 1).collect()
        if len(found) > MAX_CATEGORIES:
            raise ValueError(f"{', '.join(texts)} have more than {MAX_CATEGORIES} categories")
        moments = training.agg(*[f(_finite(c)).alias(f"{name} {c}") for c in numbers for name, f in (("mean", F.mean), ("spread", F.stddev_pop))]).first()
        return cls(
            {c: tuple(sorted((r.category for r in found if r.source == c), key=str.encode)) for c in texts},
            {c: (moments[f"mean {c}"], moments[f"spread {c}"]) for c in numbers},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Store categories and scales as a new table; an existing one is an error."""
        rows = [(c, list(values), None, None) for c, values in self.categories.items()]
        rows += [(c, None, mean, spread) for c, (mean, spread) in self.scales.items()]
        spark.createDataFrame(rows, "source string, categories array<string>, mean double, spread double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelInputs:
        rows = spark.read.parquet(path).collect()
        return cls(
            {r.source: tuple(r.categories) for r in rows if r.categories is not None},
            {r.source: (r["mean"], r.spread) for r in rows if r.categories is None},
        )

    def one_hot(self, column: str) -> Column:
        """A list with 1 in the place of the row's category and 0 elsewhere; all 0 for null and unknown values."""
        return F.array(*[flag(column, value) for value in self.categories[column]]).cast("array<int>")

    def scaled(self, column: str) -> Column:
        """The value's distance from the mean in standard deviations; null if the value is
        missing or not finite, or if the training values didn't differ."""
        mean, spread = self.scales[column]
        return (_finite(column) - mean) / spread if spread else F.lit(None).cast("double")
