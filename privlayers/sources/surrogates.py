"""Lasting numbers in place of keys that could be joined back to raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.functions.privacy import check_salt, salted_hash
from privlayers.operators.changes import global_positions


class SurrogateKeys:
    """A stored table that gives each key a whole number from 1 on, without gaps.

    A key keeps its number for good: new ones get the next free numbers. Store the table
    apart from the data that is released. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def read(self) -> DataFrame:
        """The key and its number, ``customer_key``."""
        return self.spark.read.schema(f"`{self.key}` string, customer_key bigint").parquet(self.path)

    def add(self, seen: DataFrame, since: str, salt: str) -> DataFrame:
        """Number the keys of ``seen`` (one row per key) that have none yet, and return the table.

        They are numbered month by month of ``since``, and within a month by salted digest, so
        numbers tell nothing about the keys. Loads must come in the order of their months.
        """
        check_salt(salt)
        fresh, last = seen.where(F.col(self.key).isNotNull()), 0
        if storage.path_exists(self.spark, self.path):
            fresh = fresh.join(self.read(), self.key, "left_anti")
            last = self.read().agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
        fresh = fresh.select(self.key, F.date_trunc("month", since).alias("_month"), salted_hash(self.key, salt, "_digest"))
        placed = global_positions(fresh, ["_month", "_digest"])
        placed.select(self.key, (F.col("_pos") + 1 + last).cast("long").alias("customer_key")).write.mode("append").parquet(self.path)
        return self.read()
