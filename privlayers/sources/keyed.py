"""Tables for small batches of changes: plain Parquet, partitioned by a hash of a key.

A batch reads and rewrites only the partitions that its keys belong to, with Spark's dynamic
partition overwrite. The number of partitions follows the table's size, so that a batch of a few
hundred keys touches a small part of a large table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlayers import storage
from privlayers.operators.joins import key_partition

LEAST_BUCKETS = 16
# Partitions that have grown beyond this on average are divided anew.
BUCKET_BYTES = 16 << 20
# What the rows of a key take in a new table, roughly; it sets the first number of partitions.
KEY_BYTES = 128
# Files in a partition, on average, from which on its stored rows are put together anew.
MOST_FILES = 8


class KeyedTable:
    """A stored table whose rows are replaced by key.

    Folder ``buckets=N`` holds the table in N partitions; the largest N is current.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, bucket_bytes: int = BUCKET_BYTES):
        self.spark, self.path, self.key, self.bucket_bytes = spark, path.rstrip("/"), key, bucket_bytes

    def _layouts(self) -> list[int]:
        names = storage.list_names(self.spark, self.path, folders=True)
        done = [n for n in names if storage.path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        return sorted(int(n.removeprefix("buckets=")) for n in done if n.startswith("buckets="))

    def exists(self) -> bool:
        return bool(self._layouts())

    def _stored(self, buckets: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/buckets={buckets}")

    def _bucket_of(self, buckets: int):
        return key_partition(self.key, buckets)

    def _first_buckets(self, keys: DataFrame) -> int:
        """Partitions for a new table of ``keys``, so that a large one isn't divided right after it was written."""
        size, buckets = keys.count() * KEY_BYTES, LEAST_BUCKETS
        while size > buckets * self.bucket_bytes:
            buckets *= 2
        return buckets

    def touched(self, keys: DataFrame, buckets: int | None = None) -> list[int]:
        """Partitions, by number, that ``keys`` belong to."""
        buckets = buckets or (self._layouts() or [LEAST_BUCKETS])[-1]
        return sorted(r[0] for r in keys.select(self._bucket_of(buckets)).distinct().collect())

    def buckets(self, keys: DataFrame) -> int:
        """Number of partitions: a power of two times 16. A new table gets as many as ``keys`` (distinct) need."""
        return (self._layouts() or [self._first_buckets(keys)])[-1]

    def read(self) -> DataFrame:
        return self._stored(self._layouts()[-1]).where("_live").drop("_live", "_bucket")

    def near(self, keys: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``keys`` belong to: theirs and those of other keys."""
        rows = self._stored(self._layouts()[-1]).where(F.col("_bucket").isin(self.touched(keys)) & F.col("_live"))
        return rows.drop("_live", "_bucket")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Stored rows of ``keys`` (distinct, in a column named like the key); other partitions aren't read."""
        return self.near(keys).join(keys.select(self.key), self.key, "left_semi")

    def part(self, buckets: int, touched: Collection[int]) -> DataFrame:
        """Stored rows of all keys that would belong to the partitions ``touched`` of ``buckets``,
        whatever this table's own number is; other partitions aren't read."""
        own = self._layouts()[-1]
        both = min(own, buckets)
        rows = self._stored(own).where((F.col("_bucket") % both).isin(sorted({t % both for t in touched})) & F.col("_live"))
        if own < buckets:
            rows = rows.where(self._bucket_of(buckets).isin(list(touched)))
        return rows.drop("_live", "_bucket")

    def rewrite(self, buckets: int, touched: Collection[int], rows: DataFrame, new: DataFrame | None = None) -> None:
        """Put ``rows`` and ``new`` in place of all that the partitions ``touched`` of ``buckets`` hold.

        ``rows`` are written by the tasks that make them, without a shuffle. So they should come
        from stored partitions, or be dealt out by ``key_partition``; ``new`` may come in any order.
        """
        place = {"_live": F.lit(True), "_bucket": self._bucket_of(buckets)}
        folder = f"{self.path}/buckets={buckets}"
        rows = rows.withColumns(place)
        if new is not None:
            new = new.withColumns(place)
            if self.exists() and storage.folder_files(self.spark, folder) > MOST_FILES * buckets:
                rows = rows.unionByName(new).hint("rebalance", F.col("_bucket"))
            else:
                rows = rows.unionByName(new.hint("rebalance", F.col("_bucket")))
        self._store(rows, buckets, sorted(touched) or [0])

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """Put ``rows`` in place of all stored rows of ``keys``, which theirs are among.

        ``rows`` may read from this table. Repeating a replacement changes nothing.
        """
        layouts = self._layouts()
        buckets = layouts[-1] if layouts else self._first_buckets(keys)
        touched = self.touched(keys, buckets)
        if not touched:
            if layouts:
                return
            touched = [0]  # so that a new table without rows has its columns
        rows = rows.withColumns({"_live": F.lit(True), "_bucket": self._bucket_of(buckets)})
        if layouts:
            near = self._stored(buckets).where(F.col("_bucket").isin(touched) & F.col("_live"))
            rows = near.join(keys.select(self.key), self.key, "left_anti").unionByName(rows)
        self._store(rows, buckets, touched, deal=True)

    def _store(self, rows: DataFrame, buckets: int, touched: list[int], deal: bool = False) -> None:
        # A partition without rows would not be overwritten, so each also gets a row that readers skip.
        marks = self.spark.createDataFrame([(False, b) for b in touched], "_live boolean, _bucket int")
        if not deal:
            marks = marks.coalesce(1)
        self._write(rows.unionByName(marks, allowMissingColumns=True), buckets, deal)
        size = storage.folder_bytes(self.spark, f"{self.path}/buckets={buckets}")
        if size > buckets * self.bucket_bytes:
            self._divide(buckets, size)

    def _write(self, rows: DataFrame, buckets: int, deal: bool = True) -> None:
        folder, new = f"{self.path}/buckets={buckets}", buckets not in self._layouts()
        if new:
            storage.made_here(folder)
        # Rebalancing gives a partition few files, and splits a large one over tasks. The first
        # write replaces the whole folder, which may hold the remains of one that failed. Rows of a
        # key lie together, because their equal values then take little room.
        placed = (rows.hint("rebalance", F.col("_bucket")) if deal else rows).sortWithinPartitions("_bucket", self.key)
        writer = placed.write.mode("overwrite").partitionBy("_bucket").option("compression", storage.CODEC)
        writer.option("partitionOverwriteMode", "static" if new else "dynamic").parquet(folder)

    def _divide(self, buckets: int, size: int) -> None:
        """Store the table in more partitions, with room to grow."""
        more = buckets
        while size * 4 > more * self.bucket_bytes:
            more *= 2
        rows = self._stored(buckets).where("_live")
        self._write(rows.withColumn("_bucket", self._bucket_of(more)), more)
        storage.delete_made_here(self.spark, f"{self.path}/buckets={buckets}")

    def unused_data(self) -> list[str]:
        """Folders of earlier divisions that another process wrote, for their owner to remove."""
        return [f"{self.path}/buckets={n}" for n in self._layouts()[:-1]]
