"""Versioned layer tables: every load is kept and can be read again.

A load writes its rows to a folder of its own and then appends a row to the Parquet table of
loads. A load that fails midway is never listed, so readers keep what they had. One writer per
table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlayers import storage
from privlayers.operators.tables import multiset_diff

LOADS = "version bigint, data_dir string, row_count bigint, loaded_at timestamp_ntz, schema string, removed boolean"


class SnapshotError(RuntimeError):
    """A snapshot operation was refused; nothing was changed."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _schema(load: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(load.schema))


class SnapshotTable:
    """A layer table whose every load is a numbered version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.loads_path = f"{self.path}/loads"
        self.data_root = f"{self.path}/data"
        self._noted: list[Row] | None = None

    # -- versions ---------------------------------------------------------
    def _notes(self) -> list[Row]:
        """Rows of the table of loads. The single writer keeps its own copy."""
        if self._noted is None:
            there = storage.path_exists(self.spark, self.loads_path)
            self._noted = self.spark.read.schema(LOADS).parquet(self.loads_path).collect() if there else []
        return self._noted

    def _note(self, rows: list[tuple]) -> None:
        notes = self._notes()
        added = self.spark.createDataFrame(rows, LOADS).coalesce(1)
        added.write.mode("append").parquet(self.loads_path)
        self._noted = notes + [Row(*added.columns)(*r) for r in rows]

    def refresh(self) -> None:
        """Forget the versions read so far, e.g. after another process wrote to the table."""
        self._noted = None

    def loads(self) -> list[Row]:
        """Live versions in order: version, data_dir, row_count (rows that the load stored), loaded_at, schema."""
        removed = {r.version for r in self._notes() if r.removed}
        return sorted((r for r in self._notes() if r.version not in removed), key=lambda r: r.version)

    def history(self) -> DataFrame:
        """One row per live version: version, row_count."""
        return self.spark.createDataFrame([(r.version, r.row_count) for r in self.loads()], "version bigint, row_count bigint")

    # -- writing ----------------------------------------------------------
    def _next_version(self) -> int:
        return max((r.version for r in self._notes()), default=-1) + 1

    def stage(self, df: DataFrame) -> Row:
        """Store ``df`` without making it a version; ``publish`` does that.

        Refuses (``SnapshotError``) rows whose column names or types differ from the current version's.
        """
        live = self.loads()
        if live and _shape(_schema(live[-1])) != _shape(df.schema):
            raise SnapshotError(f"schema of the load differs from the current version of {self.path}; refused")
        folder = f"{self.data_root}/{uuid.uuid4().hex}"
        storage.made_here(folder)
        # The row count is observed while writing, so no second pass is needed.
        seen = Observation(f"load_{uuid.uuid4().hex[:8]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(folder, compression=storage.CODEC)
        return Row(data_dir=folder, row_count=int(seen.get["rows"]), schema=df.schema.json())

    def publish(self, staged: Row, loaded_at: _dt.datetime | None = None) -> int:
        """Make staged rows the current version and return its number."""
        version = self._next_version()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self._note([(version, staged.data_dir, staged.row_count, loaded_at or now, staged.schema, False)])
        return version

    def discard(self, staged: Row) -> None:
        """Delete staged rows that won't be published."""
        storage.delete_made_here(self.spark, staged.data_dir)

    def write(self, df: DataFrame, loaded_at: _dt.datetime | None = None) -> int:
        """Store ``df`` as a new version and return its number. ``loaded_at`` is its load time in
        UTC, now unless an older load is filed later. A failed write adds no version."""
        return self.publish(self.stage(df), loaded_at)

    def append(self, df: DataFrame, batch: int) -> None:
        """Add the rows of a stream's batch to the current version, or to a new one if there is none.

        A batch is a partition of its own, which a restarted stream overwrites, so its rows count
        once. Nothing grows with the number of batches but the table. One stream per table.
        """
        if not self.loads():
            self.write(df.limit(0))
        rows = df.withColumn("_batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy("_batch").parquet(self.loads()[-1].data_dir, compression=storage.CODEC)

    def appended(self) -> DataFrame:
        """Rows that ``append`` added to the current version, with their batch as ``_batch``; a
        condition on it leaves the files of other batches unread."""
        load = self._load(self.current_version())
        return self.spark.read.schema(_schema(load).add("_batch", "integer")).parquet(load.data_dir)

    def rollback(self, version: int) -> int:
        """Make ``version`` current again as a new version; nothing is copied or deleted."""
        return self.publish(self._load(version))

    def purge(self, keep_latest: int) -> DataFrame:
        """Remove all but the latest ``keep_latest`` versions, as ``remove`` does."""
        if keep_latest < 1:
            raise SnapshotError("at least the current version must be kept")
        return self.remove([r.version for r in self.loads()[:-keep_latest]])

    def remove(self, versions: Iterable[int]) -> DataFrame:
        """Remove ``versions`` and delete their data; the current one can't be removed.

        They are taken off the list first, so the current version stays readable throughout.
        Only folders written in this process are deleted; ``unused_data`` lists the others for
        their owner to remove. Raises ``SnapshotError`` if a deletion fails.
        """
        gone = [r for r in self.loads() if r.version in set(versions)]
        if gone:
            if gone[-1].version == self.current_version():
                raise SnapshotError("the current version must be kept")
            self._note([(r.version, None, None, None, None, True) for r in gone])
        for folder in self.unused_data():
            if not storage.delete_made_here(self.spark, folder):
                raise SnapshotError(f"{folder} could not be deleted; purge again")
        return self.history()

    def unused_data(self) -> list[str]:
        """Data folders that no live version names, those of failed loads included."""
        used = {r.data_dir.rsplit("/", 1)[-1] for r in self.loads()}
        return [f"{self.data_root}/{n}" for n in storage.list_names(self.spark, self.data_root, folders=True) if n not in used]

    # -- reading ----------------------------------------------------------
    def _load(self, version: int) -> Row:
        for load in self.loads():
            if load.version == version:
                return load
        raise SnapshotError(f"version {version} of {self.path} was never loaded successfully or was purged")

    def read_staged(self, *loads: Row) -> DataFrame:
        """Rows of loads, published or only staged."""
        # Batches of streams lie in folders of their own below a load's.
        reader = self.spark.read.schema(_schema(loads[-1])).option("recursiveFileLookup", True)
        return reader.parquet(*dict.fromkeys(r.data_dir for r in loads))

    def current_version(self) -> int:
        live = self.loads()
        if not live:
            raise SnapshotError(f"{self.path} has no successful load")
        return live[-1].version

    def read(self) -> DataFrame:
        """Rows of the latest successful load."""
        return self.as_of(self.current_version())

    def as_of(self, version: int) -> DataFrame:
        """Rows as load ``version`` left them (time travel)."""
        return self.read_staged(self._load(version))

    def all_versions(self, columns: Sequence[str]) -> DataFrame:
        """``columns`` of the rows of every live version, each data folder read once, with the
        folder's name as ``data_dir`` (a version that was restored shares its folder)."""
        folder = F.regexp_extract("_metadata.file_path", "/data/([0-9a-f]{32})/", 1)
        return self.read_staged(*self.loads()).select(*[F.col(f"`{c}`") for c in columns], folder.alias("data_dir"))

    def diff(self, old: int, new: int) -> DataFrame:
        """Rows added and removed from version ``old`` to version ``new``."""
        return multiset_diff(self.as_of(old), self.as_of(new))
