"""Where jobs store their tables, and file-system helpers.

Stored layers live under a root folder. Jobs that are given no root use a fresh
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor of a cluster can reach. Only a local session without that
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Layers hold many hex digests, which other codecs of Parquet leave at full length.
CODEC = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="privlayers-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/privlayers/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read
    back, so that later steps neither recompute it nor depend on one executor."""
    spark: SparkSession = df.sparkSession
    path = new_run_root(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, folders: bool = False) -> list[str]:
    """Names of the files, or the folders, directly under ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory() == folders)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def folder_files(spark: SparkSession, path: str) -> int:
    """Number of all files below ``path``."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def file_bytes(spark: SparkSession, path: str) -> int:
    """Size of one file."""
    p, fs = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen())


def byte_setting(spark: SparkSession, name: str) -> int:
    """A Spark setting such as ``128m`` in bytes."""
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)))


# Folders that this process made; the library deletes no others.
_made: set[str] = set()


def made_here(path: str) -> None:
    """Note that this process makes the folder ``path``."""
    _made.add(path)


def delete_made_here(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process made, and leave any other. False if a deletion failed."""
    if path not in _made:
        return True
    p, fs = _fs(spark, path)
    if fs.exists(p) and not fs.delete(p, True):
        return False
    _made.discard(path)
    return True
