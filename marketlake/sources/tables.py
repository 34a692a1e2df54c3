"""Parquet datasets named by table under a root folder, and the shared folder.

A *root* is any Hadoop-compatible folder (local, HDFS, object store) that
holds one ``<table>.parquet`` dataset per table.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the Parquet dataset ``<root>/<table>.parquet``."""
    return spark.read.parquet(table_path(root, table))


def write_table(df: DataFrame, root: str, table: str) -> str:
    """Replace the unpartitioned dataset ``<root>/<table>.parquet`` whole."""
    path = table_path(root, table)
    df.write.mode("overwrite").parquet(path)
    return path


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it.  Only
    a local session without the setting gets a fresh folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="marketlake-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def _hadoop(spark: SparkSession, path: str):
    """(file system, path object) as the cluster resolves ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, target = _hadoop(spark, path)
    return filesystem.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, target = _hadoop(spark, path)
    return filesystem.exists(target) and filesystem.getFileStatus(target).isFile()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system it lies on."""
    filesystem, target = _hadoop(spark, path)
    return filesystem.makeQualified(target).toString()


def _files_identity(spark: SparkSession, path: str) -> str:
    """A text that changes when a file below ``path`` is added, removed or
    replaced.  Files are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    total = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    return "/".join(map(str, files.agg(F.count(F.lit(1)), total).first()))


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder below the shared folder for one job over given input paths.

    Rerunning the job on the same files reuses the folder, which keeps reruns
    idempotent.  Other files, also at the same path, get a folder of their own.
    """
    parts = [part for path in inputs for part in (path, _files_identity(spark, path))]
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/marketlake/{job}/{digest}"
