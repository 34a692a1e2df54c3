"""Tables written from ``foreachBatch`` that survive restarts exactly once.

Structured Streaming may run a micro-batch again after a failure (same
batch id, same rows).  Every table here is therefore keyed by batch id:
batch ``b`` writes only the folder ``<table>/batch=<b>``, replacing it
whole, and reads only folders of earlier batches.  Running batch ``b`` a
second time reads the same inputs and writes the same folder, so a restart
neither loses nor repeats a row.

* a *key log* holds, per batch, the keys first seen in that batch; a key
  is new when no earlier batch logged it.  Keys are divided into parts by their
  hash, and a batch reads only the parts that its own keys fall into, so a few
  late rows do not cost a scan of all history;
* a *parts* table holds, per batch, what that batch adds to the result; the
  result folds the parts of all batches.  A batch writes as much as its own
  rows need, however large the table has grown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import path_exists

BATCH = "batch"
KEY_PART = "key_part"
#: Parts of a key log.  More of them make small batches read less, and write more files.
KEY_PARTS = 32


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def earlier(spark: SparkSession, table: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, without the batch column.
    ``schema`` names the columns where all batches may be empty.

    None for the first batch.  Later ones must find the table: one that is gone
    or unreadable raises, rather than start again from nothing."""
    if batch_id == 0:
        return None
    reader = spark.read.option("basePath", table)
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} int")
    return reader.parquet(table).where(F.col(BATCH) < batch_id).drop(BATCH)


def write_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Replace the folder of ``batch_id`` with ``df``; returns it read back.  Rows
    of a key log lie in a folder for each part."""
    path = batch_folder(table, batch_id)
    df.write.mode("overwrite").partitionBy(*[c for c in df.columns if c == KEY_PART]).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_keys(
    keys: DataFrame, table: str, batch_id: int, columns: Sequence[str] | None = None, key_parts: int = KEY_PARTS
) -> DataFrame:
    """Log the rows of ``keys`` that no earlier batch logged (compared on
    ``columns``, default all) and return them.  A log keeps its ``key_parts``."""
    columns = list(columns or keys.columns)
    fresh = keys.dropDuplicates(columns).withColumn(KEY_PART, F.pmod(F.xxhash64(*columns), F.lit(key_parts)).cast("int"))
    prior = earlier(keys.sparkSession, table, batch_id, ", ".join(f"`{name}` {kind}" for name, kind in fresh.select(*columns, KEY_PART).dtypes))
    if prior is not None:
        touched = [row[0] for row in fresh.select(KEY_PART).distinct().collect()]
        logged = prior.where(F.col(KEY_PART).isin(touched))
        fresh = fresh.join(logged, [KEY_PART, *columns], "left_anti")
    return write_batch(fresh.repartition(KEY_PART), table, batch_id).select(*keys.columns)


def write_part(df: DataFrame, table: str, batch_id: int) -> None:
    """Write what ``batch_id`` adds to the result.  Raises when the part of the
    batch before is gone."""
    if batch_id:
        df.sparkSession.read.schema(df.schema).parquet(batch_folder(table, batch_id - 1))
    write_batch(df, table, batch_id)


def parts(spark: SparkSession, table: str) -> DataFrame | None:
    """The parts of all batches; None when no batch ever ran."""
    if not path_exists(spark, table):
        return None
    return spark.read.option("basePath", table).parquet(table).drop(BATCH)


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of all other columns per key, in the columns' own types."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in rows.dtypes if c not in keys])
