"""The current-orders table: an upsert target keyed by ``order_id``.

Every merge writes one numbered batch below the table folder, in this order:

* ``versions``: the header rows that no earlier batch had, so that a replayed
  row is recognised and skipped;
* ``state``: per order of those rows, the best version and how many there are;
* ``commits``: one row that makes the batch count.

A merge writes only what it adds; reading folds all batches.  A merge that stops before its commit leaves a batch that nobody reads and that
the next merge writes again whole.  Committed batches are never rewritten, and
one that is missing raises instead of passing for an empty table.  Replaying a
batch finds nothing new and commits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import orders
from marketlake.sources.tables import path_exists
from marketlake.streaming import batch_tables as bt


def committed(spark: SparkSession, folder: str) -> int:
    """The number of committed batches."""
    path = f"{folder}/commits"
    if not path_exists(spark, path):
        return 0
    last = spark.read.schema(f"id long, {bt.BATCH} int").parquet(path).agg(F.max(bt.BATCH)).first()[0]
    return 0 if last is None else last + 1


def upsert(clean_batch: DataFrame, folder: str) -> None:
    """Merge a batch of cleaned header rows (estimated date kept) into the
    table under ``folder``."""
    spark = clean_batch.sparkSession
    number = committed(spark, folder)
    keyed = clean_batch.select("*", F.xxhash64(*clean_batch.columns).alias("row_id"))
    fresh = bt.new_keys(keyed, f"{folder}/versions", number, ["order_id", "row_id"])
    if number and fresh.isEmpty():
        return
    bt.write_part(orders.merge_order_versions(fresh.drop("row_id")), f"{folder}/state", number)
    bt.write_batch(spark.range(1), f"{folder}/commits", number)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current-orders rows of the table under ``folder``."""
    number = committed(spark, folder)
    if not number:
        raise ValueError(f"no current-orders table under {folder}")
    states = spark.read.parquet(*[bt.batch_folder(f"{folder}/state", i) for i in range(number)])
    return orders.current_order_row(orders.fold_order_states(states))
