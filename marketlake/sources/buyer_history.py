"""Where each buyer lived when: a stored history that later exports correct.

A merge stores what the export says about orders and homes, then writes the
whole history of the people whom the export touches as one numbered batch.  For
everybody else the stored history stands.  A late purchase so splits or extends
an earlier stay, and the order of the exports does not matter.

A merge counts once it is committed.  One that stops before leaves a batch that
nobody reads and that the next merge writes again whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import residence
from marketlake.sources import current_orders
from marketlake.streaming import batch_tables as bt


def merge(dim_customers: DataFrame, clean_orders: DataFrame, folder: str) -> None:
    """Merge an export into the history under ``folder``.  ``clean_orders`` has
    cleaned header rows with the estimated date."""
    spark, homes, history, orders = dim_customers.sparkSession, f"{folder}/homes", f"{folder}/history", f"{folder}/orders"
    number = current_orders.committed(spark, folder)
    current_orders.upsert(clean_orders, orders)
    bt.write_part(residence.account_homes(dim_customers), homes, number)
    known = residence.account_homes(bt.earlier(spark, homes, number + 1))
    # All accounts that any row of these orders ever named.
    versions = bt.earlier(spark, f"{orders}/versions", current_orders.committed(spark, orders), "order_id string, customer_id string")
    accounts = versions.join(clean_orders.select("order_id").distinct(), "order_id", "left_semi").select("customer_id").distinct()
    people = (
        known.join(accounts, "customer_id", "left_semi").select("customer_unique_id")
        .union(dim_customers.select("customer_unique_id"))
        .distinct()
    )
    stays = residence.stays(known.join(people, "customer_unique_id", "left_semi"), current_orders.current(spark, orders))
    # Someone without a stay keeps one empty row, which replaces what stood before.
    bt.write_part(people.join(stays, "customer_unique_id", "left"), history, number)
    bt.write_batch(spark.range(1), f"{folder}/commits", number)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The history as of the last committed merge."""
    number = current_orders.committed(spark, folder)
    if not number:
        raise ValueError(f"no buyer history under {folder}")
    rows = spark.read.option("basePath", f"{folder}/history").parquet(f"{folder}/history").where(F.col(bt.BATCH) < number)
    latest = rows.groupBy("customer_unique_id").agg(F.max(bt.BATCH).alias(bt.BATCH))
    return rows.join(latest, ["customer_unique_id", bt.BATCH]).where("stay is not null").drop(bt.BATCH)
