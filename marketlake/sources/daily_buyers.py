"""How many people bought in any range of months, from stored daily summaries.

A day's summary is its number of orders and a sketch of its buyers, at most 33 KB
however many there are.  Sketches of several days merge into one that counts
somebody who bought on each of them once, so a range never needs the orders again.

A merge renews the days that its rows touch, also those that an order or a buyer
leaves, and writes them as one numbered batch.  It counts once it is committed; the
latest batch of a day stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.timestamps import parse_timestamp
from marketlake.operators.sales import person_accounts, person_orders
from marketlake.sources import current_orders
from marketlake.streaming import batch_tables as bt

#: Log2 of a sketch's registers: 2^15 give estimates a standard error of 0.6 %.
SKETCH_SIZE = 15


def merge(dim_customers: DataFrame, clean_orders: DataFrame, folder: str) -> None:
    """Merge an export of customers and cleaned order headers into the summaries
    under ``folder``."""
    spark, accounts, days, orders = dim_customers.sparkSession, f"{folder}/accounts", f"{folder}/days", f"{folder}/orders"
    number = current_orders.committed(spark, folder)
    current_orders.upsert(clean_orders, orders)
    bt.write_part(person_accounts(dim_customers), accounts, number)
    known = bt.earlier(spark, accounts, number + 1, "customer_unique_id string, customer_id string").distinct()
    columns = "order_id string, customer_id string, order_purchase_timestamp string"
    versions = bt.earlier(spark, f"{orders}/versions", current_orders.committed(spark, orders), columns)
    touched = clean_orders.select("order_id").union(
        versions.join(dim_customers.select("customer_id").distinct(), "customer_id", "left_semi").select("order_id")
    )
    # All days that any row of these orders ever named.
    renewed = (
        versions.join(touched.distinct(), "order_id", "left_semi")
        .select(F.to_date(parse_timestamp("order_purchase_timestamp")).alias("day"))
        .where("day is not null")
        .distinct()
    )
    current = current_orders.current(spark, orders).withColumn("day", F.to_date("purchased_at")).join(renewed, "day", "left_semi")
    counted = current.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))
    sketched = (
        person_orders(known, current)
        .groupBy(F.to_date("purchased_at").alias("day"))
        .agg(F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_SIZE)).alias("buyers"))
    )
    # A day that lost its orders keeps an empty row, which replaces what stood before.
    bt.write_part(renewed.join(counted, "day", "left").join(sketched, "day", "left"), days, number)
    bt.write_batch(spark.range(1), f"{folder}/commits", number)


def daily(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary of each day with orders: day, orders, buyers (a sketch)."""
    number = current_orders.committed(spark, folder)
    if not number:
        raise ValueError(f"no daily summaries under {folder}")
    stored = spark.read.schema(f"day date, orders long, buyers binary, {bt.BATCH} int").parquet(f"{folder}/days")
    latest = F.max_by(F.struct("orders", "buyers"), bt.BATCH).alias("latest")
    return stored.where(F.col(bt.BATCH) < number).groupBy("day").agg(latest).select("day", "latest.*").where("orders > 0")


def buyers_between_months(days: DataFrame) -> DataFrame:
    """Orders and estimated buyers from each month with orders to each later one."""
    monthly = days.groupBy(F.date_format("day", "yyyy-MM").alias("to_month")).agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers")
    )
    # One row a month, so all months fit in one array.
    months = F.collect_list("to_month").over(Window.partitionBy())
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        monthly.withColumn("months", months)
        .withColumn("from_month", F.explode(F.filter("months", lambda m: m <= F.col("to_month"))))
        .select(
            "from_month", "to_month", F.sum("orders").over(so_far).alias("orders"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)), F.lit(0)).alias("buyers"),
        )
    )
