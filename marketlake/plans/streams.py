"""Named streaming queries over a folder of raw tables.

Each runs its stream over the table's Parquet files until everything
available is processed, keeping checkpoint and tables in a stable folder
below the cluster's shared folder; running it again resumes from that
checkpoint and returns the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import inputs as I
from marketlake.sources.tables import job_folder, read_table, table_path, write_table
from marketlake.streaming import jobs


def streaming_product_sales(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "streaming_product_sales", table_path(root, "order_items"))
    return jobs.running_product_sales(spark, table_path(root, "order_items"), folder)


def streaming_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "streaming_daily_orders", table_path(root, "order_headers"))
    return jobs.daily_orders(spark, table_path(root, "order_headers"), folder)


def streaming_order_upsert(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "streaming_order_upsert", table_path(root, "order_headers"))
    return jobs.order_upsert(spark, table_path(root, "order_headers"), folder)


def stuck_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Which orders wait too long for approval, dispatch or delivery."""
    folder = job_folder(spark, "stuck_orders_stream", table_path(root, "order_headers"))
    return jobs.stuck_orders(spark, table_path(root, "order_headers"), folder)


def unreviewed_deliveries_stream(spark: SparkSession, root: str) -> DataFrame:
    """Which buyers to remind of a review."""
    sources = table_path(root, "order_headers"), table_path(root, "order_reviews")
    return jobs.unreviewed_deliveries(spark, *sources, job_folder(spark, "unreviewed_deliveries_stream", *sources))


def streaming_watermarked_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Hourly item revenue by purchase hour, with a one-day lateness limit;
    the items' purchase times come from the stored current-orders table."""
    folder = job_folder(
        spark, "streaming_watermarked_revenue", table_path(root, "order_items"), table_path(root, "order_headers")
    )
    write_table(I.current_orders(spark, root).select("order_id", "purchased_at"), folder, "current_orders")
    current = read_table(spark, folder, "current_orders")
    return jobs.hourly_revenue(spark, table_path(root, "order_items"), current, folder)
