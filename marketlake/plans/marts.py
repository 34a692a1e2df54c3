"""Named counted-once queries over a folder of raw tables, and the job that
stores them for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.measures import MONEY
from marketlake.operators import marts, orders
from marketlake.plans import analytics, queries
from marketlake.plans import inputs as I
from marketlake.sources.tables import job_folder, read_table, write_table


def _times(spark: SparkSession, root: str) -> DataFrame:
    return orders.current_order_times(I.clean(spark, root, "order_headers"))


def seller_shipping_sla(spark: SparkSession, root: str) -> DataFrame:
    """How punctually each seller hands items to the carrier."""
    return marts.seller_shipping_sla(I.items(spark, root), _times(spark, root))


def payment_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """How buyers of each state pay."""
    return marts.payment_mix_by_state(
        I.dim(spark, root, "dim_payments"), I.current_orders(spark, root), I.dim(spark, root, "dim_customers")
    )


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """How each product category is reviewed."""
    return marts.category_review_scores(
        I.items(spark, root), I.dim(spark, root, "dim_products"), I.dim(spark, root, "dim_reviews")
    )


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """What each person has bought so far, and how often."""
    return marts.customer_lifetime_value(
        I.dim(spark, root, "dim_customers"), I.current_orders(spark, root), I.dim(spark, root, "dim_payments")
    )


def review_message_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which reviews carry the same message."""
    return marts.review_message_groups(I.dim(spark, root, "dim_reviews"))


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """Where orders of each state lose time."""
    return marts.order_stage_times(_times(spark, root), I.dim(spark, root, "dim_customers"))


def category_profit_monthly(spark: SparkSession, root: str) -> DataFrame:
    """What each category earned per month, at the costs of the time."""
    return marts.category_profit_monthly(
        I.items(spark, root), I.current_orders(spark, root), I.dim(spark, root, "dim_products"), I.raw(spark, root, "product_costs")
    )


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought together more often than chance."""
    return marts.product_pair_affinity(I.items(spark, root))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many items each category will sell in the three months from July 2023."""
    return marts.category_demand_forecast(
        I.items(spark, root), I.current_orders(spark, root), I.dim(spark, root, "dim_products")
    )


# Each stored mart: the query that makes it and the column of its control total.
MARTS = {
    "order_totals": (queries.order_totals, "items_value"),
    "monthly_sales": (analytics.monthly_sales, "revenue"),
    "seller_performance": (analytics.seller_performance, "revenue"),
    "product_margin": (analytics.product_margin, "revenue"),
    "seller_shipping_sla": (seller_shipping_sla, "late_items"),
    "payment_mix_by_state": (payment_mix_by_state, "paid_value"),
    "customer_lifetime_value": (customer_lifetime_value, "paid_value"),
    "category_review_scores": (category_review_scores, "reviews"),
}


def write_marts(spark: SparkSession, root: str, marts_root: str) -> DataFrame:
    """Write every mart below ``marts_root``, replacing it whole; returns each
    one's rows and control total as written."""
    totals, root = None, I.CleanedOnce(root)
    for name, (query, column) in MARTS.items():
        write_table(query(spark, root), marts_root, name)
        total = F.coalesce(F.sum(F.col(column).cast(MONEY)).cast("double"), F.lit(0.0))
        row = read_table(spark, marts_root, name).agg(F.count(F.lit(1)).alias("rows"), total.alias("control_total"))
        row = row.select(F.lit(name).alias("table_name"), "rows", "control_total")
        totals = row if totals is None else totals.unionByName(row)
    return totals


def counted_once_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the counted-once marts of ``root`` in the job's folder."""
    return write_marts(spark, root, f"{job_folder(spark, 'counted_once_marts', root)}/marts")
