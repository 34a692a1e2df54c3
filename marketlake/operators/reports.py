"""Gold sales reports over the wide fact.

``gold_fact`` prepares the silver fact: a missing payment value (an item of
an order without payments) becomes 0, ``delivery_time_days`` is added from
the stored date texts, and ``total_order_value`` copies the item price (no
freight, not summed per order).  Every report counts fact rows, so the
payment and review fan-out of the fact multiplies volumes and sums.

Grouping drops rows whose key is null (items of unknown products or
buyers), while the cleaned word for unknown, 'desconhecido', is an ordinary
key.  No report filters on order status.  Money is summed exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import measures as M
from marketlake.functions.timestamps import delivery_time_days
from marketlake.operators.cleaning import UNKNOWN, drop_undefined, fill_named
from marketlake.operators.star import join_category, join_customer_region, with_null_keys_dropped

FRAUD_FACTOR = 3
LATE_DAYS = 5


def gold_fact(fact: DataFrame) -> DataFrame:
    """The silver fact with payment value zero-filled, delivery days and item value."""
    filled = fill_named(fact, {"payment_value": 0.0})
    return filled.select(
        *filled.columns,
        delivery_time_days("order_purchase_timestamp", "order_delivered_customer_date").alias(
            "delivery_time_days"
        ),
        F.col("price").alias("total_order_value"),
    )


def fact_with_region(gold: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every gold fact row with the buyer's city and state."""
    return join_customer_region(gold, dim_customers)


def global_mean_payment(gold: DataFrame, factor: float = FRAUD_FACTOR) -> DataFrame:
    """One row: fact rows, mean payment value over all of them, and the
    fraud threshold of ``factor`` times that mean (null for an empty fact)."""
    mean = M.money_mean("payment_value")
    return gold.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        mean.alias("mean_payment_value"),
        (mean * F.lit(float(factor))).alias("fraud_threshold"),
    )


def product_performance(gold: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product: fact rows sold, sales value, canceled share, mean review
    score; then its category from the product dimension."""
    agg = with_null_keys_dropped(gold, ["product_id"]).groupBy("product_id").agg(
        M.count_non_null("order_item_id").alias("product_sales_volume"),
        M.money_sum("total_order_value").alias("product_sales_value"),
        M.match_rate("order_status", "canceled").alias("product_return_rate"),
        F.avg("review_score").cast("double").alias("average_review_score"),
    )
    return join_category(agg, dim_products)


def _region_partials(region_fact: DataFrame, late_days: int) -> DataFrame:
    """Pre-aggregate the fact by (customer_id, product_id) before the
    customer join, so the join sees one row per account and product instead
    of one per fact row.  Counts and exact sums add up again afterwards."""
    return region_fact.groupBy("customer_id", "product_id").agg(
        F.count("order_item_id").alias("n_items"),
        M.money_sum_exact("total_order_value").alias("value"),
        F.sum("delivery_time_days").alias("days_sum"),
        F.count("delivery_time_days").alias("days_n"),
        F.count_if(F.col("delivery_time_days") > F.lit(late_days)).alias("late_n"),
    )


def region_totals(gold: DataFrame, dim_customers: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per buyer state, city and product: the sums behind the regional sales and
    delivery reports, so that a job that makes both needs one pass."""
    keys = ["customer_state", "customer_city", "product_id"]
    partial = _region_partials(gold.where(F.col("product_id").isNotNull()), late_days)
    joined = join_customer_region(partial, dim_customers)
    return with_null_keys_dropped(joined, keys).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("n_items", "value", "days_sum", "days_n", "late_n")]
    )


def regional_sales(totals: DataFrame) -> DataFrame:
    """Per buyer state, city and product: fact rows sold and their value."""
    return totals.select(
        "customer_state", "customer_city", "product_id",
        F.col("n_items").cast("long").alias("regional_sales_volume"),
        F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("regional_sales_value"),
    )


def delivery_analysis(totals: DataFrame) -> DataFrame:
    """Per buyer state, city and product: mean delivery days and the share of
    rows delivered later than the totals' limit (0 without days)."""
    return totals.select(
        "customer_state", "customer_city", "product_id",
        M.ratio(F.col("days_sum"), F.col("days_n")).alias("average_delivery_time"),
        F.coalesce(M.ratio(F.col("late_n"), F.col("days_n")), F.lit(0.0)).alias("delivery_delay_rate"),
    )


def payment_analysis(gold: DataFrame) -> DataFrame:
    """Per payment type: fact rows carrying it and their mean payment value."""
    return with_null_keys_dropped(gold, ["payment_type"]).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_frequency"),
        M.money_mean("payment_value").alias("average_payment_value"),
    )


def fraud_analysis(gold: DataFrame, factor: float = FRAUD_FACTOR) -> DataFrame:
    """Per category: total item value, and whether any row's payment is
    strictly above ``factor`` times the mean payment over all fact rows.

    One pass over the fact gives each category's sums and its greatest payment.
    Some payment is above the threshold exactly when the greatest one is, so
    the mean over all rows, null categories included, comes from that small
    result.
    """
    per_category = gold.groupBy("product_category_name").agg(
        M.money_sum("total_order_value").alias("total_order_value"),
        M.money_sum_exact("payment_value").alias("paid"),
        F.count("payment_value").alias("payments"),
        F.max("payment_value").alias("greatest"),
    )
    everything = Window.partitionBy()
    mean = M.ratio(F.sum("paid").over(everything), F.sum("payments").over(everything))
    flagged = per_category.select(
        "product_category_name",
        "total_order_value",
        F.coalesce(F.col("greatest") > mean * F.lit(float(factor)), F.lit(False)).alias("is_suspicious_order"),
    )
    return with_null_keys_dropped(flagged, ["product_category_name"])


def category_performance(gold: DataFrame) -> DataFrame:
    """Per category: fact rows sold and the share with status 'delivered'."""
    return with_null_keys_dropped(gold, ["product_category_name"]).groupBy(
        "product_category_name"
    ).agg(
        M.count_non_null("order_item_id").alias("category_sales_volume"),
        M.match_rate("order_status", "delivered").alias("category_conversion_rate"),
    )


def category_performance_defined(
    gold: DataFrame, undefined: Iterable[str] = (UNKNOWN, "not_defined")
) -> DataFrame:
    """Category performance without the undefined categories."""
    return category_performance(drop_undefined(gold, "product_category_name", undefined))


def fact_fanout_check(
    items: DataFrame, payments: DataFrame, reviews: DataFrame, fact: DataFrame
) -> DataFrame:
    """Per order of the cleaned items: item, payment, review and fact rows,
    and fact rows per item, to show the fan-out of the fact."""

    def per_order(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))

    out = (
        per_order(items, "items")
        .join(per_order(payments, "payment_rows"), "order_id", "left")
        .join(per_order(reviews, "review_rows"), "order_id", "left")
        .join(per_order(fact, "fact_rows"), "order_id", "left")
    )
    return out.select(
        "order_id",
        "items",
        F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
        F.coalesce("review_rows", F.lit(0)).cast("long").alias("review_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        M.ratio(F.coalesce("fact_rows", F.lit(0)), F.col("items")).alias("fanout"),
    )
