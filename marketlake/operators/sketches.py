"""Estimates for dashboards over very large tables: distinct counts,
quantiles and the most frequent products.

Each estimate is a mergeable aggregate (HyperLogLog++ registers, Greenwald-
Khanna summaries, partial counts), so tasks summarise their rows before the
shuffle and a group that holds a third of all rows costs no more than any
other: only one summary per task and group crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.star import join_category

# Relative standard deviation of the distinct-count estimate; 1% keeps every
# group well inside a 5% error band (five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = (0.25, 0.5, 0.9)


def approx_distinct_buyers_by_state(dim_customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per customer state: accounts (exact rows) and buyers, a HyperLogLog++
    estimate of distinct ``customer_unique_id``."""
    return dim_customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("buyers"),
    )


def approx_price_quantiles_by_category(
    items: DataFrame,
    dim_products: DataFrame,
    quantiles=PRICE_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per product category (unknown products in the null group): items and
    approximate price quantiles; every estimate is a price of the group."""
    est = F.percentile_approx("price", list(quantiles), accuracy)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return (
        join_category(items.select("product_id", "price"), dim_products)
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("items"), est.alias("_q"))
        .select(
            "product_category_name",
            "items",
            *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
        )
    )


def heavy_hitter_products(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all rows, repeats counted.

    The row total is one scalar (a column-free count); per-product counts are
    partial per task and merged after one shuffle, so the reported counts are
    exact, well within any estimate's error band, and the hot products never
    gather their rows in one task.
    """
    n = order_items.count()
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    return counts.where(F.col("items") >= F.lit(min_share * n)).select(
        "product_id",
        F.col("items").cast("long").alias("items"),
        (F.col("items") / F.lit(float(max(n, 1)))).alias("share"),
    )


# The same result computed exactly over the raw order_items table, in SQL.
HEAVY_HITTER_PRODUCTS_SQL = """
with n as (select count(*) as n from order_items)
select product_id, count(*) as items, count(*) / any_value(n.n) as share
from order_items, n
group by product_id
having count(*) >= 0.01 * any_value(n.n)
"""
