"""Named queries about people and what they buy: visits, homes, repeat purchases,
reach, bundles, totals, and the erasure of their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import baskets, cube, erasure, recommendations, residence, visits
from marketlake.plans import inputs as I
from marketlake.sources import buyer_history, daily_buyers
from marketlake.sources.tables import job_folder, table_path, write_table


def purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Which visits to the shop lead to a purchase."""
    return visits.purchase_sessions(I.raw(spark, root, "site_events"))


def category_visit_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How often people who look at a category buy from it."""
    return visits.category_visit_conversion(I.raw(spark, root, "site_events"), I.dim(spark, root, "dim_products"))


def price_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each product's price moved to another level."""
    return visits.price_change_points(I.raw(spark, root, "site_events"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Where each buyer lived when: the export is merged into the stored history."""
    folder = job_folder(spark, "customer_history", table_path(root, "customers"), table_path(root, "order_headers"))
    buyer_history.merge(I.dim(spark, root, "dim_customers"), I.clean(spark, root, "order_headers"), folder)
    return buyer_history.current(spark, folder)


def repurchase_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long it takes people to buy again."""
    return residence.repurchase_survival(I.dim(spark, root, "dim_customers"), I.current_orders(spark, root))


def sellers_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Which sellers are near each buyer area."""
    return residence.sellers_within_radius(
        I.dim(spark, root, "dim_customers"), I.dim(spark, root, "dim_sellers"), I.centroids(spark, root)
    )


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by category, state and month, with all subtotals for dashboards."""
    return cube.sales_cube(
        I.items(spark, root), I.current_orders(spark, root), I.dim(spark, root, "dim_products"), I.dim(spark, root, "dim_customers")
    )


def frequent_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Which three or more products sell together."""
    return baskets.frequent_baskets(I.items(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """What to offer each person: ten products they have not looked at yet."""
    return recommendations.recommend(I.raw(spark, root, "site_events"))


def stored_daily_sketches(spark: SparkSession, root: str) -> DataFrame:
    """How many people bought in any range of months: the export is merged into
    the stored daily summaries, which alone answer."""
    folder = job_folder(spark, "daily_buyers", table_path(root, "customers"), table_path(root, "order_headers"))
    daily_buyers.merge(I.dim(spark, root, "dim_customers"), I.clean(spark, root, "order_headers"), folder)
    return daily_buyers.buyers_between_months(daily_buyers.daily(spark, folder))


def erase_inactive_people(spark: SparkSession, root: str, new_root: str) -> DataFrame:
    """Write the tables with personal data anew below ``new_root``, those of
    inactive people erased; returns what was erased per column."""
    names = ("customers", "order_headers", "order_reviews", "site_events")
    marked = erasure.mark_expired(*[I.raw(spark, root, name) for name in names])
    counts = None
    for table, new_values in erasure.replacements().items():
        write_table(erasure.erased(marked[table], new_values), new_root, table)
        found = erasure.erasure_counts(marked[table], new_values, table)
        counts = found if counts is None else counts.unionByName(found)
    return counts


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase the data of long-inactive people of ``root`` in the job's folder."""
    names = ("customers", "order_headers", "order_reviews", "site_events")
    folder = job_folder(spark, "customer_erasure", *[table_path(root, name) for name in names])
    return erase_inactive_people(spark, root, f"{folder}/tables")
