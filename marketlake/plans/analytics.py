"""Named sales, customer and geography queries over a raw table folder.

Each function takes a ``SparkSession`` and the folder of raw tables and
returns a lazy ``DataFrame``; the inputs are cleaned and modelled exactly as
the silver job does (see ``marketlake.plans.inputs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import graph, locations, models, sales, similarity, sketches
from marketlake.plans import inputs as I
from marketlake.sources import current_orders
from marketlake.sources.tables import job_folder, table_path


def latest_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the cleaned order headers into a current-orders table and
    return its rows; rerunning on the same folder changes nothing."""
    folder = job_folder(spark, "current_orders", table_path(root, "order_headers"))
    current_orders.upsert(I.clean(spark, root, "order_headers"), folder)
    return current_orders.current(spark, folder)


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    return sales.seller_performance(
        I.items(spark, root), I.current_orders(spark, root), I.dim(spark, root, "dim_reviews")
    )


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_sales(I.current_orders(spark, root), I.items(spark, root))


def customer_repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_repeat_purchases(
        I.dim(spark, root, "dim_customers"), I.current_orders(spark, root), I.dim(spark, root, "dim_payments")
    )


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sales.cohort_retention(I.dim(spark, root, "dim_customers"), I.current_orders(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return sales.rfm_segments(customer_repeat_purchases(spark, root), I.current_orders(spark, root))


def top_products_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_by_state(
        I.items(spark, root), I.current_orders(spark, root), I.dim(spark, root, "dim_customers")
    )


def seller_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    return sales.seller_monthly_rank(I.items(spark, root), I.current_orders(spark, root))


def payment_installments_profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_installments_profile(I.dim(spark, root, "dim_payments"))


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return sales.review_response_time(I.dim(spark, root, "dim_reviews"))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.freight_share_by_category(I.items(spark, root), I.dim(spark, root, "dim_products"))


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_monthly_trend(
        I.items(spark, root), I.current_orders(spark, root), I.dim(spark, root, "dim_products")
    )


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_margin(I.items(spark, root), I.raw(spark, root, "product_costs"))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return I.centroids(spark, root)


def _distance_inputs(spark: SparkSession, root: str):
    return (
        I.items(spark, root),
        I.current_orders(spark, root),
        I.dim(spark, root, "dim_customers"),
        I.dim(spark, root, "dim_sellers"),
        I.centroids(spark, root),
    )


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    return locations.seller_customer_distance(*_distance_inputs(spark, root))


def delivery_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return locations.delivery_by_distance(*_distance_inputs(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return locations.city_name_variants(
        I.raw(spark, root, "customers"), I.raw(spark, root, "sellers"), I.raw(spark, root, "geolocation")
    )


def zip_state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return locations.zip_state_conflicts(
        I.raw(spark, root, "customers"), I.raw(spark, root, "sellers"), I.raw(spark, root, "geolocation")
    )


def kmeans_customer_locations(spark: SparkSession, root: str) -> DataFrame:
    return locations.kmeans_customer_locations(I.dim(spark, root, "dim_customers"), I.centroids(spark, root))


def approx_distinct_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_buyers_by_state(I.dim(spark, root, "dim_customers"))


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_price_quantiles_by_category(I.items(spark, root), I.dim(spark, root, "dim_products"))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_products(I.raw(spark, root, "order_items"))


def co_purchase_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.co_purchase_components(I.items(spark, root))


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_reviews(I.dim(spark, root, "dim_reviews"))


def near_duplicate_review_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which reviews carry copies or near copies of one message."""
    return similarity.near_duplicate_review_groups(I.dim(spark, root, "dim_reviews"))


def _order_features(spark: SparkSession, root: str) -> DataFrame:
    return models.order_features(
        I.current_orders(spark, root),
        I.items(spark, root),
        I.dim(spark, root, "dim_products"),
        I.clean(spark, root, "sellers"),
        I.dim(spark, root, "dim_customers"),
    )


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    return models.late_delivery_model(_order_features(spark, root))


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    return models.review_score_model(_order_features(spark, root), I.dim(spark, root, "dim_reviews"))
