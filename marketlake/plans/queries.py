"""Named queries over a folder of raw marketplace tables.

Each function takes a ``SparkSession`` and the folder that holds the raw
tables (``<root>/<table>.parquet``) and returns a lazy ``DataFrame``.  They
compose the operators exactly as the silver and gold jobs do, so each one
answers the same question as the stored table of the same name.  Jobs that
write (silver, gold, landing) put their output in a stable folder below the
cluster's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import cleaning, orders, reports, star
from marketlake.plans import gold as gold_plan
from marketlake.plans import landing as landing_plan
from marketlake.plans import silver as silver_plan
from marketlake.plans.inputs import clean as _clean
from marketlake.plans.inputs import current_orders as _current_orders
from marketlake.plans.inputs import dim as _dim
from marketlake.plans.inputs import fact as _fact
from marketlake.plans.inputs import gold_fact as _gold_fact
from marketlake.plans.inputs import raw as _raw
from marketlake.schemas import LANDED_CSV_TABLES
from marketlake.sources import archives, landed_csv
from marketlake.sources.tables import job_folder, read_table, table_path


# ---------------------------------------------------------------- cleaning


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver cleaning policy applied to the raw sellers table."""
    return _clean(spark, root, "sellers")


def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sentinel_to_null(_raw(spark, root, "order_payments"))


def fill_median_payments(spark: SparkSession, root: str) -> DataFrame:
    df = cleaning.sentinel_to_null(cleaning.nan_to_null(_raw(spark, root, "order_payments")))
    return cleaning.fill_median(df, cleaning.payment_columns(df))


def fill_median_approx(spark: SparkSession, root: str) -> DataFrame:
    df = cleaning.sentinel_to_null(cleaning.nan_to_null(_raw(spark, root, "order_payments")))
    return cleaning.fill_median_approx(df, cleaning.payment_columns(df))


def fill_zero_numeric(spark: SparkSession, root: str) -> DataFrame:
    df = _raw(spark, root, "order_items")
    return cleaning.fill_zero(df, cleaning.other_numeric_columns(df))


def fill_text_unknown(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_text(_raw(spark, root, "customers"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_text(_raw(spark, root, "order_reviews"))


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root, "order_items")


def fill_documented_policy(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_documented_policy(_raw(spark, root, "order_items"))


# ------------------------------------------------------------- dimensions


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_products")


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_sellers")


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_geolocation")


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_orders")


def dim_payments(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_payments")


def dim_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "dim_reviews")


# ------------------------------------------------------------------ joins


def _items_with(spark: SparkSession, root: str, dim: str, key: str) -> DataFrame:
    return star.left_join(_clean(spark, root, "order_items"), _dim(spark, root, dim), key)


def item_order_join(spark: SparkSession, root: str) -> DataFrame:
    return _items_with(spark, root, "dim_orders", "order_id")


def item_product_join(spark: SparkSession, root: str) -> DataFrame:
    return _items_with(spark, root, "dim_products", "product_id")


def item_seller_join(spark: SparkSession, root: str) -> DataFrame:
    return _items_with(spark, root, "dim_sellers", "seller_id")


def item_payment_fanout(spark: SparkSession, root: str) -> DataFrame:
    return _items_with(spark, root, "dim_payments", "order_id")


def item_review_fanout(spark: SparkSession, root: str) -> DataFrame:
    return _items_with(spark, root, "dim_reviews", "order_id")


def fact_order_details(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


def gold_fact(spark: SparkSession, root: str) -> DataFrame:
    return _gold_fact(spark, root)


def fact_with_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_with_region(_gold_fact(spark, root), _dim(spark, root, "dim_customers"))


def fact_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_fanout_check(
        _clean(spark, root, "order_items"),
        _dim(spark, root, "dim_payments"),
        _dim(spark, root, "dim_reviews"),
        _fact(spark, root),
    )


# ---------------------------------------------------------------- reports


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_performance(_gold_fact(spark, root), _dim(spark, root, "dim_products"))


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_sales(reports.region_totals(_gold_fact(spark, root), _dim(spark, root, "dim_customers")))


def payment_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_analysis(_gold_fact(spark, root))


def fraud_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_analysis(_gold_fact(spark, root))


def delivery_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_analysis(reports.region_totals(_gold_fact(spark, root), _dim(spark, root, "dim_customers")))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_performance(_gold_fact(spark, root))


def category_performance_defined(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_performance_defined(_gold_fact(spark, root))


def global_mean_payment(spark: SparkSession, root: str) -> DataFrame:
    return reports.global_mean_payment(_gold_fact(spark, root))


def suspicious_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.suspicious_orders(_dim(spark, root, "dim_payments"))


def late_vs_estimate(spark: SparkSession, root: str) -> DataFrame:
    return orders.late_vs_estimate(_clean(spark, root, "order_headers"), _dim(spark, root, "dim_customers"))


# ----------------------------------------------------------------- orders


def parse_order_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return orders.parse_order_timestamps(_dim(spark, root, "dim_orders"))


def delivery_time_days(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_delivery_days(_dim(spark, root, "dim_orders"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_status_funnel(_dim(spark, root, "dim_orders"))


def order_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_value_reconciliation(
        _clean(spark, root, "order_items"), _dim(spark, root, "dim_payments")
    )


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_totals(
        _current_orders(spark, root),
        _clean(spark, root, "order_items"),
        _dim(spark, root, "dim_payments"),
        _dim(spark, root, "dim_reviews"),
    )


# ------------------------------------------------------------------- jobs


def silver_layer(spark: SparkSession, root: str) -> DataFrame:
    """Run the silver job on ``root`` into a stable folder of its own."""
    out = job_folder(spark, "silver_layer", root)
    return silver_plan.silver_layer(spark, root, f"{out}/silver")


def gold_layer(spark: SparkSession, root: str) -> DataFrame:
    """Run the silver job, then the gold job over the stored snapshot."""
    out = job_folder(spark, "gold_layer", root)
    silver_plan.write_silver(silver_plan.read_raw(spark, root), f"{out}/silver")
    return gold_plan.gold_layer(spark, f"{out}/silver", f"{out}/gold")


def sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "sales_refresh", root)
    return gold_plan.sales_refresh(spark, root, f"{out}/silver", f"{out}/gold")


# ---------------------------------------------------------------- landing


def archive_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV member of every landed ZIP archive, decompressed."""
    return archives.extract_members(_raw(spark, root, "landing_archives"))


def _landed(spark: SparkSession, root: str, job: str) -> str:
    """Land the archives of ``root`` below the job's folder; its path."""
    out = job_folder(spark, job, table_path(root, "landing_archives"))
    landing_plan.land(_raw(spark, root, "landing_archives"), f"{out}/raw", f"{out}/typed")
    return out


def archive_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the CSV members as files and return the manifest."""
    out = job_folder(spark, "archive_landing", table_path(root, "landing_archives"))
    return landing_plan.land(_raw(spark, root, "landing_archives"), f"{out}/raw", f"{out}/typed")


def raw_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land, then parse and validate the five order tables; per-file counts."""
    out = _landed(spark, root, "raw_csv_ingest")
    return landing_plan.ingest(spark, f"{out}/raw", f"{out}/typed")


def _landed_scan(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    table = LANDED_CSV_TABLES[file_name]
    out = _landed(spark, root, "landed_scan")
    landed = read_table(spark, f"{out}/typed", "landed_files")
    return landed_csv.accepted(landed_csv.read_records(spark, f"{out}/raw", file_name, table, landed), table)


def landed_customers_scan(spark: SparkSession, root: str) -> DataFrame:
    return _landed_scan(spark, root, "customers.csv")


def landed_order_items_scan(spark: SparkSession, root: str) -> DataFrame:
    return _landed_scan(spark, root, "order_items.csv")


def landed_reviews_scan(spark: SparkSession, root: str) -> DataFrame:
    return _landed_scan(spark, root, "order_reviews.csv")


def archive_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from the landed archives of ``root`` to the gold reports."""
    out = job_folder(spark, "archive_to_gold", root)
    return landing_plan.archive_to_gold(
        spark,
        _raw(spark, root, "landing_archives"),
        root,
        f"{out}/raw",
        f"{out}/typed",
        f"{out}/silver",
        f"{out}/gold",
    )


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F")]
