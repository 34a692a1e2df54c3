"""Table names, declared column lists and natural keys of the sales data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw tables the silver job cleans, in the order it reads them.
SILVER_INPUTS = (
    "customers",
    "order_headers",
    "order_items",
    "order_reviews",
    "order_payments",
    "products",
    "sellers",
    "geolocation",
)

# Column lists of the seven silver dimensions (the two misspelled product
# columns are the export's own names).
DIM_COLUMNS = {
    "dim_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "dim_products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "dim_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city"),
    "dim_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "dim_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    "dim_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "dim_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
}

# Which raw table feeds which dimension.
DIM_SOURCES = {
    "dim_customers": "customers",
    "dim_products": "products",
    "dim_sellers": "sellers",
    "dim_geolocation": "geolocation",
    "dim_orders": "order_headers",
    "dim_payments": "order_payments",
    "dim_reviews": "order_reviews",
}

# Declared types of the CSV exports; every column is nullable.
_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CSV_SCHEMAS = {
    "customers": _struct(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _L),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_headers": _struct(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _S),
        ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S),
    ),
    "order_items": _struct(
        ("order_id", _S),
        ("order_item_id", _L),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _S),
        ("price", _D),
        ("freight_value", _D),
    ),
    "order_reviews": _struct(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _L),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    "order_payments": _struct(
        ("order_id", _S),
        ("payment_sequential", _L),
        ("payment_type", _S),
        ("payment_installments", _L),
        ("payment_value", _D),
    ),
    "products": _struct(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _L),
        ("product_description_lenght", _L),
        ("product_photos_qty", _L),
        ("product_weight_g", _L),
        ("product_length_cm", _L),
        ("product_height_cm", _L),
        ("product_width_cm", _L),
    ),
    "sellers": _struct(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _L),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _L),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
}

# Landed CSV base names and the typed table each one becomes.
LANDED_CSV_TABLES = {
    "customers.csv": "customers",
    "orders.csv": "order_headers",
    "order_items.csv": "order_items",
    "order_reviews.csv": "order_reviews",
    "order_payments.csv": "order_payments",
}
