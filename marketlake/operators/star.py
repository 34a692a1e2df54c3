"""Silver star schema: seven dimensions and the wide order-item fact.

Dimensions are projections of cleaned tables.  Deduplication happened
before the projection (in ``clean_table``), so a dimension may still repeat
a key, for example a seller whose raw rows differed only in the dropped
state column; that is kept.

The fact joins each cleaned order item to its order, product, seller, and
to *every* payment and *every* review of its order.  Payments and reviews
are not aggregated first, so an order with i items, p payment rows and
r review rows yields i * max(1, p) * max(1, r) fact rows, and every measure
computed over the fact counts those rows.  This overstates sales on orders
with several payments or reviews; it is the defined behaviour of the fact.

Join plan: the three ``order_id`` joins run back to back so they share one
hash partitioning of the items by ``order_id`` (only the right sides are
shuffled); the product and seller joins follow, and adaptive execution
turns them into broadcast joins when the dimensions are small at run time
(products and sellers are reference data).  Left outer joins on different
right tables commute, so this order gives the same multiset of rows as
joining in column order; a final ``select`` restores the column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import DIM_COLUMNS


def dimension(clean: DataFrame, name: str) -> DataFrame:
    """Project a cleaned table onto the columns of dimension ``name``."""
    return clean.select(*DIM_COLUMNS[name])


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on one key; left columns first, then the right
    side's non-key columns in its order.  Each left row appears once per
    matching right row, or once with nulls when nothing matches."""
    right_cols = [c for c in right.columns if c != key]
    joined = left.join(right, on=key, how="left")
    return joined.select(*left.columns, *right_cols)


def join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    return left_join(items, orders, "order_id")


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    return left_join(df, products, "product_id")


def join_sellers(df: DataFrame, sellers: DataFrame) -> DataFrame:
    return left_join(df, sellers, "seller_id")


def join_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    return left_join(df, payments, "order_id")


def join_reviews(df: DataFrame, reviews: DataFrame) -> DataFrame:
    return left_join(df, reviews, "order_id")


def join_customer_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the buyer's city and state by ``customer_id``."""
    return left_join(fact, customers.select("customer_id", "customer_city", "customer_state"), "customer_id")


def join_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``product_category_name`` by ``product_id``."""
    return left_join(df, products.select("product_id", "product_category_name"), "product_id")


def fact_columns(items: DataFrame, dims: dict[str, DataFrame]) -> list[str]:
    cols = list(items.columns)
    for name, key in (
        ("dim_orders", "order_id"),
        ("dim_products", "product_id"),
        ("dim_sellers", "seller_id"),
        ("dim_payments", "order_id"),
        ("dim_reviews", "order_id"),
    ):
        cols += [c for c in dims[name].columns if c != key]
    return cols


def fact_order_details(items: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The wide fact from cleaned items and the five joined dimensions.

    ``dims`` maps dimension names (dim_orders, dim_products, dim_sellers,
    dim_payments, dim_reviews) to DataFrames.
    """
    by_order = join_reviews(
        join_payments(join_orders(items, dims["dim_orders"]), dims["dim_payments"]),
        dims["dim_reviews"],
    )
    wide = join_sellers(join_products(by_order, dims["dim_products"]), dims["dim_sellers"])
    return wide.select(*fact_columns(items, dims))


def with_null_keys_dropped(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a null in any grouping key are dropped before grouping."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)
