"""Sales by category, buyer state and month, with every subtotal.

A product can have several categories and an account several states or people.
Within each total an item, order or person still counts once: an order carries
the set of its categories and states, and goes once into each total that any of
them belongs to.  Items and orders are first counted per distinct set, so only
those few counts are spread over the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.measures import MONEY
from marketlake.operators.cleaning import UNKNOWN
from marketlake.operators.sales import person_accounts

#: Stands for all values of a column.  Cleaned names hold no such sign.
ALL = "*"
SETS = ("categories", "states", "months")
KEYS = ("product_category_name", "customer_state", "month")
MEASURES = ("items", "revenue", "orders", "buyers")


def _known(values: str) -> Column:
    """The set ``values``, or the word for unknown where there is none."""
    return F.when(F.size(values) > 0, F.col(values)).otherwise(F.array(F.lit(UNKNOWN)))


def _cells(df: DataFrame) -> DataFrame:
    """Each row once for every total that it belongs to."""
    for values, key in zip(SETS, KEYS):
        df = df.withColumn(key, F.explode(F.concat(values, F.array(F.lit(ALL))))).drop(values)
    return df


def _measured(df: DataFrame, **measures: Column) -> DataFrame:
    zero = F.lit(0)
    return df.select(*KEYS, *[measures.get(m, zero).cast("decimal(38,4)").alias(m) for m in MEASURES])


def sales_cube(items: DataFrame, current: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Items, revenue, orders and buyers of every combination of category, state
    and month that was sold; ``*`` in a column means all its values."""
    categories = dim_products.groupBy("product_id").agg(F.sort_array(F.collect_set("product_category_name")).alias("categories"))
    states = dim_customers.groupBy("customer_id").agg(F.sort_array(F.collect_set("customer_state")).alias("states"))
    months = F.array(F.date_format("purchased_at", "yyyy-MM")).alias("months")
    orders = (
        current.where("purchased_at is not null")
        .select("order_id", "customer_id", months)
        .join(states, "customer_id", "left")
        .withColumn("states", _known("states"))
    )
    lines = (
        items.join(categories, "product_id", "left")
        .groupBy("order_id", _known("categories").alias("categories"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast(MONEY)).alias("value"))
        .join(orders, "order_id")
    )
    sold = lines.groupBy(*SETS).agg(F.sum("n").alias("n"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    baskets = lines.groupBy("order_id", "customer_id", "states", "months").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("categories")))).alias("categories")
    )
    ordered = baskets.groupBy(*SETS).agg(F.count(F.lit(1)).alias("n"))
    people = baskets.join(person_accounts(dim_customers), "customer_id").select("customer_unique_id", *SETS).distinct()
    buyers = _cells(people).distinct()
    one = F.lit(1)
    return (
        _measured(_cells(sold), items=F.col("n"), revenue=F.col("value"))
        .unionByName(_measured(_cells(ordered), orders=F.col("n")))
        .unionByName(_measured(buyers, buyers=one))
        .groupBy(*KEYS)
        .agg(*[F.sum(m).cast("double" if m == "revenue" else "long").alias(m) for m in MEASURES])
    )
