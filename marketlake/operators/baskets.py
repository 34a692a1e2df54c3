"""Sets of products that several orders hold, for bundles.

Only closed sets are wanted: those that no further product could join without
losing an order.  Two equal orders of twenty products have a million common
subsets but one closed set, so closed sets are grown directly.

The search walks a prefix tree of closed sets, one level a round.  A set is
extended by one later product, then closed: every product that all remaining
orders share joins it.  Each closed set has exactly one parent, the extension that
adds no product before the one it was extended by, so none is found twice and no
round looks back at earlier ones.  Orders are counted by grouped sums, which
combine before the shuffle; no group of orders is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import shared_folder

SMALLEST = 3


def frequent_baskets(items: DataFrame, min_orders: int = 2, smallest: int = SMALLEST) -> DataFrame:
    """Closed sets of at least ``smallest`` products that ``min_orders`` orders
    hold: the products joined with commas, their number and the orders."""
    shared_folder(items.sparkSession)
    bought = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    common = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("product_id")
    # Equal baskets count as one with a weight, so copies cost nothing.
    baskets = (
        bought.join(common, "product_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
        .where(F.size("basket") >= smallest)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    # The root extends the empty set by any product, and so has no last one.
    level = baskets.select(F.array().cast("array<string>").alias("products"), F.lit(None).cast("string").alias("last"), "basket", "weight")
    level = level.checkpoint()
    found = None
    while found is None or not level.isEmpty():
        sets, level = _extended(level, min_orders)
        sets, level = sets.checkpoint(), level.checkpoint()
        found = sets if found is None else found.union(sets)
    return found.where(F.size("products") >= smallest).select(
        F.array_join("products", ",").alias("products"), F.size("products").cast("long").alias("size"), "orders"
    )


def _extended(level: DataFrame, min_orders: int) -> tuple[DataFrame, DataFrame]:
    """(closed sets one step below those of ``level``, the baskets that hold them
    and can go on)."""
    later = F.filter("basket", lambda p: (F.col("last").isNull() | (p > F.col("last"))) & ~F.array_contains("products", p))
    held = level.select("products", F.explode(later).alias("added"), "basket", "weight")
    by_set = ["products", "added"]
    together = held.select(*by_set, F.explode("basket").alias("other"), "weight").groupBy(*by_set, "other").agg(F.sum("weight").alias("n"))
    # The added product is in all orders of its set, so its count is the greatest.
    closed = (
        together.withColumn("orders", F.max("n").over(Window.partitionBy(*by_set)))
        .where((F.col("n") == F.col("orders")) & (F.col("orders") >= min_orders))
        .groupBy(*by_set, "orders")
        .agg(F.sort_array(F.collect_list("other")).alias("closed"))
        .where(~F.exists("closed", lambda p: (p < F.col("added")) & ~F.array_contains("products", p)))
    )
    goes_on = F.exists("basket", lambda p: (p > F.col("last")) & ~F.array_contains("products", p))
    below = held.join(closed, by_set).select(F.col("closed").alias("products"), F.col("added").alias("last"), "basket", "weight").where(goes_on)
    return closed.select(F.col("closed").alias("products"), "orders"), below
