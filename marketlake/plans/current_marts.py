"""Sales marts that stay current as exports arrive, and what each export changed.

An export may bring late rows of earlier months, newer states of known orders and
rows that came before.  Its rows join those received so far, from which the marts
are made anew, so they always equal the queries over all rows.  Each export is one
numbered batch that counts once it is committed: a run that stopped is repeated
whole, and a committed batch is never applied again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import cleaning, orders, sales, star
from marketlake.sources.current_orders import committed
from marketlake.streaming import batch_tables as bt

#: Each mart and the columns that name its rows.
MARTS = {
    "monthly_sales": ["month"],
    "seller_performance": ["seller_id"],
    "category_monthly_trend": ["product_category_name", "month"],
}
#: Numbers closer than this, relative to their size, are the same.
TOLERANCE = 1e-9


def make_marts(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The marts of cleaned order headers, items, reviews and products."""
    items, current = clean["order_items"], orders.latest_order_status(clean["order_headers"])
    return {
        "monthly_sales": sales.monthly_sales(current, items),
        "seller_performance": sales.seller_performance(items, current, star.dimension(clean["order_reviews"], "dim_reviews")),
        "category_monthly_trend": sales.category_monthly_trend(items, current, star.dimension(clean["products"], "dim_products")),
    }


def _differs(column: str, kind: str) -> Column:
    before, after = F.col(f"before.{column}"), F.col(f"after.{column}")
    if kind != "double":
        return ~before.eqNullSafe(after)
    near = F.abs(before - after) <= TOLERANCE * F.greatest(F.abs(before), F.abs(after))
    return ~F.coalesce(near, before.isNull() & after.isNull())


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows of ``after``, and keys added, changed and removed since
    ``before``.  Null keys are keys like others."""
    before, after = before.withColumn("_there", F.lit(True)), after.withColumn("_there", F.lit(True))
    same_key = reduce(Column.__and__, [F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}")) for k in keys])
    differs = reduce(Column.__or__, [_differs(c, kind) for c, kind in after.dtypes if c not in keys])
    was, is_there = F.col("before._there").isNotNull(), F.col("after._there").isNotNull()
    return before.alias("before").join(after.alias("after"), same_key, "full").agg(
        F.count_if(is_there).alias("rows"), F.count_if(is_there & ~was).alias("added"),
        F.count_if(is_there & was & differs).alias("changed"), F.count_if(was & ~is_there).alias("removed"),
    )


def apply_export(export: Mapping[str, DataFrame], folder: str, number: int) -> None:
    """Add the export of this number, counted from 0, to the marts under
    ``folder``.  It holds all four tables, some perhaps without rows."""
    spark = export["order_headers"].sparkSession
    done = committed(spark, folder)
    if number < done:
        return
    if number > done:
        raise ValueError(f"export {done} has to come before export {number}")
    clean = {}
    for name, rows in export.items():
        bt.write_part(rows, f"{folder}/received/{name}", number)
        columns = ", ".join(f"`{column}` {kind}" for column, kind in rows.dtypes)
        received = bt.earlier(spark, f"{folder}/received/{name}", number + 1, columns)
        # Stored, as each mart reads several of these tables.
        clean[name] = bt.write_batch(cleaning.clean_table(received), f"{folder}/clean/{name}", number)
    changes = []
    for name, mart in make_marts(clean).items():
        after = bt.write_batch(mart, f"{folder}/marts/{name}", number)
        before = stored_mart(spark, folder, name, number - 1) if number else after.where("false")
        changes.append(count_changes(before, after, MARTS[name]).select(F.lit(name).alias("table_name"), "*"))
    bt.write_batch(reduce(DataFrame.unionByName, changes), f"{folder}/changes", number)
    bt.write_batch(spark.range(1), f"{folder}/commits", number)


def stored_mart(spark: SparkSession, folder: str, name: str, number: int) -> DataFrame:
    """A mart as it stood after the export of this number."""
    return spark.read.parquet(bt.batch_folder(f"{folder}/marts/{name}", number))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each export changed in each mart; exports are counted from 1."""
    rows = spark.read.option("basePath", f"{folder}/changes").parquet(f"{folder}/changes")
    return rows.where(F.col(bt.BATCH) < committed(spark, folder)).select(
        (F.col(bt.BATCH) + 1).cast("long").alias("batch"), "table_name", "rows", "added", "changed", "removed"
    )
