"""Ranks over a whole table without funnelling it into one task.

A window ``ORDER BY`` without ``PARTITION BY`` moves every row into a single
partition.  ``count_strictly_less`` instead counts each distinct value once,
range-partitions the distinct values (``orderBy`` samples the keys to
balance the ranges), takes per-partition totals as a tiny table, and adds
the total of the earlier partitions to a running count within each
partition.  Only one row per partition is ever combined globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import shared_folder


def count_strictly_less(df: DataFrame, value: str, out: str = "less", among: DataFrame | None = None) -> DataFrame:
    """``df`` with column ``out``: the number of rows of ``among`` (``df``
    itself by default) whose ``value`` is strictly smaller.  Nulls are neither
    counted nor ranked.  The sorted counts are stored, as both the totals and
    the running counts must see one and the same division into partitions."""
    among = df if among is None else among
    counts = among.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.orderBy(value).select("*", F.spark_partition_id().alias("_pid"))
    shared_folder(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    less = ranged.select(
        value, "_pid", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_before")
    )
    ranked = less.join(F.broadcast(offsets), "_pid").select(
        value, (F.col("_offset") + F.col("_before")).cast("long").alias(out)
    )
    return df.join(ranked, value, "left")
