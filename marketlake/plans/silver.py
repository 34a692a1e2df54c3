"""Silver layer: clean the eight raw tables into seven dimensions and the fact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.cleaning import clean_table
from marketlake.operators.star import dimension, fact_order_details
from marketlake.schemas import DIM_SOURCES, SILVER_INPUTS
from marketlake.sources.tables import read_table, write_table

SILVER_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_geolocation",
    "dim_orders",
    "dim_payments",
    "dim_reviews",
    "fact_order_details",
)

FACT_DIMS = ("dim_orders", "dim_products", "dim_sellers", "dim_payments", "dim_reviews")


def read_raw(spark: SparkSession, root: str, tables=SILVER_INPUTS) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in tables}


def build_dimensions(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven dimensions as lazy plans; each raw table is cleaned once."""
    return {name: dimension(clean_table(raw[src]), name) for name, src in DIM_SOURCES.items()}


def row_counts(spark: SparkSession, root: str, tables, layer: str | None = None) -> DataFrame:
    """Row count of each written table, read back from storage."""
    parts = []
    for t in tables:
        counted = read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows"))
        cols = [F.lit(t).alias("table_name"), F.col("rows")]
        if layer is not None:
            cols.insert(0, F.lit(layer).alias("layer"))
        parts.append(counted.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_silver(raw: Mapping[str, DataFrame], silver_root: str) -> None:
    """Write the seven dimensions, then the fact built from the written
    dimensions, so no raw table is cleaned twice and the fact joins the
    stored snapshot."""
    spark = next(iter(raw.values())).sparkSession
    for name, df in build_dimensions(raw).items():
        write_table(df, silver_root, name)
    stored = {name: read_table(spark, silver_root, name) for name in FACT_DIMS}
    items = clean_table(raw["order_items"])
    write_table(fact_order_details(items, stored), silver_root, "fact_order_details")


def silver_layer(spark: SparkSession, raw_root: str, silver_root: str) -> DataFrame:
    """Clean the raw tables under ``raw_root`` and replace the silver
    snapshot under ``silver_root``; returns each written table's row count.

    Any read, cast or write error propagates; a rerun rewrites every table.
    """
    write_silver(read_raw(spark, raw_root), silver_root)
    return row_counts(spark, silver_root, SILVER_TABLES)
