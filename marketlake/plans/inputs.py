"""Shared inputs of the named queries: raw, cleaned and modelled tables.

Every helper takes a ``SparkSession`` and the folder that holds the raw
tables and returns a lazy ``DataFrame``, so each query composes exactly the
cleaning and modelling steps the silver and gold jobs run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import cleaning, locations, orders, reports, star
from marketlake.schemas import DIM_SOURCES
from marketlake.plans.silver import FACT_DIMS
from marketlake.sources.tables import read_table, shared_folder, write_table


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table)


class CleanedOnce(str):
    """A folder of raw tables whose cleaned tables are stored when first used, so
    that several queries over it clean each table once."""

    def __init__(self, root: str) -> None:
        self.stored: dict[str, DataFrame] = {}


def clean(spark: SparkSession, root: str, table: str) -> DataFrame:
    if not isinstance(root, CleanedOnce):
        return cleaning.clean_table(raw(spark, root, table))
    if table not in root.stored:
        folder = f"{shared_folder(spark)}/cleaned/{uuid.uuid4().hex}"
        write_table(cleaning.clean_table(raw(spark, root, table)), folder, table)
        root.stored[table] = read_table(spark, folder, table)
    return root.stored[table]


def dim(spark: SparkSession, root: str, name: str) -> DataFrame:
    return star.dimension(clean(spark, root, DIM_SOURCES[name]), name)


def items(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "order_items")


def fact(spark: SparkSession, root: str) -> DataFrame:
    dims = {n: dim(spark, root, n) for n in FACT_DIMS}
    return star.fact_order_details(items(spark, root), dims)


def gold_fact(spark: SparkSession, root: str) -> DataFrame:
    return reports.gold_fact(fact(spark, root))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.latest_order_status(clean(spark, root, "order_headers"))


def centroids(spark: SparkSession, root: str) -> DataFrame:
    return locations.zip_centroids(dim(spark, root, "dim_geolocation"))
