"""Gold layer: six sales reports from the stored silver snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import reports
from marketlake.plans.silver import row_counts
from marketlake.sources.tables import read_table, shared_folder, write_table

GOLD_TABLES = (
    "product_performance",
    "regional_sales",
    "payment_analysis",
    "fraud_analysis",
    "delivery_analysis",
    "category_performance",
)


def build_gold(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> dict[str, DataFrame]:
    """The six reports as lazy plans over one silver snapshot.  The totals that
    two of them share are stored first."""
    gold = reports.gold_fact(fact)
    shared_folder(fact.sparkSession)
    regions = reports.region_totals(gold, dim_customers).checkpoint()
    return {
        "product_performance": reports.product_performance(gold, dim_products),
        "regional_sales": reports.regional_sales(regions),
        "payment_analysis": reports.payment_analysis(gold),
        "fraud_analysis": reports.fraud_analysis(gold),
        "delivery_analysis": reports.delivery_analysis(regions),
        "category_performance": reports.category_performance(gold),
    }


def read_silver_inputs(spark: SparkSession, silver_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The only three silver tables the reports read."""
    return (
        read_table(spark, silver_root, "fact_order_details"),
        read_table(spark, silver_root, "dim_products"),
        read_table(spark, silver_root, "dim_customers"),
    )


def gold_layer(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Write the six reports under ``gold_root``; returns their row counts."""
    for name, df in build_gold(*read_silver_inputs(spark, silver_root)).items():
        write_table(df, gold_root, name)
    return row_counts(spark, gold_root, GOLD_TABLES)


def sales_refresh(spark: SparkSession, raw_root: str, silver_root: str, gold_root: str) -> DataFrame:
    """Silver job, then gold on what it wrote; fourteen row counts.

    Gold runs only after every silver write succeeded, so a silver failure
    leaves the gold tables untouched.
    """
    from marketlake.plans.silver import SILVER_TABLES, read_raw, write_silver

    write_silver(read_raw(spark, raw_root), silver_root)
    for name, df in build_gold(*read_silver_inputs(spark, silver_root)).items():
        write_table(df, gold_root, name)
    return row_counts(spark, silver_root, SILVER_TABLES, "silver").unionByName(
        row_counts(spark, gold_root, GOLD_TABLES, "gold")
    )
