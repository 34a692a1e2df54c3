"""The job that loads full-size CSV exports of the eight raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SILVER_INPUTS
from marketlake.sources.csv_exports import control_totals, read_export
from marketlake.sources.tables import read_table, write_table


def load_exports(spark: SparkSession, exports_root: str, typed_root: str) -> DataFrame:
    """Load ``<exports_root>/<table>/**/*.csv`` into typed tables below
    ``typed_root``, replacing each whole; returns the control totals of every
    column as written, to compare with those of the exporting system."""
    for table in SILVER_INPUTS:
        write_table(read_export(spark, f"{exports_root.rstrip('/')}/{table}", table), typed_root, table)
    return reduce(DataFrame.unionByName, [control_totals(read_table(spark, typed_root, t), t) for t in SILVER_INPUTS])
