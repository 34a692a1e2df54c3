"""Named data-quality and text queries over a raw table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import quality
from marketlake.plans import inputs as I
from marketlake.schemas import SILVER_INPUTS
from marketlake.sources.tables import job_folder, read_table, write_table


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {t: I.raw(spark, root, t) for t in names}


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the eight tables the silver job reads."""
    return quality.raw_quality_report(_tables(spark, root, SILVER_INPUTS))


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    names = {t for rel in quality.RELATIONS for t in (rel[0], rel[2])}
    return quality.orphan_keys_report(_tables(spark, root, sorted(names)))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows_report(_tables(spark, root, quality.NATURAL_KEYS))


def quarantine_bad_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Write the bad time cells, each with its whole row, to a quarantine table
    and return the cells; the raw tables are only read."""
    cells = quality.quarantine_bad_timestamps(_tables(spark, root, quality.TIME_COLUMNS))
    folder = job_folder(spark, "quarantine", root)
    write_table(cells, folder, "bad_timestamps")
    return read_table(spark, folder, "bad_timestamps").drop("source_row")


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.review_word_counts(I.dim(spark, root, "dim_reviews"))
