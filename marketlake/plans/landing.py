"""From ZIP exports to typed tables, and on to the silver and gold layers.

The landing listing (``landing_archives``) holds one ZIP export per row.
The job runs in steps, each writing under a folder it is given and each
safe to rerun:

1. *land*: every archive's CSV members are written byte for byte to
   ``<raw>/<archive_id>/<file_name>`` and a manifest table records them;
2. *ingest*: each of the five order tables is parsed from all archives at
   once with its declared schema into a staging table of checked records,
   from which the typed table, the quarantine of rejected records and the
   per-file counts are written, so a CSV file is parsed only once;
3. *silver* and *gold*: the typed tables plus the reference tables
   (products, sellers, geolocation) go through the usual layers.

A step that fails raises before any later step starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import gold as gold_plan
from marketlake.plans import silver as silver_plan
from marketlake.schemas import CSV_SCHEMAS, LANDED_CSV_TABLES
from marketlake.sources import archives, landed_csv
from marketlake.sources.tables import read_table, write_table

REFERENCE_TABLES = ("products", "sellers", "geolocation")
COUNT_SCHEMA = "archive_id bigint, table_name string, rows bigint, rejected bigint"


def land(listing: DataFrame, raw_root: str, manifest_root: str) -> DataFrame:
    """Land every archive's CSV members under ``raw_root``; the manifest is
    written to ``<manifest_root>/landed_files.parquet`` and returned."""
    write_table(archives.land_members(listing, raw_root), manifest_root, "landed_files")
    return read_table(listing.sparkSession, manifest_root, "landed_files")


def ingest_file(spark: SparkSession, raw_root: str, out_root: str, file_name: str) -> DataFrame:
    """Parse the landed files called ``file_name`` once and write their typed
    table, quarantine and counts below ``out_root``, which holds the manifest;
    returns the counts."""
    table = LANDED_CSV_TABLES[file_name]
    records = landed_csv.read_records(spark, raw_root, file_name, table, read_table(spark, out_root, "landed_files"))
    staging = f"_records_{table}"
    write_table(records, out_root, staging)
    stored = read_table(spark, out_root, staging)
    write_table(landed_csv.accepted(stored, table), out_root, table)
    write_table(landed_csv.rejected(stored), out_root, f"quarantine_{table}")
    data = landed_csv.data_records(stored)
    counts = stored.select("archive_id").distinct().join(
        data.groupBy("archive_id").agg(
            F.sum(F.col("ok").cast("long")).alias("rows"),
            F.sum((~F.col("ok")).cast("long")).alias("rejected"),
        ),
        "archive_id",
        "left",
    )
    return counts.select(
        "archive_id",
        F.lit(file_name[: -len(".csv")]).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def ingest(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Ingest the five order tables from every landed archive; the
    per-archive counts are written to ``<out_root>/ingest_counts.parquet``."""
    parts = [ingest_file(spark, raw_root, out_root, name) for name in LANDED_CSV_TABLES]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    write_table(counts, out_root, "ingest_counts")
    return read_table(spark, out_root, "ingest_counts")


def typed_tables(spark: SparkSession, typed_root: str) -> dict[str, DataFrame]:
    """The five typed tables in their raw-table shape (no archive_id)."""
    return {
        table: read_table(spark, typed_root, table).select(*[f.name for f in CSV_SCHEMAS[table].fields])
        for table in LANDED_CSV_TABLES.values()
    }


def archive_to_gold(
    spark: SparkSession,
    listing: DataFrame,
    reference_root: str,
    raw_root: str,
    typed_root: str,
    silver_root: str,
    gold_root: str,
) -> DataFrame:
    """Land, ingest, then the silver and gold layers; one row count per
    table written, by layer ('raw', 'silver', 'gold')."""
    land(listing, raw_root, typed_root)
    ingest(spark, raw_root, typed_root)
    inputs = typed_tables(spark, typed_root)
    inputs.update({t: read_table(spark, reference_root, t) for t in REFERENCE_TABLES})
    silver_plan.write_silver(inputs, silver_root)
    for name, df in gold_plan.build_gold(*gold_plan.read_silver_inputs(spark, silver_root)).items():
        write_table(df, gold_root, name)
    return (
        silver_plan.row_counts(spark, typed_root, tuple(LANDED_CSV_TABLES.values()), "raw")
        .unionByName(silver_plan.row_counts(spark, silver_root, silver_plan.SILVER_TABLES, "silver"))
        .unionByName(silver_plan.row_counts(spark, gold_root, gold_plan.GOLD_TABLES, "gold"))
    )
