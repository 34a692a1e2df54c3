"""Typed reading of landed CSV exports, with validation and rejects.

Files sit at ``<root>/<archive_id>/<file_name>``.  A quoted line break makes a
CSV file unsplittable, so a file is the unit of work: one task reads it as a
stream and parses it once, by Python's ``csv`` (doubled quotes, commas and line
breaks in quoted fields, LF or CRLF record ends).  Memory does not grow with
the file.  Fields are matched to the declared
columns by the names in the file's own header, outer white space removed; a
file without one of the columns fails the job.  Then, in the JVM:

* a field that is exactly a missing token becomes null;
* a record is rejected when its field count differs from the header's, or when
  a numeric field is neither missing nor a number that fits its column
  (``'40.0'`` fits BIGINT, ``'1,5'`` fits nothing); its text is kept as it
  stands in the file;
* accepted records are cast to the declared types.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import CSV_SCHEMAS
from marketlake.sources.archives import dealt, filesystem_of
from marketlake.sources.tables import qualified

# Field texts read as missing values (compared exactly).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

#: Parsed records are handed on whenever there are so many, or so much text.
RECORDS_PER_BATCH = 10_000
CHARACTERS_PER_BATCH = 8_000_000
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(*MISSING_TOKENS)


def typed_field(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one text field for the declared type."""
    if isinstance(dtype, T.LongType):
        d = c.try_cast("decimal(38,10)")
        whole = d.isNotNull() & (d == F.floor(d)) & d.between(_LONG_MIN, _LONG_MAX)
        value = F.when(~_missing(c) & whole, d.cast("long"))
        return value, _missing(c) | whole
    if isinstance(dtype, T.DoubleType):
        d = c.try_cast("double")
        value = F.when(~_missing(c), d)
        return value, _missing(c) | d.isNotNull()
    return F.when(~_missing(c), c), F.lit(True)


def parse_file(file: BinaryIO, names: list[str]) -> Iterator[tuple[int, str, bool, list[str | None]]]:
    """(record number, text, whole, fields in the order of ``names``) of every
    record of a CSV file.  Record 0 is the header; blank lines are no records;
    whole is false when the field count differs from the header's."""
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.TextIOWrapper(file, encoding="utf-8-sig", newline=""):
            taken.append(line)
            yield line

    csv.field_size_limit(2**31 - 1)
    places: list[int] = []
    number, width = 0, 0
    for fields in csv.reader(lines()):
        text = "".join(taken).rstrip("\r\n")
        taken.clear()
        if not fields:
            continue
        if number == 0:
            header = [name.strip() for name in fields]
            missing = [name for name in names if name not in header]
            if missing:
                raise ValueError(f"the header lacks {', '.join(missing)}")
            places, width = [header.index(name) for name in names], len(fields)
        whole = len(fields) == width
        yield number, text, whole, [fields[i] for i in places] if whole else []
        number += 1


def read_records(spark: SparkSession, root: str, file_name: str, table: str, landed: DataFrame) -> DataFrame:
    """Every record of the ``file_name`` that each archive in the manifest
    ``landed`` (archive_id, file_name, size) has below ``root``.  Other files there,
    such as those of an earlier landing, are left out.

    Columns: archive_id, file_name, record (0 is the header), raw (the record's
    text), ok, then the declared columns typed (null when rejected)."""
    schema = CSV_SCHEMAS[table]
    names = [f.name for f in schema.fields]

    uri = qualified(spark, root)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["archive_id", "record", "raw", "whole", "fields"]
        filesystem, base = filesystem_of(uri)
        for batch in batches:
            for archive_id in batch["archive_id"]:
                rows, size = [], 0
                with filesystem.open_input_stream(f"{base.rstrip('/')}/{archive_id}/{file_name}") as file:
                    for record in parse_file(file, names):
                        rows.append((archive_id, *record))
                        size += len(record[1])
                        if len(rows) == RECORDS_PER_BATCH or size > CHARACTERS_PER_BATCH:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    files = dealt(landed.where(F.col("file_name") == file_name).groupBy("archive_id").agg(F.max("size").alias("size")), "size")
    records = files.mapInPandas(parse, "archive_id long, record long, raw string, whole boolean, fields array<string>")
    typed = [typed_field(F.get("fields", F.lit(i)), f.dataType) for i, f in enumerate(schema.fields)]
    ok = F.col("whole")
    for _, fits in typed:
        ok = ok & fits
    return records.select(
        "archive_id",
        F.lit(file_name).alias("file_name"),
        "record",
        "raw",
        ok.alias("ok"),
        *[F.when(ok, v).cast(f.dataType).alias(f.name) for (v, _), f in zip(typed, schema.fields)],
    )


def data_records(records: DataFrame) -> DataFrame:
    """All records but the headers."""
    return records.where(F.col("record") > 0)


def accepted(records: DataFrame, table: str) -> DataFrame:
    """Typed rows of the accepted data records, with archive_id first."""
    names = [f.name for f in CSV_SCHEMAS[table].fields]
    return data_records(records).where("ok").select("archive_id", *names)


def rejected(records: DataFrame) -> DataFrame:
    """Quarantine rows: archive_id, file_name, record number and raw text."""
    return data_records(records).where(~F.col("ok")).select("archive_id", "file_name", "record", "raw")
