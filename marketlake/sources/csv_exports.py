"""Full-size CSV exports of the raw tables, loaded into typed tables.

An export is a folder of CSV files per table, each with a header of its own
and in its own column order.  Quoted line breaks make such a file
unsplittable, so one task reads it, record by record: Spark's CSV reader
parses it as a stream, and the columns are then put in the declared order in
Arrow batches, without touching single values.  Memory does not grow with the
file.

An export is complete or worthless, so nothing is dropped: a record with too
many or too few fields, a header without a declared column or a number that
does not fit its column fails the load.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import CSV_SCHEMAS
from marketlake.sources.landed_csv import typed_field

#: Quotes within a field are doubled, and blanks around it belong to it.  With
#: any other ``lineSep``, line breaks within fields would be rewritten.
FORMAT = {
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def by_header(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The data records of ``batches`` with their columns in the order of
    ``names``.  The first column of a batch names the file of each record; the
    first record of a file is its header.  Where that ends with a carriage
    return, so does every record, and it is no part of the last field."""
    current, places, ends_with_return = None, [], False
    for batch in batches:
        files = batch.column(0)
        at = 0
        while at < batch.num_rows:
            file = files[at].as_py()
            others = pc.index(pc.equal(files.slice(at), file), False).as_py()
            end = batch.num_rows if others < 0 else at + others
            if file != current:
                header = [column[at].as_py() or "" for column in batch.columns[1:]]
                ends_with_return = header[-1].endswith("\r")
                header = [name.strip() for name in header]
                if sorted(header) != sorted(names):
                    raise ValueError(f"{file}: the header is {header}, not {names}")
                current, places, at = file, [header.index(name) + 1 for name in names], at + 1
            if end > at:
                columns = [column.slice(at, end - at) for column in batch.columns]
                if ends_with_return:
                    columns[-1] = pc.replace_substring_regex(columns[-1], r"\r$", "")
                yield pa.RecordBatch.from_arrays([columns[i] for i in places], names)
            at = end


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every record of the CSV files below ``folder`` as a typed row of
    ``table``."""
    fields = CSV_SCHEMAS[table].fields
    names = [f.name for f in fields]
    texts = T.StructType([T.StructField(f"field{i}", T.StringType()) for i in range(len(fields))])
    records = (
        spark.read.schema(texts)
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv", **FORMAT)
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("file"), *texts.names)
        .mapInArrow(lambda batches: by_header(names, batches), ", ".join(f"{name} string" for name in names))
    )

    def value(field: T.StructField):
        typed, fits = typed_field(F.col(field.name), field.dataType)
        wrong = F.concat(F.lit(f"{table}.{field.name} is no {field.dataType.simpleString()}: "), field.name)
        return F.when(fits, typed).otherwise(F.raise_error(wrong)).cast(field.dataType).alias(field.name)

    return records.select(*[value(f) for f in fields])


def control_totals(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: its rows, filled cells, characters (0 for numbers)
    and total (null for text), all from one pass over the table."""

    def totals(field: T.StructField):
        text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(field.name).alias("filled"),
            (F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)) if text else F.lit(0)).cast("long").alias("characters"),
            (F.lit(None) if text else F.coalesce(F.sum(F.col(field.name).cast("double")), F.lit(0.0))).cast("double").alias("total"),
        )

    return df.agg(F.array(*[totals(f) for f in df.schema.fields]).alias("columns")).select(F.inline("columns"))
