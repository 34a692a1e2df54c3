"""Merges that stop midway, replaced inputs, and the details of CSV files.
All rows and files are made up for the tests."""

from __future__ import annotations

import csv
import io
import itertools
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from marketlake.functions.quantiles import exact_medians
from marketlake.functions.text import trimmed
from marketlake.functions.timestamps import parse_timestamp
from marketlake.plans import analytics, landing
from marketlake.sources import archives, current_orders, landed_csv, tables
from marketlake.streaming import batch_tables as bt

HEADER = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"
)


def headers(spark, orders):
    return spark.createDataFrame([(o, "c", s, "20210104 161507", None, None, None, "20210120 000000") for o, s in orders], HEADER)


def statuses(spark, folder):
    return {r.order_id: (r.order_status, r.versions) for r in current_orders.current(spark, folder).collect()}


@pytest.mark.parametrize("stop_at", ["versions", "state", "commits"])
def test_stopped_merge_is_done_again(spark, scratch, monkeypatch, stop_at):
    current_orders.upsert(headers(spark, [("a", "shipped"), ("b", "created")]), scratch)
    more = headers(spark, [("a", "delivered"), ("c", "approved"), ("b", "created")])
    write = bt.write_batch

    def stopping(df, table, batch_id):
        written = write(df, table, batch_id) if stop_at != "commits" else df
        if table.endswith(stop_at):
            raise KeyboardInterrupt
        return written if stop_at != "commits" else write(df, table, batch_id)

    monkeypatch.setattr(bt, "write_batch", stopping)
    with pytest.raises(KeyboardInterrupt):
        current_orders.upsert(more, scratch)
    monkeypatch.setattr(bt, "write_batch", write)
    assert statuses(spark, scratch) == {"a": ("shipped", 1), "b": ("created", 1)}
    for _ in range(2):
        current_orders.upsert(more, scratch)
        assert statuses(spark, scratch) == {"a": ("delivered", 2), "b": ("created", 1), "c": ("approved", 1)}


def test_missing_state_raises(spark, scratch):
    current_orders.upsert(headers(spark, [("a", "shipped")]), scratch)
    os.rename(f"{scratch}/state", f"{scratch}/gone")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        current_orders.upsert(headers(spark, [("b", "shipped")]), scratch)


def test_replaced_input_starts_afresh(spark, scratch):
    path = tables.table_path(scratch, "order_headers")
    headers(spark, [("a", "shipped"), ("b", "created")]).write.parquet(path)
    assert {r.order_id for r in analytics.latest_order_status(spark, scratch).collect()} == {"a", "b"}
    headers(spark, [("z", "shipped")]).write.mode("overwrite").parquet(path)
    assert {r.order_id for r in analytics.latest_order_status(spark, scratch).collect()} == {"z"}


CUSTOMERS = (
    "extra,customer_state, customer_city ,customer_id,customer_zip_code_prefix,customer_unique_id\r\n"
    'x,SP,"say ""hi"", now",c1,01234,u1\r\n'
    '"","""quoted""","two\nlines",c2,40.0,u2\r\n'
    'x,RJ,"ends in a backslash\\",c3,"1,5",u3\r\n'
    "x,RJ,too few,c4\r\n"
    "\r\n"
    "x,MG,NA,c5,,u5"
)


def archive(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def listing(spark, *contents):
    rows = [(i + 1, len(c), bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "archive_id long, length long, content binary")


def test_csv_fields_by_name_and_rejects_as_written(spark, scratch):
    landing.land(listing(spark, archive({"customers.csv": CUSTOMERS})), f"{scratch}/raw", f"{scratch}/out")
    counts = landing.ingest_file(spark, f"{scratch}/raw", f"{scratch}/out", "customers.csv").collect()
    assert [(r.rows, r.rejected) for r in counts] == [(3, 2)]
    rows = {r.customer_id: r for r in tables.read_table(spark, f"{scratch}/out", "customers").collect()}
    plain = {r[3]: r for r in csv.reader(io.StringIO(CUSTOMERS, newline="")) if len(r) == 6}
    assert set(rows) == {"c1", "c2", "c5"}
    for key in ("c1", "c2"):
        assert (rows[key].customer_state, rows[key].customer_city) == (plain[key][1], plain[key][2])
    assert (rows["c2"].customer_zip_code_prefix, rows["c5"].customer_city) == (40, None)
    bad = {r.record: r.raw for r in tables.read_table(spark, f"{scratch}/out", "quarantine_customers").collect()}
    assert bad == {3: 'x,RJ,"ends in a backslash\\",c3,"1,5",u3', 4: "x,RJ,too few,c4"}


def test_header_without_a_column_fails():
    with pytest.raises(ValueError, match="lacks b"):
        list(landed_csv.parse_file(io.BytesIO(b"a,c\n1,2\n"), ["a", "b"]))


def test_memory_does_not_grow_with_the_file():
    class Endless(io.RawIOBase):
        """A made-up file that exists only as it is read."""

        parts = itertools.chain([b"a,b\r\n"], itertools.repeat(b'%d,"two\nlines"\r\n' % 10**60 * 100, 4000), itertools.repeat(b""))

        def readable(self):
            return True

        def readinto(self, buffer):
            part = next(self.parts)
            buffer[: len(part)] = part
            return len(part)

    tracemalloc.start()
    number = sum(1 for record in landed_csv.parse_file(Endless(), ["b", "a"]) if record[3] == ["two\nlines", str(10**60)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert number == 400_000 and peak < 5_000_000


def test_large_texts_are_handed_on_early(spark, scratch, monkeypatch):
    monkeypatch.setattr(landed_csv, "CHARACTERS_PER_BATCH", 10)
    landing.land(listing(spark, archive({"customers.csv": CUSTOMERS})), f"{scratch}/raw", f"{scratch}/out")
    landed = tables.read_table(spark, f"{scratch}/out", "landed_files")
    records = landed_csv.read_records(spark, f"{scratch}/raw", "customers.csv", "customers", landed)
    assert sorted(r.record for r in records.collect()) == [0, 1, 2, 3, 4, 5]


def test_files_of_an_earlier_landing_do_not_count(spark, scratch):
    roots = f"{scratch}/raw", f"{scratch}/out"
    first = archive({"customers.csv": CUSTOMERS, "orders.csv": "order_id\n"})
    landing.land(listing(spark, first, first), *roots)
    landing.land(listing(spark, first, archive({"other.csv": "a\n"})), *roots)
    counts = landing.ingest_file(spark, *roots, "customers.csv").collect()
    assert [r.archive_id for r in counts] == [1]


def test_object_store_names(monkeypatch):
    from pyarrow import fs

    seen = []
    monkeypatch.setattr(fs, "FileSystem", type("Stub", (), {"from_uri": staticmethod(seen.append)}))
    archives.filesystem_of("s3a://bucket/raw")
    assert seen == ["s3://bucket/raw"]


def test_times_and_white_space(spark):
    df = spark.createDataFrame([("20210104 161507",), ("20210104 161507\n",), ("2021-01-04 16:15:07\n",)], "t string")
    assert [r.p is not None for r in df.select(parse_timestamp("t").alias("p")).collect()] == [True, False, False]
    assert spark.createDataFrame([("\t\u00a0 a b \n",)], "t string").select(trimmed(F.col("t"))).first()[0] == "a b"


def test_medians_of_extreme_ranges(spark):
    values = [-1e308, -1e-300, 0.0, 5e-324, 1e-300, 3.0, 1e308, float("inf")]
    df = spark.createDataFrame([(v, v) for v in values], "a double, b double").where("b < 1e308 or a > 0")
    assert exact_medians(df, ["a"], buckets=8) == {"a": (5e-324 + 1e-300) / 2}
