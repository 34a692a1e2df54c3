"""ZIP landing, CSV ingest and the typed scans against a plain-Python reading
of the same archives (``zipfile`` and ``csv``)."""

from __future__ import annotations

import csv
import io
import math
import os
import posixpath
import zipfile

import pyarrow.parquet as pq
import pytest

from marketlake.plans import landing, queries
from marketlake.schemas import CSV_SCHEMAS, LANDED_CSV_TABLES
from marketlake.sources import archives, landed_csv


def _listing(folder: str):
    return pq.read_table(os.path.join(folder, "landing_archives.parquet")).to_pylist()


def _expected_members(folder: str):
    out = {}
    for row in _listing(folder):
        with zipfile.ZipFile(io.BytesIO(row["content"])) as z:
            for ordinal, info in enumerate(z.infolist()):
                if not info.is_dir() and info.filename.endswith(".csv"):
                    out[(row["archive_id"], ordinal)] = (info.filename, z.read(info))
    return out


def _winners(folder: str):
    best = {}
    for (aid, ordinal), (name, data) in sorted(_expected_members(folder).items()):
        best[(aid, posixpath.basename(name))] = (ordinal, data)
    return best


def _number(text: str, kind: str):
    """The declared-type value of a numeric field, or raise ValueError."""
    if kind == "double":
        return float(text)
    value = float(text)
    if not value.is_integer() or "," in text:
        raise ValueError(text)
    return int(value)


def _parse(data: bytes, table: str):
    """(accepted rows, rejected count) of one landed file, by plain Python."""
    fields = CSV_SCHEMAS[table].fields
    reader = csv.reader(io.StringIO(data.decode("utf-8"), newline=""))
    header = [h.strip() for h in next(reader)]
    assert header == [f.name for f in fields]
    accepted, rejected = [], 0
    for record in reader:
        if len(record) != len(fields):
            rejected += 1
            continue
        row, ok = [], True
        for text, f in zip(record, fields):
            if text in landed_csv.MISSING_TOKENS:
                row.append(None)
            elif f.dataType.typeName() in ("long", "double"):
                try:
                    row.append(_number(text, f.dataType.typeName()))
                except ValueError:
                    ok = False
            else:
                row.append(text)
        if ok:
            accepted.append(tuple(row))
        else:
            rejected += 1
    return accepted, rejected


def test_extract_matches_zipfile(spark, small):
    got = archives.extract_members(spark.read.parquet(os.path.join(small, "landing_archives.parquet")))
    rows = {(r.archive_id, r.ordinal): (r.member_name, bytes(r.content), r.size, r.file_name) for r in got.collect()}
    expected = _expected_members(small)
    assert set(rows) == set(expected)
    for key, (name, data) in expected.items():
        assert rows[key][:3] == (name, data, len(data))
        assert rows[key][3] == posixpath.basename(name)


def test_landing_writes_exact_bytes_and_reruns(spark, small, scratch):
    listing = spark.read.parquet(os.path.join(small, "landing_archives.parquet"))
    raw = f"{scratch}/raw"
    first = sorted(tuple(r) for r in landing.land(listing, raw, f"{scratch}/m1").collect())
    again = sorted(tuple(r) for r in landing.land(listing, raw, f"{scratch}/m2").collect())
    assert first == again
    winners = _winners(small)
    assert {(a, f) for a, f, _, _ in first} == set(winners)
    for aid, name, ordinal, size in first:
        want_ordinal, data = winners[(aid, name)]
        assert (ordinal, size) == (want_ordinal, len(data))
        with open(f"{raw}/{aid}/{name}", "rb") as fh:
            assert fh.read() == data


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("file_name", sorted(LANDED_CSV_TABLES))
def test_ingest_counts_and_typed_rows(spark, small, scratch, file_name):
    listing = spark.read.parquet(os.path.join(small, "landing_archives.parquet"))
    landing.land(listing, f"{scratch}/raw", f"{scratch}/typed")
    counts = landing.ingest_file(spark, f"{scratch}/raw", f"{scratch}/typed", file_name).collect()
    table = LANDED_CSV_TABLES[file_name]
    expected_rows, expected_counts = [], {}
    for (aid, name), (_, data) in _winners(small).items():
        if name == file_name:
            ok, bad = _parse(data, table)
            expected_rows += [(aid, *r) for r in ok]
            expected_counts[aid] = (len(ok), bad)
    assert {r.archive_id: (r.rows, r.rejected) for r in counts} == expected_counts
    names = ["archive_id"] + [f.name for f in CSV_SCHEMAS[table].fields]
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/typed/{table}.parquet").select(*names).collect()), key=repr)
    want = sorted(expected_rows, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
    quarantined = spark.read.parquet(f"{scratch}/typed/quarantine_{table}.parquet").count()
    assert quarantined == sum(b for _, b in expected_counts.values())


def test_scan_query_matches_ingest(spark, small):
    scanned = queries.landed_reviews_scan(spark, small)
    assert scanned.columns == ["archive_id"] + [f.name for f in CSV_SCHEMAS["order_reviews"].fields]
    expected = sum(len(_parse(d, "order_reviews")[0]) for (_, n), (_, d) in _winners(small).items() if n == "order_reviews.csv")
    assert scanned.count() == expected
