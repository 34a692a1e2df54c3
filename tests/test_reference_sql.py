"""Queries against their reference SQL, run by DuckDB over the raw tables
registered as views under their names."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from marketlake.operators.sketches import HEAVY_HITTER_PRODUCTS_SQL
from marketlake.plans import analytics, streams
from marketlake.streaming.jobs import DAILY_ORDERS_SQL, RUNNING_PRODUCT_SALES_SQL

CASES = [
    (analytics.heavy_hitter_products, HEAVY_HITTER_PRODUCTS_SQL),
    (streams.streaming_product_sales, RUNNING_PRODUCT_SALES_SQL),
    (streams.streaming_daily_orders, DAILY_ORDERS_SQL),
]


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"create view {name[:-8]} as select * from read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchall()


def _same(a, b):
    return all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) else x == y for x, y in zip(a, b)
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, name, query, sql):
    folder = os.path.join(data_dir, name)
    got = sorted(map(tuple, query(spark, folder).collect()), key=repr)
    want = sorted(_duckdb(folder, sql), key=repr)
    assert len(got) == len(want)
    assert all(_same(g, w) for g, w in zip(got, want))
