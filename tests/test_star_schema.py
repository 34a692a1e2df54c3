"""The silver tables, the joins and the report variants against plain Python
cleaning of the raw tables and DuckDB SQL over its result."""

from __future__ import annotations

import os
import statistics
import unicodedata
from functools import lru_cache

import duckdb
import pandas as pd
import pytest

from marketlake.plans import analytics, queries, silver
from marketlake.schemas import DIM_COLUMNS, DIM_SOURCES, SILVER_INPUTS


@lru_cache(maxsize=None)
def plain_text(text):
    kept = (c for c in unicodedata.normalize("NFKD", text.lower()) if c == "_" or c.isspace() or unicodedata.category(c)[0] in "LNZ")
    return "".join(kept)


def plain_clean(path, documented=False):
    """The raw table at ``path`` cleaned by hand; ``documented`` swaps the
    columns that get medians and zeros."""
    table = duckdb.sql(f"select * from '{path}'")
    names, columns = [c.strip() for c in table.columns], list(zip(*table.fetchall()))
    for i, (name, kind) in enumerate(zip(names, map(str, table.types))):
        values = [None if v == "not defined" or v != v else v for v in columns[i]]
        if kind == "VARCHAR":
            columns[i] = [plain_text("desconhecido" if v is None else v) for v in values]
        elif kind in ("BIGINT", "DOUBLE"):
            median = ("payment" in name) != documented
            fill = statistics.median(v for v in values if v is not None) if median else 0
            columns[i] = [(float(v) if median else v) if v is not None else type(fill)(fill) for v in values]
    return pd.DataFrame(list(dict.fromkeys(zip(*columns))), columns=names)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def plain(root):
    """A DuckDB connection with the dimensions, the items and the headers."""
    cleaned = {t: plain_clean(f"{root}/{t}.parquet") for t in SILVER_INPUTS}
    connection = duckdb.connect()
    for name, source in DIM_SOURCES.items():
        part = cleaned[source][list(DIM_COLUMNS[name])]
        connection.register(f"part_{name}", part)
        connection.sql(f"create table {name} as select * from part_{name}")
    for name in ("order_items", "order_headers"):
        connection.register(f"part_{name}", cleaned[name])
        connection.sql(f"create table {name} as select * from part_{name}")
    connection.sql(
        """create view fact_order_details as
           select i.*, o.* exclude (order_id), p.* exclude (product_id), s.* exclude (seller_id), y.* exclude (order_id), r.* exclude (order_id)
           from order_items i left join dim_orders o using (order_id) left join dim_products p using (product_id)
           left join dim_sellers s using (seller_id) left join dim_payments y using (order_id) left join dim_reviews r using (order_id)"""
    )
    return connection


def assert_same(connection, folder, want):
    """The Parquet rows in ``folder`` equal those of the SQL ``want``, repeats
    included."""
    got = f"select * from '{folder}/*.parquet'"
    assert connection.sql(got).columns == connection.sql(want).columns
    assert connection.sql(f"select count(*) from ({got})").fetchall()[0][0] > 0
    for a, b in ((got, want), (want, got)):
        assert connection.sql(f"({a}) except all ({b})").fetchall() == []


@pytest.fixture(scope="module")
def silver_root(spark, root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("silver"))
    silver.silver_layer(spark, root, out)
    return out


@pytest.mark.parametrize("table", silver.SILVER_TABLES)
def test_silver_table(plain, silver_root, table):
    assert_same(plain, f"{silver_root}/{table}.parquet", f"select * from {table}")


JOINS = {
    "item_order_join": ("dim_orders", "order_id"),
    "item_product_join": ("dim_products", "product_id"),
    "item_seller_join": ("dim_sellers", "seller_id"),
    "item_payment_fanout": ("dim_payments", "order_id"),
    "item_review_fanout": ("dim_reviews", "order_id"),
}


@pytest.mark.parametrize("name", JOINS)
def test_item_join(spark, plain, root, scratch, name):
    table, key = JOINS[name]
    joined = getattr(queries, name)(spark, root)
    joined.write.parquet(f"{scratch}/out")
    both = f"select i.*, d.* exclude ({key}) from order_items i left join {table} d using ({key})"
    assert_same(plain, f"{scratch}/out", f"select {', '.join(joined.columns)} from ({both})")


def test_documented_fill_policy(spark, root, scratch):
    queries.fill_documented_policy(spark, root).write.parquet(f"{scratch}/out")
    want = plain_clean(f"{root}/order_items.parquet", documented=True)
    connection = duckdb.connect()
    connection.register("want", want)
    assert_same(connection, f"{scratch}/out", "select * from want")


T = "try_strptime({}, '%Y%m%d %H%M%S')"
BOUGHT, DELIVERED, ESTIMATED = map(
    T.format, ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
)
VARIANTS = {
    "category_performance_defined": """
        select product_category_name, count(*), count(*) filter (where order_status = 'delivered') / count(order_status)
        from fact_order_details where product_category_name not in ('desconhecido', 'not_defined') group by 1""",
    "suspicious_orders": """
        with t as (select order_id, sum(payment_value::decimal(18,4))::double v from dim_payments group by 1)
        select order_id, v, (select avg(v) from t), v > 3 * (select avg(v) from t) from t""",
    "late_vs_estimate": f"""
        select customer_state, count(*), avg(floor(date_diff('second', {BOUGHT}, {DELIVERED}) / 86400)),
               count(*) filter (where {DELIVERED} > {ESTIMATED}) / count(*) filter (where {DELIVERED} is not null and {ESTIMATED} is not null)
        from order_headers join dim_customers using (customer_id) group by 1""",
    "product_margin": """
        with c as (select product_id, max_by(unit_cost, updated_at) c from raw_costs where unit_cost is not null group by 1),
             i as (select product_id, count(*) n, sum(price::decimal(18,4))::double v from order_items group by 1)
        select product_id, n, v, c, v - n * c, (v - n * c) / nullif(v, 0) from i left join c using (product_id)""",
}


@pytest.mark.parametrize("name", VARIANTS)
def test_variant(spark, plain, root, name):
    module = analytics if name == "product_margin" else queries
    plain.sql(f"create or replace view raw_costs as select * from '{root}/product_costs.parquet'")
    got = sorted((tuple(r) for r in getattr(module, name)(spark, root).collect()), key=lambda r: str(r[0]))
    want = sorted(plain.sql(VARIANTS[name]).fetchall(), key=lambda r: str(r[0]))
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[0] == w[0] and list(g[1:]) == pytest.approx(list(w[1:]), nan_ok=True), (g, w)
