"""Places, distances, spellings, words and audits of raw cells, against SQL or plain
Python over the same inputs; the refresh jobs against the steps they run."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from marketlake.plans import analytics, audits, gold, queries
from marketlake.plans import inputs as I
from marketlake.schemas import SILVER_INPUTS

CENTRES = """
    c as (select geolocation_zip_code_prefix z, geolocation_city v, count(*) n from dim_geolocation group by all),
    s as (select geolocation_zip_code_prefix z, geolocation_state v, count(*) n from dim_geolocation group by all),
    g as (select geolocation_zip_code_prefix z, count(*) n, avg(geolocation_lat) lat, avg(geolocation_lng) lng from dim_geolocation group by 1)"""
DISTANCES = f"""{CENTRES},
    d as (select order_id, order_item_id, seller_id, customer_id, a.z sz, b.z cz, purchased_at p, delivered_at d, estimated_at e,
                 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) km
          from items join current using (order_id)
          join (select distinct customer_id, customer_zip_code_prefix z from dim_customers) cu using (customer_id) join g b on b.z = cu.z
          join (select distinct seller_id, seller_zip_code_prefix z from dim_sellers) se using (seller_id) join g a on a.z = se.z)"""
SQL = {
    "zip_centroids": f"""
        with {CENTRES} select z, n, lat, lng, (select v from c where c.z = g.z order by n desc, v limit 1), (select v from s where s.z = g.z order by n desc, v limit 1),
                              (select count(*) from c where c.z = g.z) from g""",
    "seller_customer_distance": f"with {DISTANCES} select order_id, order_item_id, seller_id, customer_id, sz, cz, km from d",
    "delivery_by_distance": f"""
        with {DISTANCES}
        select case when km < 50 then '0-50' when km < 200 then '50-200' when km < 500 then '200-500' when km < 1000 then '500-1000' else '1000+' end,
               count(*), count(*) filter (where p is not null and d is not null), avg(floor(date_diff('second', p, d) / 86400)),
               avg((d > e)::int) filter (where p is not null) from d group by 1""",
    "review_word_counts": r"""
        with r as (select row_number() over () n, review_score s, review_comment_message m from dim_reviews where review_comment_message not in ('', 'desconhecido')),
             w as (select n, s, unnest(regexp_split_to_array(m, '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+')) w from r)
        select s, w, count(*), count(distinct n) from w where w <> '' group by all""",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir, tmp_path_factory):
    """(folder of raw tables, DuckDB connection with raw and cleaned tables)."""
    root, out = os.path.join(data_dir, request.param), str(tmp_path_factory.mktemp("inputs"))
    connection = duckdb.connect()
    for name in SILVER_INPUTS:
        connection.sql(f"create view {name} as select * from '{root}/{name}.parquet'")
    tables = {name: I.dim(spark, root, name) for name in ("dim_customers", "dim_sellers", "dim_geolocation", "dim_reviews")}
    for name, df in (tables | {"items": I.items(spark, root), "current": I.current_orders(spark, root)}).items():
        df.write.parquet(f"{out}/{name}")
        connection.sql(f"create view {name} as select * from '{out}/{name}/*.parquet'")
    return root, connection


def in_order(rows):
    """Rows by all their values but the inexact ones."""
    return sorted((tuple(r) for r in rows), key=lambda r: repr([v for v in r if not isinstance(v, float)]))


def alike(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_equals_sql(spark, stored, name):
    root, connection = stored
    query = next(getattr(module, name) for module in (analytics, audits) if hasattr(module, name))
    got, want = in_order(query(spark, root).collect()), in_order(connection.sql(SQL[name]).fetchall())
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert all(map(alike, g, w)), (g, w)


def test_profile_counts_every_cell(spark, stored):
    root, connection = stored
    want = {}
    for table in SILVER_INPUTS:
        relation = connection.sql(f"select * from {table}")
        cells = zip(*relation.fetchall())
        for column, values in zip(relation.columns, cells):
            filled = [v for v in values if v is not None]
            texts = [v for v in filled if isinstance(v, str)]
            blank = [v for v in texts if not v.strip(" \t\r\n")]
            padded = sum(v != v.strip(" \t\r\n") for v in texts) - sum(v != "" for v in blank)
            want[table, column] = (len(values), len(values) - len(filled), texts.count("not defined"), len(blank), padded, len(set(filled)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in audits.raw_quality_report(spark, root).collect()} == want


def test_bad_times_are_those_python_rejects(spark, stored):
    root, connection = stored

    def bad(value):
        try:
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S").strftime("%Y-%m-%d %H:%M:%S") != value
        except ValueError:
            return value != "not defined"

    want = Counter()
    for table, key, columns in [
        ("order_headers", "order_id", ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]),
        ("order_items", "order_id", ["shipping_limit_date"]),
        ("order_reviews", "review_id", ["review_creation_date", "review_answer_timestamp"]),
    ]:
        for column in columns:
            cells = connection.sql(f"select {key}, {column} from {table} where {column} is not null").fetchall()
            want.update((table, row, column, value) for row, value in cells if bad(value))
    assert Counter(map(tuple, audits.quarantine_bad_timestamps(spark, root).collect())) == want


def test_city_spellings_meet_in_their_plain_form(spark, stored):
    root, connection = stored
    spellings, tables = defaultdict(Counter), defaultdict(set)
    for table, column in [("customers", "customer_city"), ("sellers", "seller_city"), ("geolocation", "geolocation_city")]:
        for (city,) in connection.sql(f"select {column} from {table} where {column} is not null").fetchall():
            plain = unicodedata.normalize("NFKD", city.lower())
            plain = "".join(c for c in plain if c == "_" or c.isspace() or unicodedata.category(c)[0] in "LN").strip()
            spellings[plain][city] += 1
            tables[plain].add(table)
    want = {k: (len(v), sum(v.values()), len(tables[k]), min(v, key=lambda c: (-v[c], c))) for k, v in spellings.items()}
    assert {r[0]: tuple(r)[1:] for r in analytics.city_name_variants(spark, root).collect()} == want


def test_approximate_medians_lie_near_the_middle(spark, stored):
    root, connection = stored
    exact, rough = (f(spark, root).toPandas() for f in (queries.fill_median_payments, queries.fill_median_approx))
    raw = I.raw(spark, root, "order_payments").toPandas()
    assert len(rough) == len(exact) == len(raw)
    for column in ("payment_sequential", "payment_installments", "payment_value"):
        known = raw[column].dropna()
        fills = Counter(rough[column]) - Counter(known.astype(float))
        assert sum(fills.values()) == len(raw) - len(known) and len(fills) <= 1
        for value in fills:
            assert max((known < value).sum(), (known > value).sum()) <= 0.51 * len(known)


def test_clusters_put_each_area_with_its_nearest_centre(spark, stored):
    root, connection = stored
    rows = analytics.kmeans_customer_locations(spark, root).collect()
    centres = {r.cluster: (r.centre_lat, r.centre_lng) for r in rows}
    for r in rows:
        assert r.cluster == min(centres, key=lambda c: math.dist(centres[c], (r.lat, r.lng)))
    known = connection.sql("select count(*) from dim_customers where customer_zip_code_prefix in (select geolocation_zip_code_prefix from dim_geolocation)")
    assert sum(r.accounts for r in rows) == known.fetchall()[0][0]


def test_refresh_reports_what_its_steps_write(spark, tiny, scratch):
    steps = [("silver", *r) for r in queries.silver_layer(spark, tiny).select("table_name", "rows").collect()]
    steps += [("gold", *r) for r in queries.gold_layer(spark, tiny).select("table_name", "rows").collect()]
    for _ in range(2):
        refreshed = gold.sales_refresh(spark, tiny, f"{scratch}/silver", f"{scratch}/gold").select("layer", "table_name", "rows")
        assert sorted(map(tuple, refreshed.collect())) == sorted(steps) and len(steps) == 14
    whole = {(r.layer, r.table_name): r.rows for r in queries.archive_to_gold(spark, tiny).collect()}
    assert {k for k in whole if k[0] != "raw"} == {s[:2] for s in steps}
    landed = Counter()
    for r in queries.raw_csv_ingest(spark, tiny).collect():
        landed[{"orders": "order_headers"}.get(r.table_name, r.table_name)] += r.rows
    assert {name: n for (layer, name), n in whole.items() if layer == "raw"} == landed
