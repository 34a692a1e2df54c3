"""Totals, bundles, daily summaries, offers, erasure and marts kept current, against
SQL or plain Python over the same inputs."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.operators import baskets, cube, recommendations
from marketlake.plans import analytics, current_marts, shop
from marketlake.plans import inputs as I
from marketlake.sources import daily_buyers

CUBE = """
    with i as (select row_number() over () n, * from items),
         l as (select n, price, order_id, customer_id, coalesce(product_category_name, 'desconhecido') a, coalesce(customer_state, 'desconhecido') b,
                      strftime(purchased_at, '%Y-%m') c
               from i join current using (order_id) left join (select distinct product_id, product_category_name from dim_products) using (product_id)
                      left join (select distinct customer_id, customer_state from dim_customers) using (customer_id) where purchased_at is not null),
         x as (select * replace (unnest([a, '*']) as a) from l), y as (select * replace (unnest([b, '*']) as b) from x),
         z as (select distinct * from (select * replace (unnest([c, '*']) as c) from y)),
         p as (select a, b, c, count(distinct customer_unique_id) u from z join dim_customers using (customer_id) group by all)
    select a, b, c, n, v, o, coalesce(u, 0) from (select a, b, c, count(*) n, sum(price::decimal(18,4))::double v, count(distinct order_id) o from z group by all)
    left join p using (a, b, c)"""
EXPIRED = """
    with active as (select customer_unique_id u from site_events where happened_at >= '2022-01-01' union
                    select customer_unique_id from customers where customer_id in (select customer_id from order_headers where order_purchase_timestamp >= '2022-01-01')),
         expired as (select customer_unique_id u from customers union select customer_unique_id from site_events except select u from active),
         led as (select order_id from order_headers join customers using (customer_id) where customer_unique_id is not null
                 group by order_id having bool_and(customer_unique_id in (select u from expired where u is not null)))
"""
GONE = "coalesce(customer_unique_id in (select u from expired where u is not null), false)"
ERASED = {
    "customers": f"""select if({GONE}, customer_id, customer_unique_id) customer_unique_id, if({GONE}, null, customer_zip_code_prefix) customer_zip_code_prefix,
                     if({GONE}, null, customer_city) customer_city, * exclude (customer_unique_id, customer_zip_code_prefix, customer_city) from customers""",
    "order_reviews": """select if(order_id in (from led), null, review_comment_title) review_comment_title, if(order_id in (from led), null, review_comment_message)
                        review_comment_message, * exclude (review_comment_title, review_comment_message) from order_reviews""",
    "site_events": f"select if({GONE}, null, customer_unique_id) customer_unique_id, * exclude (customer_unique_id) from site_events",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir, tmp_path_factory):
    """(folder of raw tables, DuckDB connection with raw and cleaned tables)."""
    root, out = os.path.join(data_dir, request.param), str(tmp_path_factory.mktemp("inputs"))
    connection = duckdb.connect()
    for name in ("customers", "order_headers", "order_reviews", "site_events"):
        connection.sql(f"create view {name} as select * from '{root}/{name}.parquet'")
    tables = {name: I.dim(spark, root, name) for name in ("dim_customers", "dim_products")}
    for name, df in (tables | {"items": I.items(spark, root), "current": I.current_orders(spark, root)}).items():
        df.write.parquet(f"{out}/{name}")
        connection.sql(f"create view {name} as select * from '{out}/{name}/*.parquet'")
    return root, connection


def test_cube_counts_once_in_every_total(spark, stored):
    root, connection = stored
    got = {tuple(r)[:3]: tuple(r)[3:] for r in shop.sales_cube(spark, root).collect()}
    want = {r[:3]: r[3:] for r in connection.sql(CUBE).fetchall()}
    assert got.keys() == want.keys() and ("*", "*", "*") in got
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_cube_of_unknown_and_double_values(spark):
    items = spark.createDataFrame([("o", 1, "p", 2.0), ("o", 2, "q", 3.0), ("x", 1, "p", 9.0)], "order_id string, order_item_id long, product_id string, price double")
    current = spark.createDataFrame([("o", "c", "2023-05-31 23:59:59")], "order_id string, customer_id string, t string")
    current = current.select("order_id", "customer_id", F.col("t").cast("timestamp_ntz").alias("purchased_at"))
    products = spark.createDataFrame([("p", "a"), ("p", "b")], "product_id string, product_category_name string")
    customers = spark.createDataFrame([("c", "u", "s"), ("c", "v", "t")], "customer_id string, customer_unique_id string, customer_state string")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in cube.sales_cube(items, current, products, customers).collect()}
    assert len(rows) == 4 * 3 * 2
    assert rows["*", "*", "*"] == (2, 5.0, 1, 2) and rows["a", "t", "2023-05"] == (1, 2.0, 1, 2)
    assert rows["desconhecido", "*", "*"] == (1, 3.0, 1, 2)
    assert cube.sales_cube(items.limit(0), current, products, customers).count() == 0


def closed_sets(orders, least, smallest=3):
    """All intersections of orders, by brute force over every common subset."""
    found = {}
    for products in {s for o in orders for n in range(smallest, len(o) + 1) for s in combinations(sorted(o), n)}:
        holders = [o for o in orders if o.issuperset(products)]
        if len(holders) >= least and set.intersection(*holders) == set(products):
            found[",".join(products)] = (len(products), len(holders))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_bundles_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    orders = [set(rng.sample("abcdefghij", rng.choice([1, 3, 4, 5, 7]))) | ({"e"} if seed == 1 else set()) for _ in range(25)] + [set("abcdefghij")] * seed
    rows = [(str(n), p) for n, o in enumerate(orders) for p in o for _ in range(rng.choice([1, 2]))]
    items = spark.createDataFrame([*rows, ("0", None), (None, "a")], "order_id string, product_id string")
    for least in (2, 4):
        got = {r.products: (r.size, r.orders) for r in baskets.frequent_baskets(items, least).collect()}
        assert got == closed_sets(orders, least)


def test_long_equal_orders_make_one_bundle(spark):
    items = spark.range(3).crossJoin(spark.range(40).withColumnRenamed("id", "p")).selectExpr("string(id) order_id", "string(p) product_id")
    assert [(r.size, r.orders) for r in baskets.frequent_baskets(items).collect()] == [(40, 3)]
    assert baskets.frequent_baskets(items.limit(0)).count() == 0


def test_bundles_of_all_orders(spark, stored):
    root, connection = stored
    orders = [set(r[0]) for r in connection.sql("select list(distinct product_id) from items group by order_id having count(distinct product_id) > 2").fetchall()]
    want = {}
    for a, b in combinations(orders, 2):
        both = a & b
        if len(both) > 2:
            want[",".join(sorted(both))] = (len(both), sum(o >= both for o in orders))
    got = {r.products: (r.size, r.orders) for r in shop.frequent_baskets(spark, root).collect()}
    assert want.items() <= got.items()
    # What is left are intersections of more than two orders.
    for products, (_, n) in got.items():
        holders = [o for o in orders if o.issuperset(products.split(","))]
        assert len(holders) == n and ",".join(sorted(set.intersection(*holders))) == products


BUYERS = """
    with m as (select distinct strftime(purchased_at, '%Y-%m') m from current where purchased_at is not null),
         o as (select order_id, strftime(purchased_at, '%Y-%m') m, customer_unique_id u from current left join dim_customers using (customer_id) where purchased_at is not null)
    select a.m, b.m, count(distinct order_id), count(distinct u) from m a join m b on a.m <= b.m join o on o.m between a.m and b.m group by all"""


def test_buyers_of_any_months(spark, stored):
    root, connection = stored
    got = {tuple(r)[:2]: tuple(r)[2:] for r in shop.stored_daily_sketches(spark, root).collect()}
    want = {r[:2]: r[2:] for r in connection.sql(BUYERS).fetchall()}
    assert got.keys() == want.keys()
    for months, (orders, buyers) in want.items():
        assert got[months][0] == orders and abs(got[months][1] - buyers) <= 0.05 * buyers


def test_daily_summaries_do_not_depend_on_the_exports(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    customers, orders = I.dim(spark, root, "dim_customers"), I.clean(spark, root, "order_headers")

    def summaries(folder):
        days = daily_buyers.daily(spark, folder)
        assert days.agg(F.max(F.length("buyers"))).first()[0] <= 65536
        return sorted(map(tuple, days.select("day", "orders", F.hll_sketch_estimate("buyers")).collect()))

    daily_buyers.merge(customers, orders, f"{scratch}/whole")
    want = summaries(f"{scratch}/whole")
    for part in (1, 0, 1):
        some = orders.where(f"abs(hash(order_id, order_status)) % 2 = {part}")
        daily_buyers.merge(customers.where(f"abs(hash(customer_id)) % 2 = {part}"), some, f"{scratch}/parts")
    assert summaries(f"{scratch}/parts") == want
    late = orders.where("order_purchase_timestamp is not null").limit(1)
    daily_buyers.merge(customers.limit(0), late, f"{scratch}/parts")
    assert spark.read.parquet(f"{scratch}/parts/days/batch=3").count() <= 2
    assert summaries(f"{scratch}/parts") == want


def test_erased_tables_equal_sql(spark, stored, scratch):
    root, connection = stored
    counts = {(r.table_name, r.column_name): (r.rows, r.erased) for r in shop.erase_inactive_people(spark, root, scratch).collect()}
    assert len(counts) == 6
    for table, sql in ERASED.items():
        connection.sql(f"create or replace table want as {EXPIRED} {sql}")
        connection.sql(f"create or replace table got as select * from '{scratch}/{table}.parquet/*.parquet'")
        columns = ", ".join(connection.sql(f"select * from {table}").columns)
        for a, b in (("got", "want"), ("want", "got")):
            assert connection.sql(f"select {columns} from {a} except all select {columns} from {b}").fetchall() == []
        rows = connection.sql(f"select count(*) from {table}").fetchall()[0][0]
        for (name, column), found in counts.items():
            if name == table and column != "customer_unique_id":
                filled = [connection.sql(f"select count({column}) from {t}").fetchall()[0][0] for t in (table, "want")]
                assert found == (rows, filled[0] - filled[1])
    changed = connection.sql(f"{EXPIRED} select count(*) from customers where {GONE} and customer_id <> customer_unique_id").fetchall()[0][0]
    assert counts["customers", "customer_unique_id"][1] == changed


def test_offers_beat_popular_products(spark, data_dir):
    events = I.raw(spark, os.path.join(data_dir, "sf0.1"), "site_events")
    connection = duckdb.connect()
    path = f"{data_dir}/sf0.1/site_events.parquet"
    connection.sql(f"create view e as select customer_unique_id u, product_id p, happened_at t, lower(trim(action)) a from '{path}' where u is not null and p is not null")
    seen, carts, sellers = defaultdict(set), defaultdict(set), defaultdict(set)
    for person, product in connection.sql("select distinct u, p from e where t < '2023-07-01'").fetchall():
        seen[person].add(product)
        sellers[product].add(person)
    for person, product in connection.sql("select distinct u, p from e where t >= '2023-07-01' and a = 'cart'").fetchall():
        carts[person].add(product)
    offers = defaultdict(list)
    for row in recommendations.recommend(events).orderBy("customer_unique_id", "rank").collect():
        offers[row.customer_unique_id].append(row)
        assert math.isfinite(row.score) and row.in_cart == (row.product_id in carts[row.customer_unique_id])
    assert offers.keys() == seen.keys()
    for person, rows in offers.items():
        products = {r.product_id for r in rows}
        assert [r.rank for r in rows] == list(range(1, 11)) and len(products) == 10
        assert products <= sellers.keys() and not products & seen[person]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    popular = sorted(sellers, key=lambda p: (-len(sellers[p]), p))
    judged = [person for person in offers if carts[person]]
    plain = sum(bool(carts[u] & set([p for p in popular if p not in seen[u]][:10])) for u in judged)
    assert len(judged) >= 1000 and sum(any(r.in_cart for r in offers[u]) for u in judged) >= 2 * plain


def test_offers_from_few_products_in_blocks(spark):
    rows = [(n, f"2023-01-0{1 + n % 9} 10:00:00", f"u{n % 5}", " Cart", f"p{n % 7}") for n in range(12)] + [(99, "2023-08-01 00:00:00", "u0", "CART ", "p4")]
    events = spark.createDataFrame(rows, "event_id long, t string, customer_unique_id string, action string, product_id string")
    events = events.withColumn("happened_at", F.col("t").cast("timestamp_ntz")).drop("t")
    found = {(r[0], r[2]): r.in_cart for r in recommendations.recommend(events, k=10, rank=2, block=3).collect()}
    seen = {(r[2], r[4]) for r in rows[:12]}
    assert found.keys() == {(f"u{u}", f"p{p}") for u in range(5) for p in range(7)} - seen
    assert [pair for pair, in_cart in found.items() if in_cart] == [("u0", "p4")]
    assert recommendations.recommend(events.limit(0)).count() == 0


def test_marts_stay_equal_to_their_queries(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    tables = {name: I.raw(spark, root, name) for name in ("order_headers", "order_items", "order_reviews", "products")}

    def export(parts):
        """Rows at random, so that late rows correct earlier months."""
        return {name: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)).isin(parts)) for name, df in tables.items()}

    before = {name: {} for name in current_marts.MARTS}
    folder, changes = f"{scratch}/marts", []
    for number, parts in enumerate([[2], [], [0, 1]]):
        if number == 2:
            # A run that stopped before its commit left this behind.
            spark.range(3).write.parquet(f"{folder}/received/products/batch=2")
        current_marts.apply_export(export(parts), folder, number)
        for name, keys in current_marts.MARTS.items():
            rows = [r.asDict() for r in current_marts.stored_mart(spark, folder, name, number).collect()]
            after = {tuple(r[k] for k in keys): r for r in rows}
            old, before[name] = before[name], after
            changed = sum(any(x != y and not (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y)) for x, y in zip(old[k].values(), after[k].values()))
                          for k in old.keys() & after.keys())
            changes.append((number + 1, name, len(after), len(after.keys() - old.keys()), changed, len(old.keys() - after.keys())))
    current_marts.apply_export(export([0]), folder, 1)
    assert sorted(map(tuple, current_marts.changes(spark, folder).collect())) == sorted(changes)
    for name, keys in current_marts.MARTS.items():
        want = {tuple(r[k] for k in keys): tuple(r) for r in getattr(analytics, name)(spark, root).collect()}
        assert {k: tuple(v.values()) for k, v in before[name].items()} == {k: pytest.approx(v) for k, v in want.items()}
    # The marts share one stored copy of each cleaned table.
    for name in tables:
        stored = spark.read.parquet(f"{folder}/clean/{name}/batch=2")
        assert stored.exceptAll(I.clean(spark, root, name)).isEmpty() and stored.count() == I.clean(spark, root, name).count()
    with pytest.raises(ValueError):
        current_marts.apply_export(export([0]), folder, 4)
