"""Estimates, co-purchase components and near-copy reviews against
brute-force Python over the same inputs."""

from __future__ import annotations

import collections
import itertools
import os
import random

import pyarrow.parquet as pq
import pytest

from marketlake.operators import graph, sketches
from marketlake.plans import analytics
from marketlake.plans import inputs as I

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_buyers_within_five_percent(spark, folder):
    dim = I.dim(spark, folder, "dim_customers")
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in dim.select("customer_state", "customer_unique_id").collect():
        rows[r[0]] += 1
        if r[1] is not None:
            exact[r[0]].add(r[1])
    got = {r.customer_state: (r.accounts, r.buyers) for r in sketches.approx_distinct_buyers_by_state(dim).collect()}
    assert set(got) == set(rows)
    for state, (accounts, buyers) in got.items():
        assert accounts == rows[state]
        assert abs(buyers - len(exact[state])) <= 0.05 * len(exact[state])


def test_price_quantiles_rank_bounds(spark, folder):
    items, products = I.items(spark, folder), I.dim(spark, folder, "dim_products")
    category = dict(products.select("product_id", "product_category_name").collect())
    prices = collections.defaultdict(list)
    for pid, price in items.select("product_id", "price").collect():
        prices[category.get(pid)].append(price)
    got = sketches.approx_price_quantiles_by_category(items, products).collect()
    assert {r.product_category_name for r in got} == set(prices)
    for r in got:
        values = prices[r.product_category_name]
        n = len(values)
        assert r.items == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x > v for x in values) <= (1 - q) * n + 0.01 * n


def test_heavy_hitters_exact_threshold(spark, folder):
    raw = pq.read_table(os.path.join(folder, "order_items.parquet"), columns=["product_id"]).column(0).to_pylist()
    n = len(raw)
    counts = collections.Counter(raw)
    got = {r.product_id: (r.items, r.share) for r in analytics.heavy_hitter_products(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, (items, share) in got.items():
        assert abs(items - counts[pid]) <= 0.001 * n
        assert share == pytest.approx(items / n)


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, p in pairs:
        parent.setdefault(p, p)
    by_order = collections.defaultdict(list)
    for o, p in pairs:
        by_order[o].append(p)
    for ps in by_order.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(set)
    for p in parent:
        members[find(p)].add(p)
    orders = collections.defaultdict(set)
    for o, p in pairs:
        orders[find(p)].add(o)
    return {p: (min(members[find(p)]), len(members[find(p)]), len(orders[find(p)])) for p in parent}


def test_co_purchase_components_union_find(spark, folder):
    items = I.items(spark, folder)
    pairs = [tuple(r) for r in items.select("order_id", "product_id").collect()]
    got = {r.product_id: (r.component_id, r.component_size, r.orders) for r in graph.co_purchase_components(items).collect()}
    assert got == _components(pairs)


def test_components_settle_on_a_long_chain(spark):
    # Made-up orders linking p00-p01, p01-p02, ... so labels must travel far.
    rows = [(f"o{i:02d}", f"p{i:02d}") for i in range(40)] + [(f"o{i:02d}", f"p{i + 1:02d}") for i in range(40)]
    rows.append(("solo", "q"))
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: (r.component_id, r.component_size, r.orders) for r in graph.co_purchase_components(items).collect()}
    assert got == _components(rows)


def _shingles(text, k=3):
    words = text.split()
    if len(words) < k:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
