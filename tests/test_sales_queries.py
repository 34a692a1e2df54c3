"""Order, customer and seller queries and the audits of the raw tables against
DuckDB SQL: over cleaned inputs, or over the raw tables themselves."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from marketlake.operators import reports
from marketlake.plans import analytics, audits, queries
from marketlake.plans import inputs as I

TS = "create macro ts(x) as case when regexp_full_match(x, '[0-9]{8} [0-9]{6}') then try_strptime(x, '%Y%m%d %H%M%S') end"
PEOPLE = "people as (select distinct customer_unique_id u, customer_id from dim_customers)"
REPEAT = f"""{PEOPLE}, paid as (select order_id, sum(payment_value::decimal(18,4)) v from dim_payments group by 1),
    repeat as (select u, count(distinct customer_id) a, count(order_id) o, min(purchased_at) f, max(purchased_at) l, coalesce(sum(v), 0)::double p
               from people left join orders using (customer_id) left join paid using (order_id) group by u)"""
SQL = {
    "global_mean_payment": """
        select count(*), sum(coalesce(payment_value, 0)::decimal(18,4))::double / count(*), 3 * sum(coalesce(payment_value, 0)::decimal(18,4))::double / count(*) from fact""",
    "fact_fanout_check": """
        select order_id, count(*), (select count(*) from dim_payments p where p.order_id = i.order_id), (select count(*) from dim_reviews r where r.order_id = i.order_id),
               (select count(*) from fact f where f.order_id = i.order_id), (select count(*) from fact f where f.order_id = i.order_id) / count(*) from items i group by 1""",
    "order_status_funnel": "select order_status, count(*), count(distinct order_id), count(distinct order_id) / (select count(distinct order_id) from dim_orders) from dim_orders group by 1",
    "order_value_reconciliation": """
        with i as (select order_id, sum(coalesce(price, 0)::decimal(18,4) + coalesce(freight_value, 0)::decimal(18,4)) v from items group by 1),
             p as (select order_id, sum(payment_value::decimal(18,4)) v from dim_payments group by 1)
        select order_id, coalesce(i.v, 0)::double, coalesce(p.v, 0)::double, (coalesce(p.v, 0) - coalesce(i.v, 0))::double,
               case when i.order_id is null then 'no_items' when p.order_id is null then 'no_payment'
                    when abs(coalesce(p.v, 0) - coalesce(i.v, 0)) <= 0.01 then 'match' else 'mismatch' end
        from i full join p using (order_id)""",
    "customer_repeat_purchases": f"with {REPEAT} select u, a, o, f, l, p, o > 1 from repeat",
    "cohort_retention": f"""
        with {PEOPLE}, b as (select u, date_trunc('month', purchased_at) m from people join orders using (customer_id) where purchased_at is not null),
             c as (select u, min(m) c from b group by 1), s as (select c, count(*) n from c group by 1)
        select strftime(c, '%Y-%m'), date_diff('month', c, m), count(distinct u), any_value(n), count(distinct u) / any_value(n)
        from b join c using (u) join s using (c) group by c, m""",
    "rfm_segments": f"""
        with {REPEAT}, q as (select *, floor(date_diff('second', l, (select max(purchased_at) from orders)) / 86400)::bigint d from repeat where o > 0),
             s as (select u, d, o, p, 1 + 5 * (rank() over (order by d desc) - 1) // count(*) over () rs,
                          1 + 5 * (rank() over (order by o) - 1) // count(*) over () fs, 1 + 5 * (rank() over (order by p) - 1) // count(*) over () ms from q)
        select *, rs || '-' || fs || '-' || ms from s""",
    "seller_monthly_rank": """
        with s as (select strftime(purchased_at, '%Y-%m') m, seller_id, count(*) n, coalesce(sum(price::decimal(18,4)), 0) r
                   from items join orders using (order_id) where purchased_at is not null group by all)
        select m, seller_id, n, r::double, rank() over (partition by m order by r desc), r::double / nullif(sum(r) over (partition by m), 0)::double from s""",
    "review_response_time": """
        with r as (select review_score, date_diff('second', ts(review_creation_date), ts(review_answer_timestamp)) / 3600 h from dim_reviews)
        select review_score, count(*), count(h), avg(h), max(h) from r group by 1""",
    "freight_share_by_category": """
        select product_category_name, count(*), sum(price::decimal(18,4))::double, sum(freight_value::decimal(18,4))::double,
               sum(freight_value::decimal(18,4))::double / nullif(sum(price::decimal(18,4)) + sum(freight_value::decimal(18,4)), 0)::double
        from items left join dim_products using (product_id) group by 1""",
    "category_monthly_trend": """
        with c as (select product_category_name c, date_trunc('month', purchased_at) m, count(*) n, sum(price::decimal(18,4))::double r
                   from items join orders using (order_id) join dim_products using (product_id) where purchased_at is not null group by all)
        select c, strftime(m, '%Y-%m'), c.n, c.r, p.r, c.r / nullif(p.r, 0) - 1 from c left join (select c, m + interval 1 month m, r from c) p using (c, m)""",
    "zip_state_conflicts": """
        with z as (select customer_zip_code_prefix z, upper(trim(customer_state)) s from customers union all select seller_zip_code_prefix, upper(trim(seller_state)) from sellers
                   union all select geolocation_zip_code_prefix, upper(trim(geolocation_state)) from geolocation)
        select z, count(distinct s), list(distinct s order by s), count(*) from z where z is not null and s is not null group by 1 having count(distinct s) > 1""",
}
KEYS = {
    "customers": "customer_id", "order_headers": "order_id", "order_items": "order_id, order_item_id", "order_payments": "order_id, payment_sequential",
    "order_reviews": "review_id, order_id", "products": "product_id", "sellers": "seller_id", "product_costs": "product_id, updated_at",
    "geolocation": "geolocation_zip_code_prefix",
}
RELATIONS = [
    ("order_items.order_id", "order_headers.order_id"), ("order_payments.order_id", "order_headers.order_id"), ("order_reviews.order_id", "order_headers.order_id"),
    ("order_items.product_id", "products.product_id"), ("product_costs.product_id", "products.product_id"), ("order_items.seller_id", "sellers.seller_id"),
    ("order_headers.customer_id", "customers.customer_id"), ("customers.customer_zip_code_prefix", "geolocation.geolocation_zip_code_prefix"),
    ("sellers.seller_zip_code_prefix", "geolocation.geolocation_zip_code_prefix"),
]
SQL["duplicate_rows_report"] = " union all ".join(
    f"""select '{table}', (select count(*) from {table}), count(*), (select count(*) from {table}) - count(*), count(distinct ({key},)),
        (select count(*) from (select 1 from (select distinct * from {table}) group by {key} having count(*) > 1)) from (select distinct * from {table})"""
    for table, key in KEYS.items()
)
SQL["orphan_keys_report"] = " union all ".join(
    f"""select '{child} -> {parent}', count(*), count(*) filter (where o), count(distinct k) filter (where o), count(*) filter (where o) / nullif(count(*), 0)
        from (select {child} k, {child} not in (select {parent} from {parent.split('.')[0]} where {parent} is not null) o from {child.split('.')[0]} where {child} is not null)"""
    for child, parent in RELATIONS
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir, tmp_path_factory):
    """(folder of raw tables, DuckDB connection with raw and cleaned tables)."""
    root, out = os.path.join(data_dir, request.param), str(tmp_path_factory.mktemp("inputs"))
    connection = duckdb.connect()
    connection.sql(TS)
    for name in KEYS:
        connection.sql(f"create view {name} as select * from '{root}/{name}.parquet'")
    tables = {name: I.dim(spark, root, name) for name in ("dim_payments", "dim_reviews", "dim_customers", "dim_products", "dim_orders")}
    tables |= {"items": I.items(spark, root), "orders": I.current_orders(spark, root), "fact": I.fact(spark, root)}
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
        connection.sql(f"create view {name} as select * from '{out}/{name}/*.parquet'")
    return root, connection


def alike(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_equals_sql(spark, stored, name):
    root, connection = stored
    query = next(getattr(module, name) for module in (queries, analytics, audits) if hasattr(module, name))
    got = sorted((tuple(r) for r in query(spark, root).collect()), key=lambda r: str(r[:2]))
    want = sorted(connection.sql(SQL[name]).fetchall(), key=lambda r: str(r[:2]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(map(alike, g, w)), (g, w)


def test_mean_payment_of_an_empty_fact(spark, tiny):
    assert tuple(reports.global_mean_payment(I.gold_fact(spark, tiny).limit(0)).first()) == (0, None, None)
