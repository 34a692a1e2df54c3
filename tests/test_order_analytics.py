"""Order-level analytics against DuckDB SQL over the same cleaned inputs
(current orders, cleaned items, payment and review dimensions), written
once by the library and read by both sides."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from marketlake.operators import orders, sales
from marketlake.plans import inputs as I

INPUTS = ("current", "items", "dim_payments", "dim_reviews", "dim_customers")

SQL = {
    "monthly_sales": """
        with o as (select order_id, order_status, strftime(purchased_at, '%Y-%m') as month
                   from current where purchased_at is not null),
             i as (select order_id, count(*) n, sum(price::decimal(18,4)) v, sum(freight_value::decimal(18,4)) f
                   from items group by order_id)
        select month, count(*), count(*) filter (where order_status = 'delivered'),
               coalesce(sum(n), 0)::bigint, coalesce(sum(v), 0)::double, coalesce(sum(f), 0)::double
        from o left join i using (order_id) group by month""",
    "order_totals": """
        select c.order_id, c.order_status,
               coalesce(i.n, 0), coalesce(i.v, 0)::double, coalesce(i.f, 0)::double,
               coalesce(p.v, 0)::double, coalesce(p.n, 0), r.m
        from current c
        left join (select order_id, count(*) n, sum(price::decimal(18,4)) v, sum(freight_value::decimal(18,4)) f
                   from items group by order_id) i using (order_id)
        left join (select order_id, count(*) n, sum(payment_value::decimal(18,4)) v
                   from dim_payments group by order_id) p using (order_id)
        left join (select order_id, avg(review_score) filter (where review_score between 1 and 5) m
                   from dim_reviews group by order_id) r using (order_id)""",
    "top_products_by_state": """
        with st as (select distinct c.order_id, d.customer_state
                    from current c join dim_customers d using (customer_id) where d.customer_state is not null),
             p as (select st.customer_state, i.product_id, count(*) n, sum(price::decimal(18,4)) v
                   from items i join st using (order_id) group by all),
             r as (select *, rank() over (partition by customer_state order by n desc) rk from p)
        select customer_state, product_id, n, coalesce(v, 0)::double, rk from r where rk <= 10""",
    "seller_performance": """
        with s as (select seller_id, count(*) n, count(distinct order_id) o,
                          coalesce(sum(price::decimal(18,4)), 0)::double v from items group by seller_id),
             so as (select distinct seller_id, order_id from items),
             d as (select order_id, floor(date_diff('second', purchased_at, delivered_at) / 86400) dd from current),
             dd as (select so.seller_id, avg(d.dd) m from so join d using (order_id) group by 1),
             rv as (select so.seller_id, avg(r.review_score) m from so join dim_reviews r using (order_id)
                    where r.review_score between 1 and 5 group by 1)
        select s.seller_id, s.n, s.o, s.v, dd.m, rv.m from s left join dd using (seller_id) left join rv using (seller_id)""",
    "payment_installments_profile": """
        select payment_type, payment_installments, count(*), sum(payment_value::decimal(18,4))::double,
               sum(payment_value::decimal(18,4))::double / count(*), count(distinct order_id)
        from dim_payments group by all""",
}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, request.param)
    out = str(tmp_path_factory.mktemp(request.param))
    frames = {
        "current": I.current_orders(spark, root),
        "items": I.items(spark, root),
        "dim_payments": I.dim(spark, root, "dim_payments"),
        "dim_reviews": I.dim(spark, root, "dim_reviews"),
        "dim_customers": I.dim(spark, root, "dim_customers"),
    }
    for name, df in frames.items():
        df.write.parquet(f"{out}/{name}")
    return out


def _run(spark, out, name):
    t = {n: spark.read.parquet(f"{out}/{n}") for n in INPUTS}
    if name == "monthly_sales":
        return sales.monthly_sales(t["current"], t["items"])
    if name == "order_totals":
        return orders.order_totals(t["current"], t["items"], t["dim_payments"], t["dim_reviews"])
    if name == "top_products_by_state":
        return sales.top_products_by_state(t["items"], t["current"], t["dim_customers"])
    if name == "seller_performance":
        return sales.seller_performance(t["items"], t["current"], t["dim_reviews"])
    return sales.payment_installments_profile(t["dim_payments"])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, stored, name):
    con = duckdb.connect()
    for n in INPUTS:
        con.execute(f"create view {n} as select * from read_parquet('{stored}/{n}/*.parquet')")
    want = sorted(con.execute(SQL[name]).fetchall(), key=repr)
    got = sorted(map(tuple, _run(spark, stored, name).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
