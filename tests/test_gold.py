"""The silver and gold jobs end to end: the six stored reports against the
same reports computed by DuckDB from the stored silver tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from marketlake.plans import gold, silver

TS = """
create macro ts(x) as coalesce(
  case when regexp_full_match(x, '[0-9]{8} [0-9]{6}') then try_strptime(x, '%Y%m%d %H%M%S') end,
  case when regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       then try_strptime(x, '%Y-%m-%d %H:%M:%S') end)
"""

GOLD_FACT = """
create view g as
select *, coalesce(payment_value, 0) as pv, price as total_order_value,
       floor(date_diff('second', ts(order_purchase_timestamp), ts(order_delivered_customer_date)) / 86400)::bigint as days
from fact_order_details
"""

REPORTS = {
    "product_performance": """
        select a.*, p.product_category_name from (
          select product_id, count(order_item_id) v, coalesce(sum(price::decimal(18,4))::double, 0) s,
                 case when count(order_status) > 0 then count_if(order_status = 'canceled') / count(order_status) end r,
                 avg(review_score) m
          from g where product_id is not null group by product_id) a
        left join dim_products p using (product_id)""",
    "regional_sales": """
        select c.customer_state, c.customer_city, g.product_id, count(order_item_id),
               coalesce(sum(price::decimal(18,4))::double, 0)
        from g left join dim_customers c using (customer_id)
        where c.customer_state is not null and c.customer_city is not null and g.product_id is not null
        group by all""",
    "payment_analysis": """
        select payment_type, count(*), sum(pv::decimal(18,4))::double / count(pv)
        from g where payment_type is not null group by payment_type""",
    "fraud_analysis": """
        with t as (select 3 * (sum(pv::decimal(18,4))::double / count(pv)) as th from g)
        select product_category_name, coalesce(sum(price::decimal(18,4))::double, 0),
               coalesce(bool_or(pv > (select th from t)), false)
        from g where product_category_name is not null group by product_category_name""",
    "delivery_analysis": """
        select c.customer_state, c.customer_city, g.product_id, avg(days),
               coalesce(case when count(days) > 0 then count_if(days > 5) / count(days) end, 0)
        from g left join dim_customers c using (customer_id)
        where c.customer_state is not null and c.customer_city is not null and g.product_id is not null
        group by all""",
    "category_performance": """
        select product_category_name, count(order_item_id),
               case when count(order_status) > 0 then count_if(order_status = 'delivered') / count(order_status) end
        from g where product_category_name is not null group by product_category_name""",
}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(request, spark, data_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp(request.param)
    raw = os.path.join(data_dir, request.param)
    silver_counts = dict(silver.silver_layer(spark, raw, f"{out}/silver").collect())
    gold_counts = dict(gold.gold_layer(spark, f"{out}/silver", f"{out}/gold").collect())
    return str(out), silver_counts, gold_counts


@pytest.mark.parametrize("report", sorted(REPORTS))
def test_report_matches_sql(spark, layers, report):
    out, _, gold_counts = layers
    con = duckdb.connect()
    for t in ("fact_order_details", "dim_products", "dim_customers"):
        con.execute(f"create view {t} as select * from read_parquet('{out}/silver/{t}.parquet/*.parquet')")
    con.execute(TS)
    con.execute(GOLD_FACT)
    want = sorted(con.execute(REPORTS[report]).fetchall(), key=repr)
    got = sorted(map(tuple, spark.read.parquet(f"{out}/gold/{report}.parquet").collect()), key=repr)
    assert gold_counts[report] == len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


def test_silver_counts(spark, layers):
    out, silver_counts, _ = layers
    assert set(silver_counts) == set(silver.SILVER_TABLES)
    for name, rows in silver_counts.items():
        assert spark.read.parquet(f"{out}/silver/{name}.parquet").count() == rows
