"""Streaming jobs: results after several batches and a restart equal the
same measures computed over the whole table at once."""

from __future__ import annotations

import glob
import os
from datetime import timedelta

import duckdb
import pyarrow.parquet as pq
import pytest

from marketlake.functions.timestamps import parse_timestamp
from marketlake.operators import orders
from marketlake.plans import analytics
from marketlake.plans import inputs as I
from marketlake.streaming import batch_tables as bt
from marketlake.streaming import jobs


def _split(source: str, folder: str, parts: int = 3) -> list[str]:
    """Write the table's rows as ``parts`` files; returns their paths."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stream_twice(scratch, source, run):
    """Run over two of three files one per batch, then add the last file
    and run again from the same checkpoint."""
    staged = os.path.join(scratch, "staged")
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    paths = _split(source, staged)
    for p in paths[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    run(live, os.path.join(scratch, "job"))
    os.link(paths[2], os.path.join(live, os.path.basename(paths[2])))
    return run(live, os.path.join(scratch, "job"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_product_sales_after_restart(spark, data_dir, scratch, name):
    source = os.path.join(data_dir, name, "order_items.parquet")
    got = _stream_twice(scratch, source, lambda src, job: jobs.running_product_sales(spark, src, job, 1))
    want = duckdb.sql(
        f"""select product_id, count(*) items, coalesce(sum(price::decimal(18,4)), 0)::double revenue,
                   count(distinct order_id) orders
            from (select distinct * from '{source}') group by product_id"""
    ).fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_orders_after_restart(spark, data_dir, scratch, name):
    source = os.path.join(data_dir, name, "order_headers.parquet")
    got = _stream_twice(scratch, source, lambda src, job: jobs.daily_orders(spark, src, job, 1))
    want = duckdb.sql(
        f"""with r as (select distinct * from '{source}'
                       where regexp_full_match(order_purchase_timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                         and try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') is not null)
            select left(order_purchase_timestamp, 10) d, count(distinct order_id), count(*),
                   count(distinct order_id) filter (where lower(trim(order_status)) = 'delivered')
            from r group by d"""
    ).fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_order_upsert_equals_batch_merge(spark, data_dir, scratch, name):
    folder = os.path.join(data_dir, name)
    source = os.path.join(folder, "order_headers.parquet")
    got = _stream_twice(scratch, source, lambda src, job: jobs.order_upsert(spark, src, job, 1))
    want = analytics.latest_order_status(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stuck_orders_after_restart(spark, data_dir, scratch, name):
    folder = os.path.join(data_dir, name)
    got = _stream_twice(scratch, os.path.join(folder, "order_headers.parquet"), lambda src, job: jobs.stuck_orders(spark, src, job, 1))
    clean = I.clean(spark, folder, "order_headers")
    status = {r.order_id: r.order_status for r in orders.latest_order_status(clean).collect()}
    times = orders.current_order_times(clean).collect()
    now, want = max(r.purchased_at for r in times if r.purchased_at), {}
    for r in times:
        begun = [(r.carrier_at, "transport"), (r.approved_at, "dispatch"), (r.purchased_at, "approval")]
        since, stage = next((b for b in begun if b[0]), (None, None))
        if since and status[r.order_id] not in ("delivered", "canceled", "unavailable") and now - since > timedelta(days=5):
            want[r.order_id] = (stage, since, pytest.approx((now - since).total_seconds() / 86400))
    rows = got.collect()
    assert len(rows) == len(want) > 0
    assert {r.order_id: (r.stage, r.since, r.waiting_days) for r in rows} == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_unreviewed_deliveries_after_restart(spark, data_dir, scratch, name):
    folder = os.path.join(data_dir, name)
    reviews = os.path.join(folder, "order_reviews.parquet")
    got = _stream_twice(
        scratch, os.path.join(folder, "order_headers.parquet"), lambda src, job: jobs.unreviewed_deliveries(spark, src, reviews, job, 1)
    )
    first, now = {}, None
    for r in I.dim(spark, folder, "dim_reviews").select("order_id", parse_timestamp("review_creation_date").alias("at")).collect():
        if r.at:
            first[r.order_id], now = min(first.get(r.order_id, r.at), r.at), max(now or r.at, r.at)
    limit, want = timedelta(days=14), set()
    for r in orders.latest_order_status(I.clean(spark, folder, "order_headers")).collect():
        reviewed = first.get(r.order_id)
        if r.order_status == "delivered" and r.delivered_at and now - r.delivered_at >= limit:
            if reviewed is None or reviewed - r.delivered_at > limit:
                want.add((r.order_id, r.delivered_at, reviewed))
    rows = got.collect()
    assert len(rows) == len(want) > 0 and set(map(tuple, rows)) == want


def test_late_keys_read_only_their_part_of_the_log(spark, scratch):
    log = f"{scratch}/log"
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert bt.new_keys(keys(), log, 0).count() == 0
    assert bt.new_keys(keys(*range(500), 3), log, 1).count() == 500
    (part,) = {r[0] for r in spark.read.parquet(log).where("id = 7").select("key_part").collect()}
    # Files of other parts are damaged, and nothing notices.
    for path in glob.glob(f"{log}/batch=1/key_part=*/*.parquet"):
        if f"key_part={part}/" not in path:
            with open(path, "wb") as file:
                file.write(b"damaged")
    assert bt.new_keys(keys(7), log, 2).count() == 0


def test_replayed_batch_is_counted_once(spark, data_dir, scratch):
    """Running a batch's handler again, as a restart does, changes nothing."""
    source = os.path.join(data_dir, "sf0.01", "order_items.parquet")
    job = os.path.join(scratch, "job")
    batch = spark.read.parquet(source).dropDuplicates()
    handle = jobs._fold_product_sales(job)
    handle(batch, 0)
    first = sorted(map(tuple, jobs.product_sales_table(spark, job).collect()))
    handle(batch, 0)
    assert sorted(map(tuple, jobs.product_sales_table(spark, job).collect())) == first
