"""Running reports kept current while raw rows stream in.

Every job reads a folder (or file) of Parquet rows as a file stream, keeps
its progress in ``<folder>/checkpoint`` and its tables below ``<folder>``,
and can run continuously or, as here by default, drain what is available
and stop (``availableNow``).  Starting again with the same folder resumes
from the checkpoint: rows already processed are not read again, and a batch
that was interrupted runs again with the same rows and writes the same
batch-keyed folders (see ``batch_tables``), so nothing is lost or counted
twice.  The result does not depend on how the rows were split into batches:
every running measure is a sum over rows first seen in some batch.

Exact repeat rows are dropped by Structured Streaming's own deduplication,
whose state lives in the checkpoint; with a large history, configure the
RocksDB state store provider for the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.measures import MONEY
from marketlake.functions.text import trimmed
from marketlake.functions.timestamps import elapsed_seconds, parse_iso, parse_timestamp
from marketlake.operators import cleaning, orders
from marketlake.sources.tables import is_file
from marketlake.streaming import batch_tables as bt

# Running money totals: four decimals, room for any realistic sum.
TOTAL = "decimal(38,4)"
# Zone-less times become instants as if they were UTC, whatever the session's
# time zone, so no hour shifts where clocks change.
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet rows under ``source`` as a file stream with the files' schema.

    ``source`` is a dataset folder, or a single Parquet file, which is
    streamed as its folder filtered to that file's name."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def _run(stream: DataFrame, folder: str, handle) -> None:
    """Drain the stream through ``handle(batch, batch_id)`` and wait."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------- product sales


def _fold_product_sales(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = bt.write_batch(batch, f"{folder}/rows", batch_id)
        pairs = bt.new_keys(rows.select("product_id", "order_id"), f"{folder}/pairs", batch_id)
        increment = (
            rows.groupBy("product_id")
            .agg(
                F.count(F.lit(1)).alias("items"),
                F.coalesce(F.sum(F.col("price").cast(MONEY)), F.lit(0)).cast(TOTAL).alias("revenue"),
                F.lit(0).cast("long").alias("orders"),
            )
            .unionByName(
                pairs.groupBy("product_id").agg(
                    F.lit(0).cast("long").alias("items"),
                    F.lit(0).cast(TOTAL).alias("revenue"),
                    F.count(F.lit(1)).alias("orders"),
                )
            )
        )
        bt.write_part(bt.summed(increment, ["product_id"]), f"{folder}/totals", batch_id)

    return handle


# The final table once the whole order_items table has streamed in, in SQL.
RUNNING_PRODUCT_SALES_SQL = """
select product_id, count(*) as items,
       coalesce(sum(cast(price as decimal(18, 4))), 0)::double as revenue,
       count(distinct order_id) as orders
from (select distinct * from order_items)
group by product_id
"""


def running_product_sales(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per product seen: items (distinct rows), revenue (exact sum of
    prices) and orders (distinct order_id), after every available row."""
    stream = read_stream(spark, source, max_files_per_trigger).dropDuplicates()
    _run(stream, folder, _fold_product_sales(folder))
    return product_sales_table(spark, folder)


def product_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    totals = bt.parts(spark, f"{folder}/totals")
    if totals is None:
        return spark.createDataFrame([], "product_id string, items bigint, revenue double, orders bigint")
    return bt.summed(totals, ["product_id"]).select(
        "product_id",
        F.col("items").cast("long"),
        F.col("revenue").cast("double"),
        F.col("orders").cast("long"),
    )


# --------------------------------------------------------- daily orders


def _fold_daily_orders(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = bt.write_batch(batch, f"{folder}/rows", batch_id)
        delivered = F.lower(trimmed(F.col("order_status"))) == F.lit("delivered")
        seen = bt.new_keys(rows.select("day", "order_id"), f"{folder}/orders", batch_id)
        done = bt.new_keys(rows.where(delivered).select("day", "order_id"), f"{folder}/delivered", batch_id)
        zero = F.lit(0).cast("long")
        increment = (
            rows.groupBy("day").agg(zero.alias("orders"), F.count(F.lit(1)).alias("rows"), zero.alias("delivered"))
            .unionByName(seen.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), zero.alias("rows"), zero.alias("delivered")))
            .unionByName(done.groupBy("day").agg(zero.alias("orders"), zero.alias("rows"), F.count(F.lit(1)).alias("delivered")))
        )
        bt.write_part(bt.summed(increment, ["day"]), f"{folder}/totals", batch_id)

    return handle


# The final table once the whole order_headers table has streamed in, in SQL.
DAILY_ORDERS_SQL = """
with r as (
  select distinct * from order_headers
  where regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    and try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') is not null
)
select left(order_purchase_timestamp, 10) as day,
       count(distinct order_id) as orders,
       count(*) as rows,
       count(distinct order_id) filter (where lower(trim(order_status)) = 'delivered') as delivered
from r
group by day
"""


def daily_orders(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per purchase day: distinct orders, distinct rows and distinct
    delivered orders.  There is no lateness limit: a row arriving any time
    later still updates its day."""
    raw = read_stream(spark, source, max_files_per_trigger)
    ts = F.col("order_purchase_timestamp")
    stream = (
        raw.select("*", F.when(parse_iso(ts).isNotNull(), F.substring(ts, 1, 10)).alias("day"))
        .where(F.col("day").isNotNull())
        .dropDuplicates()
    )
    _run(stream, folder, _fold_daily_orders(folder))
    return daily_orders_table(spark, folder)


def daily_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    totals = bt.parts(spark, f"{folder}/totals")
    if totals is None:
        return spark.createDataFrame([], "day string, orders bigint, rows bigint, delivered bigint")
    return bt.summed(totals, ["day"]).select(
        "day", F.col("orders").cast("long"), F.col("rows").cast("long"), F.col("delivered").cast("long")
    )


# ---------------------------------------------------------- order upsert


def _fold_orders(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("*", F.xxhash64(*[F.col(c) for c in batch.columns]).alias("row_id"))
        fresh = bt.new_keys(keyed, f"{folder}/versions", batch_id, ["order_id", "row_id"]).drop("row_id")
        bt.write_part(orders.merge_order_versions(fresh), f"{folder}/state", batch_id)

    return handle


def order_upsert(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streamed order header rows, cleaned row by row, into the
    current-orders table keyed by order_id; returns the current rows."""
    stream = cleaning.clean_rows(read_stream(spark, source, max_files_per_trigger))
    _run(stream, folder, _fold_orders(folder))
    return current_orders_table(spark, folder)


def _order_states(spark: SparkSession, folder: str) -> DataFrame:
    state = bt.parts(spark, f"{folder}/state")
    if state is None:
        raise ValueError(f"no current-orders table under {folder}")
    return orders.fold_order_states(state)


def current_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    return orders.current_order_row(_order_states(spark, folder))


# ------------------------------------------------------------- reminders


def stuck_orders(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders that have waited too long in one stage, after every available row.

    The list is made from the current-orders table and the newest purchase time.
    So an order appears once its time is up, though no row of its own arrives,
    and goes when it moves on."""
    order_upsert(spark, source, folder, max_files_per_trigger)
    return orders.stuck_orders(_order_states(spark, folder))


def _fold_reviews(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        created = parse_timestamp("review_creation_date")
        part = batch.groupBy("order_id").agg(F.min(created).alias("first_review"), F.max(created).alias("last_review"))
        bt.write_part(part, f"{folder}/reviews", batch_id)

    return handle


def unreviewed_deliveries(
    spark: SparkSession, orders_source: str, reviews_source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries without a review in time, after every available row of both
    streams.  Each stream keeps its own progress and table, so neither waits for the
    other, and a late review withdraws its delivery whenever it comes."""
    current = order_upsert(spark, orders_source, f"{folder}/orders", max_files_per_trigger)
    reviews = cleaning.clean_rows(read_stream(spark, reviews_source, max_files_per_trigger))
    _run(reviews, f"{folder}/reviewed", _fold_reviews(f"{folder}/reviewed"))
    parts = bt.parts(spark, f"{folder}/reviewed/reviews")
    if parts is None:
        parts = spark.createDataFrame([], "order_id string, first_review timestamp_ntz, last_review timestamp_ntz")
    first = parts.groupBy("order_id").agg(F.min("first_review").alias("first_review"), F.max("last_review").alias("last_review"))
    return orders.unreviewed_deliveries(current, first)


# ---------------------------------------------------- windowed revenue


def _zone_less(instant: str) -> Column:
    """An instant back to the zone-less time it was made from."""
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, unix_seconds({instant}))")


def hourly_revenue(
    spark: SparkSession,
    items_source: str,
    current_orders: DataFrame,
    folder: str,
    lateness: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Item revenue per purchase hour, each hour written once when the
    watermark (latest purchase time seen minus ``lateness``) passes its end.
    Rows later than that are dropped by the watermark; exact repeats count once.

    ``current_orders`` is a stored current-orders table (order_id,
    purchased_at); each streamed item takes its order's purchase time.
    """
    items = read_stream(spark, items_source, max_files_per_trigger).dropDuplicates()
    seconds = elapsed_seconds(F.expr(EPOCH), "purchased_at")
    purchase = current_orders.select("order_id", F.timestamp_seconds(seconds).alias("event_time"))
    hourly = (
        items.join(purchase, "order_id")
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.coalesce(F.sum(F.col("price").cast(MONEY)), F.lit(0).cast(MONEY)).alias("revenue"),
        )
        .select(
            _zone_less("window.start").alias("hour_start"),
            _zone_less("window.end").alias("hour_end"),
            F.col("items").cast("long").alias("items"),
            F.col("revenue").cast("double").alias("revenue"),
        )
    )
    query = (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/hours")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/hours")
