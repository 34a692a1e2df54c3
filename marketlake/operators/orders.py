"""Order-level operators: parsed dates, current order state, order totals.

Order headers are exported repeatedly: a shipped order comes back later as
delivered, and some rows are exact repeats.  ``latest_order_status`` merges
all cleaned rows of an order into one current row.  The merge is a maximum
over a rank struct, which Spark combines map-side, so it gives the same
result whatever the order or batching of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import measures as M
from marketlake.functions.text import trimmed
from marketlake.functions.timestamps import SECONDS_PER_DAY, elapsed_days, elapsed_seconds, parse_timestamp

# Progress rank of an order status (trimmed, cleaned text); any other text ranks 0.
STATUS_RANK = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "canceled": 6,
    "unavailable": 6,
}

ORDER_TIME_COLUMNS = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "carrier_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
}


def status_rank(status: Column) -> Column:
    name_of = trimmed(status)
    expr = None
    for name, rank in STATUS_RANK.items():
        cond = name_of == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0))


def parse_order_timestamps(dim_orders: DataFrame) -> DataFrame:
    """The four order dates of ``dim_orders`` parsed to zone-less timestamps."""
    return dim_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(src).alias(dst) for dst, src in ORDER_TIME_COLUMNS.items()],
    )


def order_delivery_days(dim_orders: DataFrame) -> DataFrame:
    """Per order row: floored days from purchase to customer delivery."""
    return dim_orders.select(
        "order_id",
        elapsed_days(
            parse_timestamp("order_purchase_timestamp"),
            parse_timestamp("order_delivered_customer_date"),
        ).alias("delivery_time_days"),
    )


CURRENT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "approved_at",
    "delivered_at",
    "estimated_at",
    "versions",
)


def _version_key(df: DataFrame) -> Column:
    """Ordering of candidate rows of one order: rank, then a delivery date
    that parses, then the purchase text, then the other columns in order."""
    rest = [c for c in df.columns if c not in ("order_id", "order_purchase_timestamp")]
    return F.struct(
        status_rank(F.col("order_status")).alias("rank"),
        parse_timestamp("order_delivered_customer_date").isNotNull().alias("parsed"),
        F.col("order_purchase_timestamp"),
        *[F.col(c) for c in rest],
    )


def merge_order_versions(clean_orders: DataFrame) -> DataFrame:
    """Partial state per order: the best version so far and the set size.

    ``clean_orders`` must hold distinct cleaned header rows (estimated date
    kept).  Returns order_id, best (struct) and versions.
    """
    return clean_orders.groupBy("order_id").agg(
        F.max(_version_key(clean_orders)).alias("best"),
        F.count(F.lit(1)).alias("versions"),
    )


def current_order_row(merged: DataFrame) -> DataFrame:
    """Turn merged order state into the current-orders row."""
    b = F.col("best")
    return merged.select(
        "order_id",
        b["customer_id"].alias("customer_id"),
        trimmed(b["order_status"]).alias("order_status"),
        parse_timestamp(b["order_purchase_timestamp"]).alias("purchased_at"),
        parse_timestamp(b["order_approved_at"]).alias("approved_at"),
        parse_timestamp(b["order_delivered_customer_date"]).alias("delivered_at"),
        parse_timestamp(b["order_estimated_delivery_date"]).alias("estimated_at"),
        F.col("versions").cast("long").alias("versions"),
    )


def order_times(merged: DataFrame) -> DataFrame:
    """Per order of merged state: account, status and the times of its current
    row, the hand-over to the carrier included."""
    return merged.select(
        "order_id",
        "best.customer_id",
        trimmed(F.col("best.order_status")).alias("order_status"),
        *[parse_timestamp(F.col("best")[source]).alias(name) for name, source in ORDER_TIME_COLUMNS.items()],
    )


def current_order_times(clean_orders: DataFrame) -> DataFrame:
    """Per order: its account and the times of its current row."""
    return order_times(merge_order_versions(clean_orders)).drop("order_status")


def stuck_orders(merged: DataFrame, limit_days: float = 5) -> DataFrame:
    """Open orders that have been in one stage for more than ``limit_days`` at the
    time of the newest purchase.  ``merged`` is merged order state."""
    times = order_times(merged)
    now = F.lit(times.agg(F.max("purchased_at").cast("string")).first()[0]).cast("timestamp_ntz")
    carried, approved = F.col("carrier_at").isNotNull(), F.col("approved_at").isNotNull()
    return (
        times.where(~F.coalesce(F.col("order_status").isin("delivered", "canceled", "unavailable"), F.lit(False)))
        .select(
            "order_id",
            F.when(carried, "transport").when(approved, "dispatch").otherwise("approval").alias("stage"),
            F.coalesce("carrier_at", "approved_at", "purchased_at").alias("since"),
        )
        .withColumn("waiting_days", elapsed_seconds(F.col("since"), now) / SECONDS_PER_DAY)
        .where(F.col("waiting_days") > limit_days)
    )


def unreviewed_deliveries(current: DataFrame, reviews: DataFrame, limit_days: int = 14) -> DataFrame:
    """Deliveries of at least ``limit_days`` ago that got no review by then.
    ``reviews`` has order_id and the times of its first and last review."""
    now = F.lit(reviews.agg(F.max("last_review").cast("string")).first()[0]).cast("timestamp_ntz")
    limit = limit_days * SECONDS_PER_DAY
    delivered = F.col("delivered_at")
    reviewed_late = elapsed_seconds(delivered, F.col("first_review")) > limit
    return (
        current.where((F.col("order_status") == "delivered") & (elapsed_seconds(delivered, now) >= limit))
        .join(reviews, "order_id", "left")
        .where(F.coalesce(reviewed_late, F.lit(True)))
        .select("order_id", "delivered_at", F.col("first_review").alias("reviewed_at"))
    )


def latest_order_status(clean_orders: DataFrame) -> DataFrame:
    """One current row per order from distinct cleaned header rows."""
    return current_order_row(merge_order_versions(clean_orders))


def order_totals(
    current: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per current order: items, item and freight value, payments and mean
    review score, each side aggregated by order before joining, so nothing
    is multiplied by fan-out."""
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        M.money_sum("price").alias("items_value"),
        M.money_sum("freight_value").alias("freight"),
    )
    pay = payments.groupBy("order_id").agg(
        M.money_sum("payment_value").alias("payments_value"),
        F.count(F.lit(1)).alias("payment_rows"),
    )
    rev = (
        reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.avg("review_score").cast("double").alias("review_score"))
    )
    out = (
        current.select("order_id", "order_status")
        .join(it, "order_id", "left")
        .join(pay, "order_id", "left")
        .join(rev, "order_id", "left")
    )
    return out.select(
        "order_id",
        "order_status",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        F.coalesce("payments_value", F.lit(0.0)).alias("payments_value"),
        F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
        "review_score",
    )


def order_status_funnel(dim_orders: DataFrame) -> DataFrame:
    """Per cleaned status: order rows, distinct orders and their share of
    all distinct orders (an order with two statuses counts in both)."""
    total = dim_orders.agg(F.count_distinct("order_id")).scalar()
    per_status = (
        dim_orders.select("order_status", "order_id")
        .groupBy("order_status", "order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("order_status")
        .agg(F.sum("n").cast("long").alias("order_rows"), F.count(F.lit(1)).alias("orders"))
    )
    return per_status.select("*", M.ratio(F.col("orders"), total).alias("share"))


def order_value_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per order in items or payments: price plus freight against payments."""
    it = items.groupBy("order_id").agg(
        F.sum((F.coalesce("price", F.lit(0.0)).cast(M.MONEY) + F.coalesce("freight_value", F.lit(0.0)).cast(M.MONEY))).alias("iv"),
        F.count(F.lit(1)).alias("n_items"),
    )
    pay = payments.groupBy("order_id").agg(
        M.money_sum_exact("payment_value").alias("pv"), F.count(F.lit(1)).alias("n_pay")
    )
    both = it.join(pay, "order_id", "full")
    iv = F.coalesce("iv", F.lit(0).cast(M.MONEY))
    pv = F.coalesce("pv", F.lit(0).cast(M.MONEY))
    diff = pv - iv
    status = (
        F.when(F.col("n_items").isNull(), F.lit("no_items"))
        .when(F.col("n_pay").isNull(), F.lit("no_payment"))
        .when(F.abs(diff) <= F.lit(tolerance), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "order_id",
        iv.cast("double").alias("items_value"),
        pv.cast("double").alias("payments_value"),
        diff.cast("double").alias("difference"),
        status.alias("status"),
    )


def suspicious_orders(dim_payments: DataFrame, factor: float = 3) -> DataFrame:
    """Orders whose payment total is strictly above ``factor`` times the
    mean order payment total."""
    totals = dim_payments.groupBy("order_id").agg(
        M.money_sum_exact("payment_value").alias("total")
    )
    mean = totals.agg(
        F.try_divide(F.sum("total").cast("double"), F.count(F.lit(1)).cast("double"))
    ).scalar()
    total = F.coalesce(F.col("total").cast("double"), F.lit(0.0))
    return totals.select(
        "order_id",
        total.alias("order_payment_total"),
        mean.alias("mean_order_total"),
        F.coalesce(total > F.lit(float(factor)) * mean, F.lit(False)).alias("is_suspicious"),
    )


def late_vs_estimate(clean_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buyer state: order rows, mean delivery days and the share of
    orders delivered strictly after their estimated date."""
    joined = clean_orders.join(
        dim_customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).where(F.col("customer_state").isNotNull())
    purchased = parse_timestamp("order_purchase_timestamp")
    delivered = parse_timestamp("order_delivered_customer_date")
    estimated = parse_timestamp("order_estimated_delivery_date")
    both = delivered.isNotNull() & estimated.isNotNull()
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.avg(elapsed_days(purchased, delivered)).cast("double").alias("average_delivery_time"),
        M.ratio(F.count_if(both & (delivered > estimated)), F.count_if(both)).alias("late_rate"),
    )


def fold_order_states(states: DataFrame) -> DataFrame:
    """One state per order from the states of several batches of rows."""
    return states.groupBy("order_id").agg(F.max("best").alias("best"), F.sum("versions").alias("versions"))
