"""Sales marts that count every item, payment and review once.

The wide fact repeats items per payment and review; these reports join sides
that were first reduced to one row per key, so nothing is multiplied.  Money
is summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import measures as M
from marketlake.functions.ranks import count_strictly_less
from marketlake.functions.timestamps import SECONDS_PER_DAY, elapsed_seconds, parse_timestamp
from marketlake.operators.cleaning import UNKNOWN
from marketlake.operators.quality import WORD_SEPARATOR
from marketlake.operators.sales import person_orders
from marketlake.operators.similarity import dealt


def order_states(current: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_state): every state that the customer
    dimension gives an order's account."""
    states = dim_customers.where(F.col("customer_state").isNotNull()).select("customer_id", "customer_state").distinct()
    return current.select("order_id", "customer_id").join(states, "customer_id").select("order_id", "customer_state")


def seller_shipping_sla(items: DataFrame, times: DataFrame) -> DataFrame:
    """Per seller: items, those with a carrier time and a limit, those handed
    over after the limit, their share, and the seller's rank by it.  ``times``
    holds order_id and carrier_at."""
    limit = parse_timestamp("shipping_limit_date")
    both = F.col("carrier_at").isNotNull() & F.col("limit_at").isNotNull()
    per_seller = (
        items.select("seller_id", "order_id", limit.alias("limit_at"))
        .join(times.select("order_id", "carrier_at"), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(both).alias("dispatched_items"),
            F.count_if(both & (F.col("carrier_at") > F.col("limit_at"))).alias("late_items"),
        )
        .withColumn("late_share", M.ratio(F.col("late_items"), F.col("dispatched_items")))
    )
    ranked = count_strictly_less(per_seller, "late_share", "better")
    return ranked.select(
        "seller_id", "items", "dispatched_items", "late_items", "late_share", (F.col("better") + 1).alias("punctuality_rank")
    )


def payment_mix_by_state(payments: DataFrame, current: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buyer state and payment type: orders paid in it, value and share."""
    per_order = payments.groupBy("order_id", "payment_type").agg(M.money_sum_exact("payment_value").alias("value"))
    mix = (
        per_order.join(order_states(current, dim_customers), "order_id")
        .groupBy("customer_state", "payment_type")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    )
    total = F.sum("value").over(Window.partitionBy("customer_state"))
    return mix.select(
        "customer_state", "payment_type", "orders", F.col("value").cast("double").alias("paid_value"),
        M.ratio(F.col("value"), total).alias("value_share"),
    )


def category_review_scores(items: DataFrame, dim_products: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Per category of an order's items: its reviews, counted once each, their
    mean score and the share of poor ones."""
    categories = (
        items.select("order_id", "product_id")
        .distinct()
        .join(dim_products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )
    score = F.when(F.col("review_score").between(1, 5), F.col("review_score"))
    reviews = dim_reviews.groupBy("review_id", "order_id").agg(F.max(score).alias("score"))
    return (
        reviews.join(categories, "order_id")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("score").alias("scored_reviews"),
            F.avg("score").alias("mean_score"),
            M.ratio(F.count_if(F.col("score") <= 2), F.count("score")).alias("poor_share"),
        )
    )


def customer_lifetime_value(dim_customers: DataFrame, current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: first and last purchase, orders, paid value and the mean days
    between orders."""
    paid = payments.groupBy("order_id").agg(M.money_sum_exact("payment_value").alias("paid"))
    per_person = (
        person_orders(dim_customers, current)
        .join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.count("purchased_at").alias("dated"),
            F.sum("paid").alias("paid"),
        )
    )
    days = elapsed_seconds("first_purchase", "last_purchase") / F.lit(float(SECONDS_PER_DAY))
    return (
        dim_customers.select("customer_unique_id")
        .distinct()
        .join(per_person, "customer_unique_id", "left")
        .select(
            "customer_unique_id", "first_purchase", "last_purchase",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("paid_value"),
            F.when(F.col("dated") > 1, days / (F.col("dated") - 1)).alias("mean_days_between"),
        )
    )


def review_message_groups(dim_reviews: DataFrame) -> DataFrame:
    """Per review with a message: the first review with the same words in the
    same order, and how many there are.  One row per review, not per pair."""
    words = F.filter(F.split("review_comment_message", WORD_SEPARATOR), lambda w: w != "")
    messages = (
        dim_reviews.where(F.col("review_comment_message") != UNKNOWN)
        .select("review_id", "order_id", F.array_join(words, " ").alias("message"))
        .where("message != ''")
        .groupBy("review_id", "order_id")
        .agg(F.max("message").alias("message"))
        .select("review_id", "order_id", F.sha2("message", 256).alias("message"))
    )
    groups = messages.groupBy("message").agg(
        F.min(F.struct("review_id", "order_id")).alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    return messages.join(groups, "message").select(
        "review_id", "order_id", F.col("first.review_id").alias("group_review_id"), F.col("first.order_id").alias("group_order_id"), "group_size"
    )


STAGES = (
    ("approval", "purchased_at", "approved_at"),
    ("dispatch", "approved_at", "carrier_at"),
    ("transport", "carrier_at", "delivered_at"),
)


def order_stage_times(times: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buyer state and stage of an order: orders, mean and median hours.

    Equal lengths are counted together first, so the exact median is read from
    a running count over distinct lengths."""
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), elapsed_seconds(a, b).alias("seconds")) for name, a, b in STAGES])
    lengths = (
        times.select("order_id", F.inline(stages))
        .where("seconds is not null")
        .join(order_states(times, dim_customers), "order_id")
        .groupBy("customer_state", "stage", "seconds")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("customer_state", "stage")
    ranked = lengths.select(
        "*", F.sum("n").over(group).alias("total"), F.sum("n").over(group.orderBy("seconds")).alias("upto")
    )

    def at(rank: Column) -> Column:
        return F.sum(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank), F.col("seconds")))

    return ranked.groupBy("customer_state", "stage").agg(
        F.sum("n").alias("orders"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 3600).alias("mean_hours"),
        ((at(F.floor((F.col("total") - 1) / 2)) + at(F.floor(F.col("total") / 2))) / 7200).alias("median_hours"),
    )


def _monthly_lines(items: DataFrame, current: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per order and product: category, purchase time and month, items and value;
    only dated orders and known products."""
    lines = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"), M.money_sum_exact("price").alias("value"))
    dated = current.where(F.col("purchased_at").isNotNull()).select("order_id", "purchased_at")
    return (
        lines.join(dated, "order_id")
        .join(dim_products.select("product_id", "product_category_name"), "product_id")
        .withColumn("month", F.trunc(F.col("purchased_at").cast("date"), "month"))
    )


def category_profit_monthly(items: DataFrame, current: DataFrame, dim_products: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Per category and purchase month: profit at the unit cost that applied when
    the order was made.  Each cost holds from its own time until the product's
    next one, so a line meets one cost at most."""
    costs = (
        product_costs.where(F.col("unit_cost").isNotNull() & ~F.isnan("unit_cost"))
        .groupBy("product_id", "updated_at")
        .agg(F.max("unit_cost").cast(M.MONEY).alias("unit_cost"))
        .withColumn("until", F.lead("updated_at").over(Window.partitionBy("product_id").orderBy("updated_at")))
        .withColumnRenamed("product_id", "cost_product")
    )
    bought = F.col("purchased_at")
    applies = (bought >= F.col("updated_at")) & (F.col("until").isNull() | (bought < F.col("until")))
    lines = _monthly_lines(items, current, dim_products)
    joined = lines.join(costs, (F.col("product_id") == F.col("cost_product")) & applies, "left")
    costed = F.col("unit_cost").isNotNull()
    per_month = joined.groupBy("product_category_name", "month").agg(
        F.sum("n").alias("items"),
        F.coalesce(F.sum(F.when(costed, F.col("n"))), F.lit(0)).alias("costed_items"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("revenue"),
        F.sum(F.when(costed, F.coalesce("value", F.lit(0)) - F.col("n") * F.col("unit_cost"))).alias("profit"),
        F.sum(F.when(costed, F.col("value"))).alias("base"),
    )
    return per_month.select(
        "product_category_name", F.date_format("month", "yyyy-MM").alias("month"), "items", "costed_items", "revenue",
        F.col("profit").cast("double").alias("profit"), M.ratio(F.col("profit"), F.col("base")).alias("profit_rate"),
    )


def product_pair_affinity(items: DataFrame) -> DataFrame:
    """Per pair of products bought in one order: orders with both, with each, and
    how much more often than chance they meet."""
    baskets = items.select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    left, right = dealt(baskets, "order_id")
    left, right = left.withColumnRenamed("product_id", "product_a"), right.withColumnRenamed("product_id", "product_b")
    pairs = left.join(right, ["order_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    return (
        pairs.join(single.toDF("product_a", "orders_a"), "product_a")
        .join(single.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * orders / F.col("orders_a") / F.col("orders_b")).alias("lift"),
        )
    )


def category_demand_forecast(
    items: DataFrame, current: DataFrame, dim_products: DataFrame, cutoff: str = "2023-07-01", months: int = 3, recent: int = 6
) -> DataFrame:
    """Per category and each of the ``months`` from ``cutoff`` on: items sold and
    the forecast, made from earlier purchases only.

    A category's forecast is its monthly mean over the ``recent`` months before
    the cutoff, times the growth of all sales between the two halves of that
    time, carried on from the middle of it to the forecast month."""
    start = F.lit(cutoff).cast("date")
    offset = F.floor(F.months_between("month", start)).cast("int")
    monthly = (
        _monthly_lines(items, current, dim_products)
        .groupBy("product_category_name", offset.alias("offset"))
        .agg(F.sum("n").alias("n"))
    )
    history = monthly.where("offset < 0").groupBy("product_category_name").agg(
        F.coalesce(F.sum(F.when(F.col("offset") >= -recent, F.col("n"))), F.lit(0)).alias("lately"),
        F.coalesce(F.sum(F.when(F.col("offset").between(-recent, -recent // 2 - 1), F.col("n"))), F.lit(0)).alias("older"),
    )
    everything = Window.partitionBy()
    older = F.sum("older").over(everything)
    newer = F.sum("lately").over(everything) - older
    # One month's growth, kept within a tenth as six months say little.
    growth = F.coalesce(F.greatest(F.lit(0.9), F.least(F.lit(1.1), F.pow(F.try_divide(newer, older), 2 / recent))), F.lit(1.0))
    ahead = history.select(
        "product_category_name", "lately", growth.alias("growth"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("offset")
    )
    return ahead.join(monthly, ["product_category_name", "offset"], "left").select(
        "product_category_name",
        F.date_format(F.add_months(start, F.col("offset")), "yyyy-MM").alias("month"),
        F.coalesce("n", F.lit(0)).cast("long").alias("items"),
        (F.col("lately") / recent * F.pow("growth", F.col("offset") + (recent + 1) / 2)).alias("forecast"),
    )
