"""Sales, seller and customer analytics over cleaned items and current orders.

These reports count each item, order, payment and review once: every side
is aggregated by its own key before it is joined, so none of them inherits
the fan-out of the wide fact.  ``current`` is always the output of
``latest_order_status`` (one row per order, parsed times).

Joins on ``order_id`` pair large tables whose keys are near unique; joins on
product or seller keys meet a hot key (one product holds about a tenth of all
items), so those sides are pre-aggregated per key first and the hot key
collapses to one row before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import measures as M
from marketlake.functions.ranks import count_strictly_less
from marketlake.sources.tables import shared_folder
from marketlake.functions.timestamps import elapsed_days, month_text


def _order_days(current: DataFrame) -> Column:
    return elapsed_days("purchased_at", "delivered_at")


def seller_performance(items: DataFrame, current: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items, distinct orders, revenue, mean delivery days and
    mean review score (1 to 5) over the distinct orders it sold in."""
    base = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), M.money_sum("price").alias("revenue")
    )
    seller_orders = items.select("seller_id", "order_id").distinct()
    days = current.select("order_id", _order_days(current).alias("days"))
    scores = (
        reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n"))
    )
    per_order = (
        seller_orders.join(days, "order_id", "left")
        .join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("days").cast("double").alias("delivery_days"),
            M.ratio(F.sum("score_sum"), F.sum("score_n")).alias("review_score"),
        )
    )
    return base.join(per_order, "seller_id", "left").select(
        "seller_id",
        "items",
        F.col("orders").cast("long").alias("orders"),
        "revenue",
        "delivery_days",
        "review_score",
    )


def _items_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        M.money_sum_exact("price").alias("price_sum"),
        M.money_sum_exact("freight_value").alias("freight_sum"),
    )


def monthly_sales(current: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: orders, delivered orders, items, revenue, freight."""
    orders = current.where(F.col("purchased_at").isNotNull()).select(
        "order_id", month_text("purchased_at").alias("month"), "order_status"
    )
    joined = orders.join(_items_per_order(items), "order_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == F.lit("delivered")).alias("delivered_orders"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("price_sum").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight_sum").cast("double"), F.lit(0.0)).alias("freight"),
    )


def person_accounts(dim_customers: DataFrame) -> DataFrame:
    """Distinct (person, account) pairs."""
    return dim_customers.select("customer_unique_id", "customer_id").distinct()


def person_orders(dim_customers: DataFrame, current: DataFrame) -> DataFrame:
    """One row per person and current order of one of its accounts."""
    return person_accounts(dim_customers).join(
        current.select("order_id", "customer_id", "purchased_at"), "customer_id"
    ).select("customer_unique_id", "order_id", "purchased_at")


def customer_repeat_purchases(
    dim_customers: DataFrame, current: DataFrame, payments: DataFrame
) -> DataFrame:
    """Per person: accounts, orders, first and last purchase, total paid, repeat."""
    accounts = person_accounts(dim_customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("accounts")
    )
    paid = payments.groupBy("order_id").agg(M.money_sum_exact("payment_value").alias("paid"))
    orders = (
        person_orders(dim_customers, current)
        .join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
            F.sum("paid").alias("paid"),
        )
    )
    n_orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    return accounts.join(orders, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.col("accounts").cast("long").alias("accounts"),
        n_orders.alias("orders"),
        "first_purchase",
        "last_purchase",
        F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_paid"),
        (n_orders > F.lit(1)).alias("repeat"),
    )


def _month_index(ts: Column) -> Column:
    return F.year(ts) * F.lit(12) + F.month(ts)


def cohort_retention(dim_customers: DataFrame, current: DataFrame) -> DataFrame:
    """Per cohort month of first purchase and month offset: buyers, cohort
    size and their ratio."""
    po = person_orders(dim_customers, current).where(F.col("purchased_at").isNotNull())
    months = po.select("customer_unique_id", _month_index(F.col("purchased_at")).alias("m")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(first, "customer_unique_id")
        .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    cohort = F.format_string(
        "%04d-%02d", F.floor((F.col("c") - 1) / 12).cast("int"), (F.pmod(F.col("c") - 1, F.lit(12)) + 1).cast("int")
    )
    return active.join(sizes, "c").select(
        cohort.alias("cohort_month"),
        F.col("months_since").cast("long").alias("months_since"),
        F.col("buyers").cast("long").alias("buyers"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        M.ratio(F.col("buyers"), F.col("cohort_size")).alias("retention"),
    )


def _score(less: Column, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * less / n)).cast("long")


def rfm_segments(repeat: DataFrame, current: DataFrame) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 per buying person.

    Each score is 1 + floor(5 * k / N), where k counts persons with a
    strictly worse value, so equal values share a score.  The counts come
    from distributed prefix sums, never from a global window.
    """
    as_of = current.agg(F.max("purchased_at")).scalar()
    buyers = repeat.where(F.col("orders") > 0).select(
        "customer_unique_id",
        elapsed_days(F.col("last_purchase"), as_of).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("total_paid").alias("monetary"),
    )
    # Read by three rankings; stored once so that they share one computation.
    shared_folder(repeat.sparkSession)
    buyers = buyers.withColumn("_neg_recency", -F.col("recency_days")).checkpoint(eager=True)
    n = F.lit(buyers.count())
    ranked = count_strictly_less(buyers, "frequency", "f_less")
    ranked = count_strictly_less(ranked, "monetary", "m_less", buyers)
    ranked = count_strictly_less(ranked, "_neg_recency", "r_less", buyers)
    r = _score(F.coalesce("r_less", F.lit(0)), n)
    f = _score(F.coalesce("f_less", F.lit(0)), n)
    m = _score(F.coalesce("m_less", F.lit(0)), n)
    return ranked.select(
        "customer_unique_id",
        F.col("recency_days").cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        F.concat_ws("-", r.cast("string"), f.cast("string"), m.cast("string")).alias("segment"),
    )


def top_products_by_state(
    items: DataFrame, current: DataFrame, dim_customers: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` best-selling products by items in each buyer state, ties kept."""
    per_order_product = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), M.money_sum_exact("price").alias("v")
    )
    order_states = (
        current.select("order_id", "customer_id")
        .join(dim_customers.select("customer_id", "customer_state").distinct(), "customer_id")
        .where(F.col("customer_state").isNotNull())
        .select("order_id", "customer_state")
    )
    per_state = (
        per_order_product.join(order_states, "order_id")
        .groupBy("customer_state", "product_id")
        .agg(
            F.sum("n").cast("long").alias("items"),
            F.coalesce(F.sum("v").cast("double"), F.lit(0.0)).alias("revenue"),
        )
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("items").desc())
    return (
        per_state.select("*", F.rank().over(w).cast("long").alias("rank"))
        .where(F.col("rank") <= F.lit(k))
        .select("customer_state", "product_id", "items", "revenue", "rank")
    )


def seller_monthly_rank(items: DataFrame, current: DataFrame) -> DataFrame:
    """Per purchase month and seller: items, revenue, rank by revenue, share."""
    months = current.where(F.col("purchased_at").isNotNull()).select(
        "order_id", month_text("purchased_at").alias("month")
    )
    per_order_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), M.money_sum_exact("price").alias("v")
    )
    per_month = (
        per_order_seller.join(months, "order_id")
        .groupBy("month", "seller_id")
        .agg(F.sum("n").cast("long").alias("items"), F.sum("v").alias("v"))
    )
    revenue = F.coalesce(F.col("v").cast("double"), F.lit(0.0))
    w = Window.partitionBy("month")
    ranked = per_month.select(
        "month",
        "seller_id",
        "items",
        revenue.alias("revenue"),
        F.rank().over(w.orderBy(F.col("v").desc())).cast("long").alias("rank"),
        F.sum("v").over(w).alias("month_total"),
    )
    return ranked.select(
        "month",
        "seller_id",
        "items",
        "revenue",
        "rank",
        F.try_divide(F.col("revenue"), F.col("month_total").cast("double")).alias("share"),
    )


def payment_installments_profile(dim_payments: DataFrame) -> DataFrame:
    """Per payment type and installments: rows, total and mean value, orders."""
    return dim_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        M.money_sum("payment_value").alias("total_value"),
        M.ratio(M.money_sum_exact("payment_value"), F.count(F.lit(1))).alias("mean_value"),
        F.count_distinct("order_id").alias("orders"),
    ).select(
        "payment_type",
        F.col("payment_installments").cast("double").alias("payment_installments"),
        "payments",
        "total_value",
        "mean_value",
        "orders",
    )


def review_response_time(dim_reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered reviews, mean and longest answer time in hours."""
    from marketlake.functions.timestamps import elapsed_seconds, parse_timestamp

    hours = elapsed_seconds(
        parse_timestamp("review_creation_date"), parse_timestamp("review_answer_timestamp")
    ) / F.lit(3600.0)
    return dim_reviews.select("review_score", hours.alias("h")).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("h").alias("answered"),
        F.avg("h").cast("double").alias("mean_answer_hours"),
        F.max("h").cast("double").alias("max_answer_hours"),
    )


def _items_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        M.money_sum_exact("price").alias("p"),
        M.money_sum_exact("freight_value").alias("f"),
    )


def freight_share_by_category(items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category (null for unknown products): items, price, freight, and
    freight's share of price plus freight."""
    joined = _items_per_product(items).join(
        dim_products.select("product_id", "product_category_name"), "product_id", "left"
    )
    agg = joined.groupBy("product_category_name").agg(
        F.sum("n").cast("long").alias("items"), F.sum("p").alias("p"), F.sum("f").alias("f")
    )
    price = F.coalesce(F.col("p").cast("double"), F.lit(0.0))
    freight = F.coalesce(F.col("f").cast("double"), F.lit(0.0))
    total = F.coalesce(F.col("p"), F.lit(0)) + F.coalesce(F.col("f"), F.lit(0))
    return agg.select(
        "product_category_name",
        "items",
        price.alias("price"),
        freight.alias("freight"),
        F.try_divide(freight, F.when(total != 0, total.cast("double"))).alias("freight_share"),
    )


def category_monthly_trend(items: DataFrame, current: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category and purchase month: items, revenue, the previous calendar
    month's revenue and the growth over it."""
    months = current.where(F.col("purchased_at").isNotNull()).select(
        "order_id", F.trunc(F.col("purchased_at").cast("date"), "month").alias("m")
    )
    per_order_product = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), M.money_sum_exact("price").alias("v")
    )
    per_month_product = (
        per_order_product.join(months, "order_id")
        .groupBy("product_id", "m")
        .agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    )
    monthly = (
        per_month_product.join(dim_products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "m")
        .agg(F.sum("n").cast("long").alias("items"), F.sum("v").alias("v"))
    )
    prev = monthly.select(
        "product_category_name",
        F.add_months("m", 1).alias("m"),
        F.col("v").alias("pv"),
    )
    out = monthly.join(prev, ["product_category_name", "m"], "left")
    revenue = F.coalesce(F.col("v").cast("double"), F.lit(0.0))
    previous = F.col("pv").cast("double")
    return out.select(
        "product_category_name",
        F.date_format("m", "yyyy-MM").alias("month"),
        "items",
        revenue.alias("revenue"),
        previous.alias("previous_revenue"),
        (F.try_divide(revenue, F.when(previous != 0, previous)) - F.lit(1.0)).alias("growth"),
    )


def latest_unit_cost(product_costs: DataFrame) -> DataFrame:
    """Per product: the non-null unit cost with the greatest ``updated_at``."""
    return (
        product_costs.where(F.col("unit_cost").isNotNull() & ~F.isnan("unit_cost"))
        .groupBy("product_id")
        .agg(F.max_by("unit_cost", "updated_at").alias("unit_cost"))
    )


def product_margin(items: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Per sold product: item rows, revenue, latest unit cost, margin and margin rate."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_rows"), M.money_sum_exact("price").alias("rev")
    )
    joined = per_product.join(latest_unit_cost(product_costs), "product_id", "left")
    rev = F.coalesce(F.col("rev"), F.lit(0).cast(M.MONEY))
    margin = rev - F.col("item_rows").cast(M.MONEY) * F.col("unit_cost").cast(M.MONEY)
    return joined.select(
        "product_id",
        F.col("item_rows").cast("long").alias("item_rows"),
        rev.cast("double").alias("revenue"),
        F.col("unit_cost").cast("double").alias("unit_cost"),
        margin.cast("double").alias("margin"),
        F.try_divide(margin.cast("double"), F.when(rev != 0, rev.cast("double"))).alias("margin_rate"),
    )
