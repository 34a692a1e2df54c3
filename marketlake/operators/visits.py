"""What people do in the web shop: visits, what they lead to, and price levels.

Events come from the shop's tracker, with repeated and late rows.  A visit is a
longest run of one person's events without a pause of more than half an hour.

Visits are first found within each day, so that a person with very many events
is dealt over many tasks.  Only visits near midnight can go on the next day, and
only those few are then compared across days.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import measures as M
from marketlake.functions.text import trimmed
from marketlake.functions.timestamps import elapsed_seconds

PAUSE = timedelta(minutes=30)
LEVEL_PENALTY = 0.1


def visit_events(site_events: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """The distinct events of known people, with action in plain lower case and
    visit_start, which together with the person names the visit."""
    events = (
        site_events.where(F.col("customer_unique_id").isNotNull())
        .distinct()
        .withColumn("action", F.lower(trimmed(F.col("action"))))
        .withColumn("day", F.to_date("happened_at"))
    )
    longest, at = F.lit(pause), F.col("happened_at")
    in_day = Window.partitionBy("customer_unique_id", "day").orderBy("happened_at")
    goes_on = at <= F.lag("happened_at").over(in_day) + longest
    started = F.when(F.coalesce(goes_on, F.lit(False)), F.lit(None)).otherwise(at)
    events = events.withColumn("started", started).withColumn("started", F.last("started", ignorenulls=True).over(in_day))
    midnight = F.col("day").cast("timestamp_ntz")
    near_midnight = (F.col("started") <= midnight + longest) | (F.col("ended") + longest >= midnight + F.lit(timedelta(days=1)))
    by_person = Window.partitionBy("customer_unique_id").orderBy("started")
    goes_on = F.col("started") <= F.lag("ended").over(by_person) + longest
    first = F.when(F.coalesce(goes_on, F.lit(False)), F.lit(None)).otherwise(F.col("started"))
    moved = (
        events.groupBy("customer_unique_id", "day", "started")
        .agg(F.max("happened_at").alias("ended"))
        .where(near_midnight)
        .withColumn("first", first)
        .select("customer_unique_id", "started", F.last("first", ignorenulls=True).over(by_person).alias("visit_start"))
        .where("visit_start < started")
    )
    found = events.join(moved, ["customer_unique_id", "started"], "left")
    return found.withColumn("visit_start", F.coalesce("visit_start", "started")).drop("day", "started")


def purchase_sessions(site_events: DataFrame) -> DataFrame:
    """One row per visit: its length, what was looked at and put in the cart, and
    whether, how soon and for how much something was bought."""
    bought = F.col("action") == "buy"
    return (
        visit_events(site_events)
        .groupBy("customer_unique_id", "visit_start")
        .agg(
            F.max("happened_at").alias("visit_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.count_if(F.col("action") == "cart").alias("carts"),
            F.min(F.when(bought, F.col("happened_at"))).alias("first_buy"),
            F.count_if(bought).alias("buys"),
            M.money_sum(F.when(bought, F.col("price"))).alias("bought_value"),
        )
        .select(
            "customer_unique_id", "visit_start", "visit_end", "events", "products", "carts",
            (F.col("buys") > 0).alias("bought"), elapsed_seconds("visit_start", "first_buy").alias("seconds_to_buy"), "bought_value",
        )
    )


def category_visit_conversion(site_events: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category: visits that look at its products, and how many of those put
    one in the cart or buy one.  A product with several categories counts in each."""
    categories = dim_products.select("product_id", "product_category_name").distinct()
    did = [F.bool_or(F.col("action") == action).alias(action) for action in ("view", "cart", "buy")]
    # One row per visit and product first: a product seen in many visits is joined less often.
    by_product = visit_events(site_events).groupBy("customer_unique_id", "visit_start", "product_id").agg(*did)
    both = [F.bool_or(name).alias(name) for name in ("view", "cart", "buy")]
    return (
        by_product.join(categories, "product_id")
        .groupBy("customer_unique_id", "visit_start", "product_category_name")
        .agg(*both)
        .where("view")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("cart").alias("cart_visits"), F.count_if("buy").alias("buying_visits"))
        .withColumn("conversion_rate", M.ratio(F.col("buying_visits"), F.col("visits")))
    )


def cut_levels(values: np.ndarray, penalty: float = LEVEL_PENALTY) -> list[int]:
    """Where the levels of a series begin, and its length.  The squared distances
    to the mean of each level plus ``penalty`` per level are the least possible."""
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (values, values**2))
    least, came = np.full(len(values) + 1, -penalty), np.zeros(len(values) + 1, int)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = least[starts] + spread + penalty
        best = totals.argmin()
        least[end], came[end] = totals[best], starts[best]
        # A start that is worse by more than a new level costs never wins again.
        starts = np.append(starts[totals <= least[end] + penalty + 1e-9], end)
    bounds = [len(values)]
    while bounds[-1]:
        bounds.append(int(came[bounds[-1]]))
    return bounds[::-1]


def price_change_points(site_events: DataFrame, penalty: float = LEVEL_PENALTY) -> DataFrame:
    """Per product: the levels that its shown price kept, and each one's change
    from the level before.

    A day counts with its median price, so one task holds as many numbers for a
    product as there are days, however many people looked at it."""
    price = F.col("price")
    days = (
        site_events.where(F.col("product_id").isNotNull() & (price > 0) & (price < math.inf))
        .distinct()
        .groupBy("product_id", F.to_date("happened_at").alias("day"))
        .agg(F.median("price").alias("price"))
    )

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        logs = np.log(series["price"].to_numpy())
        bounds = cut_levels(logs, penalty)
        starts, ends = np.array(bounds[:-1]), np.array(bounds[1:])
        prices = np.exp([logs[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame(
            {
                "product_id": series["product_id"].iloc[0],
                "level": np.arange(1, len(starts) + 1),
                "from_day": series["day"].to_numpy()[starts],
                "to_day": series["day"].to_numpy()[ends - 1],
                "days": ends - starts,
                "price": prices,
                "change": pd.array([None, *(prices[1:] / prices[:-1] - 1)], "Float64"),
            }
        )

    return days.groupBy("product_id").applyInPandas(
        levels, "product_id string, level long, from_day date, to_day date, days long, price double, change double"
    )
