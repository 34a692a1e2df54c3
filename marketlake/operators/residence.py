"""Where people live and when they come back: stays, repurchases, sellers nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from marketlake.functions.timestamps import elapsed_days
from marketlake.operators.sales import person_orders

RADIUS_KM = 50.0


def account_homes(dim_customers: DataFrame) -> DataFrame:
    """The home of each person by account: of several, the one with the greatest
    zip prefix, then the smallest state.  Homes of several exports fold alike."""
    home = F.struct((-F.col("customer_zip_code_prefix")).alias("order"), "customer_zip_code_prefix", "customer_state")
    best = dim_customers.groupBy("customer_unique_id", "customer_id").agg(F.min(home).alias("home"))
    return best.select("customer_unique_id", "customer_id", "home.customer_zip_code_prefix", "home.customer_state")


def stays(homes: DataFrame, current: DataFrame) -> DataFrame:
    """Successive stays of each person, as their orders show them.  ``current``
    has order_id, customer_id and purchased_at."""
    place = F.struct("customer_zip_code_prefix", "customer_state")
    by_time = Window.partitionBy("customer_unique_id").orderBy("purchased_at", "order_id")
    moved = F.coalesce(place != F.lag(place).over(by_time), F.lit(True))
    return (
        homes.where("customer_zip_code_prefix <> 0")
        .join(current.where("purchased_at is not null").select("customer_id", "order_id", "purchased_at"), "customer_id")
        .withColumn("moved", moved.cast("long"))
        .withColumn("stay", F.sum("moved").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("customer_unique_id", "stay", "customer_zip_code_prefix", "customer_state")
        .agg(F.min("purchased_at").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("stay")))
        .select("customer_unique_id", "stay", "customer_zip_code_prefix", "customer_state", "valid_from", "valid_to", "orders")
    )


def repurchase_survival(dim_customers: DataFrame, current: DataFrame) -> DataFrame:
    """The share of people who have not bought again after so many days, by
    Kaplan and Meier: people with one order count as long as they were watched.

    Only the first two orders of a person are shuffled, however many there are."""
    bought = person_orders(dim_customers, current).where("purchased_at is not null")
    last = current.agg(F.max("purchased_at").cast("string")).first()[0]
    by_time = Window.partitionBy("customer_unique_id").orderBy("purchased_at", "order_id")
    people = (
        bought.withColumn("number", F.row_number().over(by_time))
        .where("number <= 2")
        .groupBy("customer_unique_id")
        .agg(F.min("purchased_at").alias("first"), F.max(F.when(F.col("number") == 2, F.col("purchased_at"))).alias("second"))
    )
    until = F.coalesce("second", F.lit(last).cast("timestamp_ntz"))
    # One row per number of days from here on.
    by_days = (
        people.groupBy(elapsed_days(F.col("first"), until).alias("days"))
        .agg(F.count(F.lit(1)).alias("people"), F.count("second").alias("returned"))
    )
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_days.withColumn("at_risk", F.sum("people").over(later))
        .where("returned > 0")
        .withColumn("not_returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier))
        .select("days", "at_risk", "returned", "not_returned")
    )


def _cells(lat: Column, lng: Column, size: float) -> list[Column]:
    """The cube of ``size`` km that holds a point of the earth's surface.  Cubes
    know neither poles nor a date line."""
    lat, lng = F.radians(lat), F.radians(lng)
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS_KM / size) for axis in axes]


def sellers_within_radius(
    dim_customers: DataFrame, dim_sellers: DataFrame, centroids: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Per zip prefix of buyers: the sellers at most ``radius_km`` away.

    Points that near lie in the same cube or in neighbouring ones, so each area
    meets only the sellers of 27 cubes."""
    points = centroids.select("zip_code_prefix", "lat", "lng")
    areas = dim_customers.groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count_distinct("customer_unique_id").alias("buyers")
    )
    near = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    areas = areas.join(points, "zip_code_prefix")
    for name, cell in zip("xyz", _cells(F.col("lat"), F.col("lng"), radius_km)):
        areas = areas.withColumn("step", near).withColumn(name, cell + F.col("step")).drop("step")
    places = dim_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).distinct()
    places = places.join(points, "zip_code_prefix").select(
        "seller_id", F.col("zip_code_prefix").alias("seller_prefix"), F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"),
        *[cell.alias(name) for name, cell in zip("xyz", _cells(F.col("lat"), F.col("lng"), radius_km))],
    )
    apart = haversine_km(F.col("lat"), F.col("lng"), F.col("seller_lat"), F.col("seller_lng"))
    distance = F.when(F.col("zip_code_prefix") == F.col("seller_prefix"), 0.0).otherwise(apart)
    return (
        areas.join(places, ["x", "y", "z"])
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") <= radius_km)
        .groupBy(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "seller_id")
        .agg(F.min("distance_km").alias("distance_km"), F.first("buyers").alias("buyers"))
    )
