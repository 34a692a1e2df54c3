"""Predictive models over orders: late delivery and poor reviews.

Features are built with DataFrame aggregations (one row per order, items
summarised map-side), encoded with Spark ML transformers and fitted with a
gradient-boosted tree classifier, so training and scoring run as
distributed Spark jobs.  Rows are split by purchase time: orders bought
before the cut-off train, later ones are scored, as a model deployed at the
cut-off would be.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timestamps import SECONDS_PER_DAY, elapsed_seconds
from marketlake.sources.tables import shared_folder

CUTOFF = "2023-07-01 00:00:00"
#: Training rows for each task.  Fitting keeps about 1.4 KB of each in memory.
TRAINING_ROWS = 100_000
CATEGORICAL = ("buyer_state", "seller_state", "category")
PURCHASE_NUMERIC = (
    "lead_days",
    "items",
    "sellers",
    "products",
    "price",
    "freight",
    "freight_share",
    "weight_g",
    "volume_cm3",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "same_state",
)


def _days(start: str, end: str) -> Column:
    return elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_DAY))


def order_features(
    current: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """One row per current order with what is known when it is bought:
    estimated lead time, purchase calendar, items, money, weights, main
    category, seller and buyer states."""
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    lines = (
        items.select("order_id", "product_id", "seller_id", "price", "freight_value")
        .join(
            products.select(
                "product_id",
                "product_category_name",
                "product_weight_g",
                volume.alias("volume"),
            ),
            "product_id",
            "left",
        )
        .join(sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"]), "seller_id", "left")
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight_g"),
        F.sum("volume").alias("volume_cm3"),
        F.max("product_category_name").alias("category"),
        F.max("seller_state").alias("seller_state"),
    )
    buyers = customers.select("customer_id", F.col("customer_state").alias("buyer_state")).dropDuplicates(["customer_id"])
    return (
        current.join(per_order, "order_id", "left")
        .join(buyers, "customer_id", "left")
        .select(
            "*",
            _days("purchased_at", "estimated_at").alias("lead_days"),
            F.month("purchased_at").alias("purchase_month"),
            F.dayofweek("purchased_at").alias("purchase_dow"),
            F.hour("purchased_at").alias("purchase_hour"),
            F.try_divide(F.col("freight"), F.col("price") + F.col("freight")).alias("freight_share"),
            (F.col("seller_state") == F.col("buyer_state")).cast("int").alias("same_state"),
        )
    )


def _classifier(numeric, categorical, label: str, seed: int = 7) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=list(numeric) + [f"{c}_oh" for c in categorical], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=60, maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


def _prepare(df: DataFrame, numeric, categorical) -> DataFrame:
    """Numeric nulls become -1 (below every real value, so a tree can split
    them off); categorical nulls become an explicit 'none' level."""
    return df.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_{c}") for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"_{c}") for c in categorical],
    )


def spread(rows: DataFrame, rows_per_task: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` over as many tasks as their number needs, at least those they have."""
    needed = math.ceil(rows.count() / rows_per_task)
    return rows.repartition(needed) if needed > rows.rdd.getNumPartitions() else rows


def fit_and_score(
    rows: DataFrame, label: str, numeric, categorical, cutoff: str = CUTOFF
) -> DataFrame:
    """Fit on rows purchased before ``cutoff`` and return the later rows
    with ``probability`` of the positive class in column ``_p``."""
    prepared = _prepare(rows, numeric, categorical).withColumn("_y", F.col(label).cast("double"))
    # Fitting passes over the rows several times; cut the lineage once so the
    # cleaning and joins behind them run only once.
    shared_folder(rows.sparkSession)
    prepared = prepared.checkpoint(eager=True)
    before = F.col("purchased_at") < F.lit(cutoff).cast("timestamp_ntz")
    train, test = prepared.where(before), prepared.where(~before)
    model = _classifier([f"_{c}" for c in numeric], [f"_{c}" for c in categorical], "_y").fit(spread(train))
    return model.transform(test).withColumn("_p", vector_to_array("probability")[1])


def late_delivery_model(features: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Scored orders (delivered, both dates parsed, bought on or after the
    cut-off): order_id, late (delivered after the estimate), p_late."""
    labelled = features.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("delivered_at").isNotNull()
        & F.col("estimated_at").isNotNull()
        & F.col("purchased_at").isNotNull()
    ).withColumn("late", F.col("delivered_at") > F.col("estimated_at"))
    scored = fit_and_score(labelled, "late", PURCHASE_NUMERIC, CATEGORICAL, cutoff)
    return scored.select("order_id", "late", F.col("_p").alias("p_late"))


REVIEW_NUMERIC = PURCHASE_NUMERIC + ("delivery_days", "days_late", "delivered")
REVIEW_CATEGORICAL = CATEGORICAL + ("order_status",)


def review_score_model(features: DataFrame, reviews: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Scored reviews (score 1 to 5, order bought on or after the cut-off):
    review_id, order_id, poor (score at most 2), p_poor.  Features are the
    order's facts and delivery times, never the review itself."""
    delivered = features.select(
        "*",
        _days("purchased_at", "delivered_at").alias("delivery_days"),
        _days("estimated_at", "delivered_at").alias("days_late"),
        F.col("delivered_at").isNotNull().cast("int").alias("delivered"),
    )
    rows = (
        reviews.where(F.col("review_score").between(1, 5))
        .select("review_id", "order_id", (F.col("review_score") <= 2).alias("poor"))
        .join(delivered.where(F.col("purchased_at").isNotNull()), "order_id")
    )
    scored = fit_and_score(rows, "poor", REVIEW_NUMERIC, REVIEW_CATEGORICAL, cutoff)
    return scored.select("review_id", "order_id", "poor", F.col("_p").alias("p_poor"))
