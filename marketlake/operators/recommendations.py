"""Products that a person has not looked at yet but may well like.

What people did with products is factorised into a short vector per person and per
product, whose product is the score.  Any action counts as interest; those nearer to
a purchase count as surer.  Products are scored in blocks of bounded size, which all
tasks share, and each person's best of every block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import trimmed
from marketlake.sources.tables import shared_folder

CUTOFF = "2023-07-01 00:00:00"
PERSON, PRODUCT = "customer_unique_id", "product_id"
#: How much an action tells, beside 1 for any other.
CERTAINTY = {"cart": 2.0, "buy": 3.0}
#: Weight of seen against unseen products, and the penalty on long vectors.
ALPHA, REGULARISATION = 3.0, 0.05
#: Products scored at once; with 32 numbers each, a block takes 6.4 MB.
BLOCK = 50_000
NUMBERING_PARTS = 1024


def numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 0 without gaps.  Only the
    sizes of the parts are added up in one place."""
    part = F.pmod(F.xxhash64(column), F.lit(NUMBERING_PARTS)).alias("part")
    values = df.select(column, part).distinct()
    sizes = values.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return values.withColumn("place", place).join(sizes.select("part", before.alias("before")), "part").select(
        column, (F.col("before") + F.col("place")).cast("int").alias(number)
    )


def recommend(site_events: DataFrame, cutoff: str = CUTOFF, k: int = 10, rank: int = 32, block: int = BLOCK) -> DataFrame:
    """``k`` products for each person with an event before ``cutoff``, learnt from
    events before it only; in_cart tells whether the person put one in the cart
    later."""
    shared_folder(site_events.sparkSession)
    known = site_events.where(f"{PERSON} is not null and {PRODUCT} is not null").distinct()
    known = known.withColumn("action", F.lower(trimmed(F.col("action"))))
    is_early = F.col("happened_at") < F.lit(cutoff).cast("timestamp_ntz")
    early = known.where(is_early)
    certainty = F.lit(1.0)
    for action, weight in CERTAINTY.items():
        certainty = F.when(F.col("action") == action, weight).otherwise(certainty)
    people, products = numbered(early, PERSON, "person").checkpoint(), numbered(early, PRODUCT, "product").checkpoint()
    interest = (
        early.groupBy(PERSON, PRODUCT)
        .agg(F.sum(certainty).alias("interest"))
        .join(people, PERSON)
        .join(products, PRODUCT)
        .select("person", "product", F.log1p("interest").cast("float").alias("interest"))
        .checkpoint()
    )
    best = _best_unseen(interest, products.count(), k, rank, block)
    carts = known.where(~is_early & (F.col("action") == "cart")).select(PERSON, PRODUCT).distinct()
    return (
        best.join(people, "person")
        .join(products, "product")
        .join(carts.withColumn("in_cart", F.lit(True)), [PERSON, PRODUCT], "left")
        .select(PERSON, "rank", PRODUCT, "score", F.coalesce("in_cart", F.lit(False)).alias("in_cart"))
    )


def _best_unseen(interest: DataFrame, products: int, k: int, rank: int, block: int) -> DataFrame:
    """(person, rank, product, score) of the ``k`` best products without interest."""
    kind = "person int, product int, score double"
    if not products:
        return interest.sparkSession.createDataFrame([], f"{kind}, rank long")
    model = ALS(
        userCol="person", itemCol="product", ratingCol="interest", rank=rank, implicitPrefs=True, alpha=ALPHA, regParam=REGULARISATION, seed=7
    ).fit(interest)
    seen = interest.groupBy("person").agg(F.collect_list("product").alias("seen"))
    people = model.userFactors.withColumnRenamed("id", "person").join(seen, "person").checkpoint()
    best = None
    for start in range(0, products, block):
        rows = model.itemFactors.where(F.col("id").between(start, start + block - 1)).orderBy("id").toPandas()
        found = people.mapInPandas(_scorer(rows["id"].to_numpy(), np.stack(rows["features"]).astype("float32"), k), kind)
        best = found if best is None else best.union(found)
    by_score = Window.partitionBy("person").orderBy(F.desc("score"), "product")
    return best.withColumn("rank", F.row_number().over(by_score).cast("long")).where(F.col("rank") <= k)


def _scorer(ids: np.ndarray, factors: np.ndarray, k: int):
    """Scores batches of people against one block of products."""

    def score(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                people = batch.iloc[start : start + 256]
                scores = np.stack(people["features"]).astype("float32") @ factors.T
                for row, seen in zip(scores, people["seen"]):
                    row[np.isin(ids, seen)] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k] if len(ids) <= k else np.argpartition(-scores, k - 1, axis=1)[:, :k]
                rows = pd.DataFrame({
                    "person": np.repeat(people["person"].to_numpy(), top.shape[1]),
                    "product": ids[top].ravel(),
                    "score": np.take_along_axis(scores, top, axis=1).ravel().astype("float64"),
                })
                yield rows[np.isfinite(rows["score"])]

    return score
