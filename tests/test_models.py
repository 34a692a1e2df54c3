"""The models, evaluated on held-out orders: every order bought on or after
the cut-off is scored by a model fitted only on earlier orders."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake.functions.timestamps import parse_timestamp
from marketlake.operators import models
from marketlake.plans import analytics


def _auc(df, label, score):
    scored = df.withColumn("_l", F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_l").evaluate(scored)


@pytest.mark.parametrize(
    "name,label,score,floor",
    [("late_delivery_model", "late", "p_late", 0.75), ("review_score_model", "poor", "p_poor", 0.58)],
)
def test_held_out_auc(spark, data_dir, name, label, score, floor):
    root = os.path.join(data_dir, "sf0.1")
    df = getattr(analytics, name)(spark, root).cache()
    assert df.count() >= 1000
    bounds = df.agg(F.min(score), F.max(score)).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert _auc(df, label, score) >= floor
    keys = ["order_id"] if name == "late_delivery_model" else ["review_id", "order_id"]
    assert df.select(*keys).distinct().count() == df.count()


def test_training_rows_are_spread_over_tasks(spark):
    rows = spark.range(1000).repartition(2)
    assert models.spread(rows, rows_per_task=600).rdd.getNumPartitions() == 2
    sizes = models.spread(rows, rows_per_task=100).rdd.glom().map(len).collect()
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) <= 120


def test_purchase_times_are_parsed_without_regular_replacement(spark):
    texts = ["20230701 101112", "2023-07-01 10:11:12", "20230231 000000", "20230701 101112\n", "20230701101112", "", None]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").cast("string"))
    assert [r[0] for r in parsed.collect()] == ["2023-07-01 10:11:12"] * 2 + [None] * 5
    assert "regexp_replace" not in parsed._jdf.queryExecution().toString()
