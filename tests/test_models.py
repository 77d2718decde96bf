"""Models and forecasts: held-out accuracy, determinism and shape."""

from __future__ import annotations

import itertools
import random

import pandas as pd

from sublake import jobs
from sublake.operators import current, models, timeseries


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.4), round(rng.random(), 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, score double")
    pos = [s for label, s in rows if label == 1.0]
    neg = [s for label, s in rows if label == 0.0]
    exact = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert abs(models.roc_auc(df) - exact) < 1e-9


def test_churn_model_cross_fitted_auc_and_scores(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    raw = spark.read.parquet(f"{root}/raw_subscriptions.parquet")
    labels = spark.read.parquet(f"{root}/churn_labels.parquet")
    result = models.churn_model(raw, labels, model_path=f"{scratch}/model")
    assert result.labelled >= 1000
    assert result.cross_fitted_auc >= 0.68
    scores = result.scores.toPandas()
    assert scores["churn_probability"].between(0, 1).all()
    assert len(scores) == current.current_records(raw).count() == scores["uid"].nunique()
    saved = spark.read.text(f"{scratch}/model/features").collect()[0]["value"]
    assert "categorical" in saved


def test_churn_scores_are_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{root}/raw_subscriptions.parquet")
    labels = spark.read.parquet(f"{root}/churn_labels.parquet")
    a = models.churn_model(raw, labels).scores.toPandas().sort_values("uid").reset_index(drop=True)
    b = models.churn_model(raw, labels).scores.toPandas().sort_values("uid").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_segments_cover_every_current_subscription(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    seg = jobs.subscriber_segments(spark, root).toPandas()
    cur = current.current_records(spark.read.parquet(f"{root}/raw_subscriptions.parquet")).count()
    assert len(seg) == cur == seg["uid"].nunique()
    assert seg["segment"].between(0, 5).all()


def test_forecast_covers_the_next_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{root}/raw_subscriptions.parquet")
    last = timeseries.hourly_series(raw).agg({"hour_start": "max"}).collect()[0][0]
    fc = jobs.volume_forecast(spark, root).toPandas()
    assert len(fc) == 24
    hours = [pd.Timestamp(h) for h in fc["hour_start"]]
    assert hours == [pd.Timestamp(last) + pd.Timedelta(hours=i) for i in range(1, 25)]
    assert (fc["lower"] <= fc["forecast"]).all() and (fc["forecast"] <= fc["upper"]).all()
    assert (fc["forecast"] >= 0).all()
