"""Calibrated chances and daily monitoring against plain Python on made-up scores."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskloom.plans import monitoring
from riskloom.schema import FEATURES


def _least_squares(rows):
    """The fitted chance per score: the greatest over starts of the least mean over ends around it."""
    scores = sorted({p for p, _ in rows})
    def mean(low, high):
        labels = [y for p, y in rows if low <= p <= high]
        return sum(labels) / len(labels)
    return {s: max(min(mean(low, high) for high in scores if high >= s) for low in scores if low <= s) for s in scores}


def test_each_run_is_watched_by_day(spark):
    features = [F.lit(0.0).alias(f) for f in FEATURES if f != "amt"]
    rows = [("t1", datetime(2024, 10, 1), "train", 0, 10.0), ("t2", datetime(2024, 10, 2), "train", 1, 30.0),
            ("a", datetime(2024, 11, 1, 1), "evaluation", 1, 10.0), ("b", datetime(2024, 11, 1, 23), "evaluation", 0, 20.0),
            ("c", datetime(2024, 11, 2), "evaluation", 1, 60.0)]
    transactions = spark.createDataFrame(rows, "event_id string, event_ts timestamp_ntz, split string, is_fraud int, amt double") \
        .select("event_id", "event_ts", "split", "is_fraud", "amt", *features)
    scores = spark.createDataFrame(
        [("r1", "a", 0.9, 0.5), ("r1", "b", 0.5, 0.5), ("r1", "c", 0.1, 0.5), ("r2", "b", 0.5, 0.6), ("r2", "gone", 0.9, 0.6)],
        "model_run_id string, event_id string, fraud_probability double, model_threshold double")
    found = {(r.model_run_id, r.transaction_date.day): r for r in monitoring.daily_monitoring(scores, transactions).collect()}
    assert {key: tuple(r)[2:8] for key, r in found.items()} == {
        ("r1", 1): (2, 2, 1, 1, 0.5, 1.0), ("r1", 2): (1, 0, 1, 0, 0.0, 0.0), ("r2", 1): (1, 0, 0, 0, 0.0, 0.0)}
    assert found["r1", 1].transaction_date == date(2024, 11, 1) and found["r1", 1].mean_probability == pytest.approx(0.7)
    assert found["r1", 1].feature_change_pct == [-25.0] + [None] * 10 and found["r1", 2].feature_change_pct[0] == 200.0
