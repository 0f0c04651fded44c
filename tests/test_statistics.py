"""Statistics stored per day give the figures of any period."""

import random
from datetime import datetime
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from riskloom.operators import statistics
from riskloom.plans.features import feature_drift, feature_drift_approx
from riskloom.schema import FEATURES


def _features(spark, rows):
    others = [F.lit(3.0).alias(f) for f in FEATURES if f != "amt"]
    return spark.createDataFrame(rows, "event_ts timestamp_ntz, amt double").select("event_ts", "amt", *others)


def _rows(days, count, seed):
    rng = random.Random(seed)
    return [(datetime(2024, 3, rng.choice(days), rng.randrange(24)), rng.lognormvariate(3, 1)) for _ in range(count)]


def test_periods_add_up_over_days_late_rows_and_repeated_runs(spark, tmp_path):
    path = str(tmp_path / "statistics")
    assert statistics.read_statistics(spark, path).count() == 0
    first, late = _rows(range(1, 11), 20_000, 1), _rows(range(4, 14), 5_000, 2)
    odd = [(None, 5.0), (first[0][0], None), (first[0][0], float("nan"))]
    statistics.add_statistics(_features(spark, first + odd), path, 0)
    for _ in range(2):
        statistics.add_statistics(_features(spark, late), path, 1)
    day = F.dayofmonth("day")
    period = F.when(day <= 5, "start").when(day.between(8, 12), "end").when(day == 30, "never")
    found = {(r.feature, r.split): r for r in statistics.period_statistics(
        statistics.read_statistics(spark, path), period).collect()}
    assert len(found) == 2 * len(FEATURES)
    for split, low, high in (("start", 1, 5), ("end", 8, 12)):
        values = sorted(v for ts, v in first + late if low <= ts.day <= high)
        row = found["amt", split]
        assert row.mean == pytest.approx(fmean(values)) and row.std == pytest.approx(stdev(values))
        assert values[int(0.49 * len(values))] <= row.median <= values[int(0.51 * len(values))]
        same = found["month", split]
        assert (same.mean, same.median, same.std) == pytest.approx((3.0, 3.0, 0.0), abs=1e-12)


def test_a_single_value_has_no_deviation(spark):
    daily = statistics.daily_statistics(_features(spark, _rows([1], 1, 3)))
    row = statistics.period_statistics(daily, F.lit("all")).where("feature = 'amt'").first()
    assert row.std is None and row.median == row.mean


def test_stored_statistics_agree_with_the_exact_report(spark, data_dir):
    exact = {r.feature: r for r in feature_drift(spark, f"{data_dir}/sf0.001").collect()}
    stored = {r.feature: r for r in feature_drift_approx(spark, f"{data_dir}/sf0.001").collect()}
    assert list(stored) == list(exact) == FEATURES
    for feature, row in exact.items():
        for name in ("train_mean", "evaluation_mean", "train_std", "evaluation_std", "mean_change_pct"):
            assert stored[feature][name] == pytest.approx(row[name], rel=1e-9), (feature, name)
