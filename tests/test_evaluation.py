"""Ranking and threshold metrics against known answers and brute force."""

import random

import pytest

from riskloom.operators import evaluation

TIED = [(0.1, 0), (0.2, 1), (0.35, 1), (0.4, 0), (0.8, 1), (0.8, 0)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "fraud_probability double, is_fraud int")


@pytest.mark.parametrize("ranges", [1, 3])
def test_known_answer_with_tie(spark, ranges):
    r = evaluation.ranking_metrics(_df(spark, TIED), ranges=ranges).first()
    assert r["roc_auc"] == pytest.approx(0.5)
    assert r["average_precision"] == pytest.approx(0.533333, abs=1e-6)


def _brute(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        at = [y for t, y in rows if t >= s]
        here = sum(1 for t, y in rows if t == s and y == 1)
        ap += here / len(pos) * sum(at) / len(at)
    return auc, ap


def test_against_brute_force(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(400)]
    auc, ap = _brute(rows)
    r = evaluation.ranking_metrics(_df(spark, rows), ranges=5).first()
    assert r["roc_auc"] == pytest.approx(auc, abs=1e-9)
    assert r["average_precision"] == pytest.approx(ap, abs=1e-9)


def test_threshold_zero_denominators(spark):
    rows = evaluation.threshold_metrics(_df(spark, [(0.1, 0), (0.2, 0)])).collect()
    assert all(r["precision"] == 0.0 and r["recall"] == 0.0 for r in rows)
    assert all(r["true_positive"] + r["false_positive"] + r["false_negative"] + r["true_negative"] == 2 for r in rows)


def test_band_boundaries(spark):
    from pyspark.sql import functions as F

    from riskloom.functions.scoring import predicted_class, risk_band

    df = spark.createDataFrame([(0.30,), (0.3001,), (0.50,), (0.70,), (0.7001,)], "p double")
    got = [(r[0], r[1]) for r in df.select(risk_band(F.col("p")), predicted_class(F.col("p"), 0.5)).collect()]
    assert got == [("Low", 0), ("Medium", 0), ("Medium", 1), ("Medium", 1), ("High", 1)]
