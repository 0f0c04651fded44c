"""Card velocity, alert capacity, promotion review and lost transactions against plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators.quantiles import overall_percentiles
from riskloom.plans import decisions, ingest
from riskloom.schema import FEATURES


def test_capacity_policy_against_every_threshold(spark):
    rng = random.Random(8)
    rows = [(f"e{i}", rng.choice(["2024-11-01", "2024-11-02", None]), round(rng.random(), 2), int(rng.random() < 0.2), float(i)) for i in range(300)]
    scored = spark.createDataFrame(rows, "event_id string, day string, fraud_probability double, is_fraud int, amt double")
    for r in decisions.capacity_policy(scored, (0, 1, 5, 20, 1000)).collect():
        fits = [t for t in {x[2] for x in rows} if max(Counter(x[1] for x in rows if x[2] >= t).values()) <= r["capacity"]]
        threshold = min(fits, default=None)
        flagged = [x for x in rows if threshold is not None and x[2] >= threshold]
        assert (r["threshold"], r["flagged"]) == (threshold, len(flagged))
        assert r["busiest_day"] == max(Counter(x[1] for x in flagged).values(), default=0)
        assert (r["caught_frauds"], r["caught_value"]) == (sum(x[3] for x in flagged), sum(x[4] for x in flagged if x[3]))
        assert r["caught_frauds"] + r["missed_frauds"] == sum(x[3] for x in rows)


def test_promotion_review_compares_on_shared_events(spark):
    runs = spark.createDataFrame(
        [("a", "va", 0.5, "champion", FEATURES), ("b", "vb", 0.5, "challenger", FEATURES), ("c", "vc", 0.5, "retired", FEATURES[1:])],
        "run_id string, model_version string, threshold double, status string, features array<string>",
    ).withColumn("trained_at", F.current_timestamp())
    scores = [(1, "e1", "a", "va", 0.9), (2, "e2", "a", "va", 0.2), (3, "e3", "a", "va", 0.6),
              (4, "e1", "b", "vb", 0.1), (5, "e2", "b", "vb", 0.7), (5, "e2", "b", "vb", 0.7), (6, "e9", "b", "vb", float("nan"))]
    stored = spark.createDataFrame([(i, e, "t", r, v, p, 0.5) for i, e, r, v, p in scores],
                                   "score_id long, event_id string, trans_num string, model_run_id string, model_version string, "
                                   "fraud_probability double, model_threshold double").withColumn("scored_at", F.lit("2024-01-01").cast("timestamp"))
    labels = spark.createDataFrame([("e1", 1), ("e2", 0), ("e3", 0)], "event_id string, is_fraud int")
    got = {r["run_id"]: r for r in decisions.promotion_review(runs, stored, labels).collect()}
    assert got["a"]["checks_pass"] and (got["a"]["compared_events"], got["a"]["precision"], got["a"]["roc_auc"]) == (3, 0.5, 1.0)
    b = got["b"]
    assert (b["stamps_match"], b["scores_valid"], b["compared_events"], b["compared_frauds"]) == (True, False, 2, 1)
    assert (b["roc_auc"], b["champion_roc_auc"], b["precision"], b["champion_precision"]) == (0.0, 1.0, 0.0, 1.0)
    assert (got["c"]["features_match"], got["c"]["compared_events"], got["c"]["roc_auc"]) == (False, 0, None)
    none = decisions.promotion_review(runs.where("run_id <> 'a'"), stored, labels).collect()
    assert all(r["compared_events"] == 0 and r["recall"] is None for r in none)


def test_lost_transactions_have_no_accepted_row(spark, data_dir):
    root = f"{data_dir}/odd"
    rejected, accepted = defaultdict(list), {r[0] for r in ingest.silver(spark, root).select("trans_num").collect()}
    for r in ingest.gate_quarantine(spark, root).collect():
        if r["trans_num"]:
            rejected[r["trans_num"]].append(r)
    got = {r["trans_num"]: r for r in ingest.lost_transactions(spark, root).collect()}
    assert got and set(got) == set(rejected) - accepted
    for number, r in got.items():
        assert r["attempts"] == len(rejected[number])
        assert r["reasons"] == sorted({x["quarantine_reason"] for x in rejected[number]})


def test_percentiles_of_a_column(spark):
    values = [1.0, 2.0, 2.0, 5.0, 9.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert overall_percentiles(df, "v", [0.0, 0.5, 0.9, 1.0]).first() == (1.0, 2.0, pytest.approx(7.4), 9.0)
    assert overall_percentiles(df.limit(0), "v", [0.5]).first()[0] is None
