"""Decisions that stored scores support: an alert threshold that investigators can keep up
with, and which model run to promote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.parsing import is_finite, parse_wall_clock
from riskloom.operators import evaluation, keys
from riskloom.plans.ingest import silver
from riskloom.plans.scores import evaluated, prior_scores
from riskloom.schema import FEATURES
from riskloom.sources.sinks import cut_lineage
from riskloom.sources.tables import read_table

CAPACITIES = (1, 10, 100, 1000)
SHARES = 64  # parts that one day's scores are ranked in before the day as a whole


def capacity_policy(scored: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Per daily capacity: the lowest threshold that never flags more rows on a day, and what it catches.

    ``scored`` has ``event_id``, ``day``, ``fraud_probability``, ``is_fraud`` and ``amt``. The
    row ranked just beyond the capacity on any day bars its score and all below it."""
    capacities = tuple(sorted(set(capacities)))
    highest = F.desc("fraud_probability")
    share = F.pmod(F.xxhash64("event_id"), F.lit(SHARES))
    ranked = scored.select("day", "fraud_probability", share.alias("share"))
    for parts in (["day", "share"], ["day"]):
        ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy(*parts).orderBy(highest))) \
            .where(F.col("place") <= capacities[-1] + 1)
    bars = dict(ranked.where(F.col("place").isin([c + 1 for c in capacities])).groupBy("place").agg(
        F.max("fraud_probability")).collect())  # one row per capacity

    p, fraud = F.col("fraud_probability"), F.col("is_fraud") == 1
    daily, total, rows = [], [], []
    for i, capacity in enumerate(capacities):
        bar = bars.get(capacity + 1)
        flagged = F.lit(True) if bar is None else p > F.lit(bar)
        measures = {
            "threshold": (F.min(F.when(flagged, p)), F.min),
            "flagged": (F.count_if(flagged), F.sum),
            "caught_frauds": (F.count_if(flagged & fraud), F.sum),
            "caught_value": (F.sum(F.when(flagged & fraud, F.col("amt"))), F.sum),
            "missed_frauds": (F.count_if(~flagged & fraud), F.sum),
            "missed_value": (F.sum(F.when(~flagged & fraud, F.col("amt"))), F.sum),
        }
        daily += [value.alias(f"{name}{i}") for name, (value, _) in measures.items()]
        total += [combine(f"{name}{i}").alias(f"{name}{i}") for name, (_, combine) in measures.items()]
        total.append(F.max(f"flagged{i}").alias(f"busiest_day{i}"))

        def field(name: str, kind: str):
            return F.coalesce(F.col(f"{name}{i}"), F.lit(0)).cast(kind).alias(name)

        rows.append(F.struct(
            F.lit(capacity).cast("bigint").alias("capacity"), F.col(f"threshold{i}").alias("threshold"),
            field("flagged", "bigint"), field("busiest_day", "bigint"), field("caught_frauds", "bigint"),
            field("caught_value", "double"), field("missed_frauds", "bigint"), field("missed_value", "double")))
    return scored.groupBy("day").agg(*daily).agg(*total).select(F.inline(F.array(*rows)))


def alert_capacity_policy(spark: SparkSession, root: str, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """The decision threshold that a team of each daily capacity can keep up with."""
    scored = evaluated(spark, root).select(
        "event_id", F.to_date(parse_wall_clock(F.col("event_time"))).alias("day"), "fraud_probability", "is_fraud", "amt")
    return capacity_policy(cut_lineage(scored), capacities)


def promotion_review(runs: DataFrame, scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Per recorded run: contract checks, and its metrics beside the champion's on shared events.

    ``scores`` are stored scores of any run, ``labels`` has one ``is_fraud`` per ``event_id``."""
    p = F.col("fraud_probability")
    valid = is_finite(p) & (p >= 0) & (p <= 1)
    scores = cut_lineage(scores.distinct())
    stamps = runs.select(F.col("run_id").alias("model_run_id"), F.col("model_version").alias("_version"), F.col("threshold").alias("_threshold"))
    stamped = F.coalesce((F.col("model_version") == F.col("_version"))
                         & (F.abs(F.col("model_threshold") - F.col("_threshold")) <= 1e-6), F.lit(False))
    checks = scores.join(stamps, "model_run_id").groupBy("model_run_id", "event_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_and(stamped).alias("_stamped"), F.bool_and(valid).alias("_valid"),
    ).groupBy("model_run_id").agg(
        F.bool_and("_stamped").alias("stamps_match"), F.bool_and(F.col("_valid") & (F.col("_n") == 1)).alias("scores_valid"))

    champion = runs.where("status = 'champion'").orderBy(F.desc("trained_at"), F.desc("run_id")).first()
    current = keys.latest_per_key(
        scores.where(valid).withColumn("_key", F.struct("model_run_id", "event_id")), "_key", ["scored_at", "score_id"])
    current = current.select(F.col("model_run_id").alias("run_id"), "event_id", "fraud_probability").join(labels, "event_id")
    current = cut_lineage(current.join(runs.select("run_id", "threshold"), "run_id"))
    best = current.where(F.col("run_id") == F.lit(champion["run_id"] if champion else None)).select(
        "event_id", F.col("fraud_probability").alias("_best"), F.col("threshold").alias("_best_threshold"))
    compared = cut_lineage(current.join(best, "event_id"))
    figures = compared.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("compared_events"), F.count_if(F.col("is_fraud") == 1).alias("compared_frauds"),
        *_precision_recall("fraud_probability", "threshold", ""), *_precision_recall("_best", "_best_threshold", "champion_"))
    for prefix, score in (("", "fraud_probability"), ("champion_", "_best")):
        figures = figures.join(evaluation.ranking_metrics(compared, score, by=("run_id",)).select(
            "run_id", F.col("roc_auc").alias(f"{prefix}roc_auc"), F.col("average_precision").alias(f"{prefix}average_precision")), "run_id")

    def known(name: str):
        return F.coalesce(F.col(name), F.lit(False))

    features_match = F.coalesce(F.col("features") == F.array(*[F.lit(f) for f in FEATURES]), F.lit(False))
    measures = ["roc_auc", "average_precision", "precision", "recall"]
    return runs.join(checks.withColumnRenamed("model_run_id", "run_id"), "run_id", "left").join(figures, "run_id", "left").select(
        "run_id", "status", features_match.alias("features_match"),
        known("stamps_match").alias("stamps_match"), known("scores_valid").alias("scores_valid"),
        (features_match & known("stamps_match") & known("scores_valid")).alias("checks_pass"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("compared_events", "compared_frauds")],
        *measures, *[f"champion_{m}" for m in measures])


def _precision_recall(score: str, threshold: str, prefix: str) -> list:
    flagged, fraud = F.col(score) >= F.col(threshold), F.col("is_fraud") == 1
    caught = F.count_if(flagged & fraud).cast("double")
    return [F.coalesce(F.try_divide(caught, F.count_if(of)), F.lit(0.0)).alias(prefix + name)
            for name, of in (("precision", flagged), ("recall", fraud))]


def model_promotion_review(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded model run: do its checks pass, and does it do better than the champion?"""
    return promotion_review(read_table(spark, root, "model_runs"), prior_scores(spark, root),
                            silver(spark, root).select("event_id", "is_fraud"))
