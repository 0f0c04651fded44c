"""How models do in production, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import all_features_finite
from riskloom.functions.parsing import is_finite
from riskloom.functions.scoring import predicted_class
from riskloom.operators import keys
from riskloom.plans.features import silver_features
from riskloom.plans.scores import prior_scores
from riskloom.schema import FEATURES
from riskloom.sources.sinks import cut_lineage


def daily_monitoring(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per run and day: alerts, false alarms, precision, recall, and how far each feature's mean is
    from that in training, in percent.

    ``scores`` has one row per ``model_run_id`` and ``event_id``; ``transactions`` are scorable
    rows with features, ``event_ts`` and ``split``."""
    training = transactions.where("split = 'train'").agg(F.array(*[F.avg(f) for f in FEATURES]).alias("training"))
    flagged, fraud = F.col("flag") == 1, F.col("is_fraud") == 1

    def share(part: Column, of: Column) -> Column:
        return F.coalesce(F.try_divide(F.count_if(part).cast("double"), F.count_if(of)), F.lit(0.0))

    days = scores.withColumn("flag", predicted_class(F.col("fraud_probability"), F.col("model_threshold"))).join(transactions, "event_id") \
        .groupBy("model_run_id", F.to_date("event_ts").alias("transaction_date")).agg(
            F.count(F.lit(1)).alias("scored"), F.count_if(flagged).alias("flagged"), F.count_if(fraud).alias("frauds"),
            F.count_if(flagged & (F.col("is_fraud") == 0)).alias("false_positives"),
            share(flagged & fraud, flagged).alias("precision"), share(flagged & fraud, fraud).alias("recall"),
            F.avg("fraud_probability").alias("mean_probability"), F.array(*[F.avg(f) for f in FEATURES]).alias("means"))
    change = F.zip_with("means", "training", lambda mean, usual: F.when(usual != 0, (mean - usual) / usual * 100))
    return days.crossJoin(F.broadcast(training)).withColumn("feature_change_pct", change).drop("means", "training")  # one row


def model_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Every stored scoring run day by day, so that decay is noticed early."""
    p = F.col("fraud_probability")
    scores = prior_scores(spark, root).where(is_finite(p) & (p >= 0) & (p <= 1))
    latest = keys.latest_per_key(scores.withColumn("_key", F.struct("model_run_id", "event_id")), "_key", ["scored_at", "score_id"])
    transactions = silver_features(spark, root).where(all_features_finite()).select("event_id", "event_ts", "split", "is_fraud", *FEATURES)
    return daily_monitoring(latest.select("model_run_id", "event_id", "fraud_probability", "model_threshold"), cut_lineage(transactions))
