"""Dataset profiling over the chronological split: counts, class balance,
missing features and drift. Every report is one or two global aggregates with
map-side partial aggregation; long-form rows come from ``inline`` over the
aggregate row, never from a driver loop over data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_wall_clock
from riskloom.operators.quantiles import exact_percentiles
from riskloom.schema import DEFAULT_CUTOFF, FEATURES
from riskloom.sources.sinks import cut_lineage

SPLITS = ["train", "evaluation"]


def split_column(event_ts: Column, cutoff: str = DEFAULT_CUTOFF) -> Column:
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return F.when(event_ts < cut, F.lit("train")).when(event_ts >= cut, F.lit("evaluation"))


def with_split(silver: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``event_ts`` (wall clock) and ``split`` ('train', 'evaluation' or null)."""
    if "event_ts" not in silver.columns:
        silver = silver.withColumn("event_ts", parse_wall_clock(F.col("event_time")))
    return silver.withColumn("split", split_column(F.col("event_ts"), cutoff))


def dataset_profile(split_rows: DataFrame) -> DataFrame:
    aggs = []
    for s in SPLITS:
        on = F.col("split") == s
        aggs += [
            F.count_if(on).alias(f"{s}_rows"),
            F.min(F.when(on, F.col("event_ts"))).alias(f"{s}_first"),
            F.max(F.when(on, F.col("event_ts"))).alias(f"{s}_last"),
            F.count_if(on & (F.col("is_fraud") == 1)).alias(f"{s}_fraud"),
            F.count_if(on & (F.col("is_fraud") == 0)).alias(f"{s}_non_fraud"),
        ]
    entries = [
        F.struct(
            F.lit(s).alias("split"),
            F.col(f"{s}_rows").alias("rows"),
            F.col(f"{s}_first").alias("first_event_time"),
            F.col(f"{s}_last").alias("last_event_time"),
            F.col(f"{s}_fraud").alias("fraud_rows"),
            F.col(f"{s}_non_fraud").alias("non_fraud_rows"),
            F.coalesce(F.try_divide(F.col(f"{s}_fraud").cast("double"), F.col(f"{s}_rows")), F.lit(0.0)).alias("fraud_rate"),
        )
        for s in SPLITS
    ]
    return split_rows.agg(*aggs).select(F.inline(F.array(*entries)))


def feature_null_counts(features: DataFrame) -> DataFrame:
    aggs = []
    for s in SPLITS:
        on = F.col("split") == s
        aggs.append(F.count_if(on).alias(f"{s}__rows"))
        for f in FEATURES:
            value = F.col(f).cast("double")
            aggs.append(F.count_if(on & (value.isNull() | F.isnan(value))).alias(f"{s}__{f}"))
    entries = [
        F.struct(F.lit(s).alias("split"), F.lit(f).alias("feature"),
                 F.col(f"{s}__{f}").alias("missing"), F.col(f"{s}__rows").alias("rows"))
        for s in SPLITS for f in FEATURES
    ]
    return features.agg(*aggs).select(F.inline(F.array(*entries)))


def class_weight(split_rows: DataFrame) -> DataFrame:
    counts = split_rows.agg(
        F.count_if((F.col("split") == "train") & (F.col("is_fraud") == 1)).alias("train_fraud"),
        F.count_if((F.col("split") == "train") & (F.col("is_fraud") == 0)).alias("train_non_fraud"),
        F.count_if((F.col("split") == "evaluation") & (F.col("is_fraud") == 1)).alias("evaluation_fraud"),
        F.count_if((F.col("split") == "evaluation") & (F.col("is_fraud") == 0)).alias("evaluation_non_fraud"),
    )
    return counts.select(
        "*",
        F.try_divide(F.col("train_non_fraud").cast("double"), F.col("train_fraud")).alias("scale_pos_weight"),
        ((F.col("train_fraud") > 0) & (F.col("train_non_fraud") > 0)
         & (F.col("evaluation_fraud") > 0) & (F.col("evaluation_non_fraud") > 0)).alias("both_classes"),
    )


def fraud_rate_drift(split_rows: DataFrame) -> DataFrame:
    rates = split_rows.agg(
        F.coalesce(F.avg(F.when(F.col("split") == "train", (F.col("is_fraud") == 1).cast("double"))), F.lit(0.0)).alias("train_fraud_rate"),
        F.coalesce(F.avg(F.when(F.col("split") == "evaluation", (F.col("is_fraud") == 1).cast("double"))), F.lit(0.0)).alias("evaluation_fraud_rate"),
    )
    return rates.withColumn("difference", F.col("evaluation_fraud_rate") - F.col("train_fraud_rate"))


def _long_form(features: DataFrame) -> DataFrame:
    """(split, feature, value) rows for non-null, non-NaN feature values."""
    stacked = features.where(F.col("split").isNotNull()).select(
        "split",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])),
    )
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def feature_drift(features: DataFrame) -> DataFrame:
    """The drift report with exact medians, which take two passes in bounded memory."""
    # Medians take several passes, so the features are computed once.
    values = _long_form(cut_lineage(features.select("split", *FEATURES)))
    medians = exact_percentiles(values, ["feature", "split"], "value", [0.5]).select(
        "feature", "split", F.col("p_0").alias("median"))
    moments = values.groupBy("feature", "split").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    return drift_report(moments.join(medians, ["feature", "split"], "left"))


def drift_report(stats: DataFrame) -> DataFrame:
    """Per feature: mean, median and sample standard deviation of both splits, and the percent
    change of the mean, from rows of ``feature, split, mean, median, std``."""
    wide = stats.groupBy("feature").agg(*[
        F.max(F.when(F.col("split") == s, F.col(c))).alias(f"{s}_{c}")
        for s in SPLITS for c in ("mean", "median", "std")
    ])
    order = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))
    every = stats.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    return (
        every.join(wide, "feature", "left")
        .select(
            "feature", "train_mean", "evaluation_mean", "train_median", "evaluation_median",
            "train_std", "evaluation_std",
            F.when(F.col("train_mean") != 0,
                   (F.col("evaluation_mean") - F.col("train_mean")) / F.col("train_mean") * 100.0).alias("mean_change_pct"),
        )
        .orderBy(order)
    )
