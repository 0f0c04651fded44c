"""Features, the chronological split and the dataset reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import bad_features, with_features
from riskloom.operators import profiling, sampling, statistics
from riskloom.plans.ingest import SILVER_SQL, silver
from riskloom.schema import DEFAULT_CUTOFF, FEATURES
from riskloom.sources import sinks


def silver_features(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Silver rows with ``event_ts``, ``dob_ts``, the five derived features and ``split``."""
    return profiling.with_split(with_features(silver(spark, root)), cutoff)


def transaction_features(spark: SparkSession, root: str) -> DataFrame:
    """The eleven model features, in order, for every Silver transaction."""
    return with_features(silver(spark, root)).select("event_id", *FEATURES)


def unscorable_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions with a missing or non-finite feature, and which ones."""
    rows = with_features(silver(spark, root)).select("event_id", "ingest_path", bad_features().alias("bad_features"))
    return rows.where(F.size("bad_features") > 0)


def chronological_split(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each Silver transaction's side of the time cut (history for training, later for evaluation)."""
    return profiling.with_split(silver(spark, root), cutoff).select("event_id", "event_ts", "split", "ingest_path", "is_fraud")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_profile(chronological_split(spark, root))


def feature_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.feature_null_counts(silver_features(spark, root))


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_weight(chronological_split(spark, root))


def fraud_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    return profiling.fraud_rate_drift(chronological_split(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return profiling.feature_drift(silver_features(spark, root))


def feature_drift_approx(spark: SparkSession, root: str) -> DataFrame:
    """The drift report from statistics stored per day, with medians off by less than 1 % of the ranks.
    The cut falls on midnight, so every day is on one side of it."""
    path = sinks.work_folder(spark, "statistics")
    statistics.add_statistics(silver_features(spark, root), path, run=0)
    split = profiling.split_column(F.col("day").cast("timestamp_ntz"))
    return profiling.drift_report(statistics.period_statistics(statistics.read_statistics(spark, path), split))


def seeded_sample(spark: SparkSession, root: str, n: int = 100_000, seed: int = 42,
                  split: str | None = None) -> DataFrame:
    """An exact-size repeatable sample of Silver event IDs, optionally from one split."""
    rows = chronological_split(spark, root)
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return sampling.seeded_sample(rows.select("event_id"), "event_id", n, seed)


# ---- reference SQL (DuckDB) ----

_WALL = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$'"


def _sql_wall_clock(expr: str) -> str:
    date = f"regexp_extract({expr}, {_WALL}, 1)"
    time = f"regexp_extract({expr}, {_WALL}, 2)"
    return (f"(CASE WHEN regexp_matches({expr}, {_WALL}) THEN TRY_CAST({date} || ' ' || "
            f"(CASE WHEN {time} = '' THEN '00:00:00' ELSE {time} END) AS TIMESTAMP) END)")


# Silver with wall-clock times, derived features and the split.
SILVER_FEATURES_SQL = f"""
WITH s AS (SELECT *, {_sql_wall_clock('event_time')} AS event_ts, {_sql_wall_clock('dob')} AS dob_ts FROM ({SILVER_SQL})),
h AS (SELECT *, pow(sin(radians(merch_lat - lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2) AS hav FROM s)
SELECT *, CAST(hour(event_ts) AS INTEGER) AS transaction_hour, CAST(isodow(event_ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(event_ts) AS INTEGER) AS month,
       floor((epoch_us(event_ts) - epoch_us(dob_ts)) / 86400000000.0) / 365.25 AS customer_age,
       2 * 6371.0 * asin(sqrt(CASE WHEN hav < 0 THEN 0.0 WHEN hav > 1 THEN 1.0 ELSE hav END)) AS distance_km,
       CASE WHEN event_ts < TIMESTAMP '{DEFAULT_CUTOFF}' THEN 'train'
            WHEN event_ts >= TIMESTAMP '{DEFAULT_CUTOFF}' THEN 'evaluation' END AS split
FROM h
"""

TRANSACTION_FEATURES_SQL = f"SELECT event_id, {', '.join(FEATURES)} FROM ({SILVER_FEATURES_SQL})"

CHRONOLOGICAL_SPLIT_SQL = f"SELECT event_id, event_ts, split, ingest_path, is_fraud FROM ({SILVER_FEATURES_SQL})"

DATASET_PROFILE_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}), names AS (SELECT unnest(['train', 'evaluation']) AS split)
SELECT names.split, CAST(count(s.split) AS BIGINT) AS rows, min(event_ts) AS first_event_time, max(event_ts) AS last_event_time,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_rows,
       CAST(count(*) FILTER (WHERE is_fraud = 0) AS BIGINT) AS non_fraud_rows,
       coalesce(count(*) FILTER (WHERE is_fraud = 1) / nullif(count(s.split), 0), 0) AS fraud_rate
FROM names LEFT JOIN s ON s.split = names.split GROUP BY names.split
"""

CLASS_WEIGHT_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}),
c AS (SELECT CAST(count(*) FILTER (WHERE split = 'train' AND is_fraud = 1) AS BIGINT) AS train_fraud,
             CAST(count(*) FILTER (WHERE split = 'train' AND is_fraud = 0) AS BIGINT) AS train_non_fraud,
             CAST(count(*) FILTER (WHERE split = 'evaluation' AND is_fraud = 1) AS BIGINT) AS evaluation_fraud,
             CAST(count(*) FILTER (WHERE split = 'evaluation' AND is_fraud = 0) AS BIGINT) AS evaluation_non_fraud FROM s)
SELECT *, train_non_fraud / nullif(train_fraud, 0) AS scale_pos_weight,
       train_fraud > 0 AND train_non_fraud > 0 AND evaluation_fraud > 0 AND evaluation_non_fraud > 0 AS both_classes
FROM c
"""

FRAUD_RATE_DRIFT_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}),
r AS (SELECT coalesce(avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train'), 0) AS train_fraud_rate,
             coalesce(avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'evaluation'), 0) AS evaluation_fraud_rate FROM s)
SELECT train_fraud_rate, evaluation_fraud_rate, evaluation_fraud_rate - train_fraud_rate AS difference FROM r
"""

_LONG_SQL = " UNION ALL ".join(
    f"SELECT split, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM f" for f in FEATURES
)

FEATURE_NULL_COUNTS_SQL = f"""
WITH f AS ({SILVER_FEATURES_SQL}), l AS ({_LONG_SQL})
SELECT split, feature, CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows
FROM l WHERE split IS NOT NULL GROUP BY split, feature
"""

FEATURE_DRIFT_SQL = f"""
WITH f AS ({SILVER_FEATURES_SQL}), l AS (SELECT * FROM ({_LONG_SQL}) WHERE split IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
g AS (SELECT feature, split, avg(value) AS mean, median(value) AS med, stddev_samp(value) AS std FROM l GROUP BY feature, split),
w AS (SELECT feature,
        max(mean) FILTER (WHERE split = 'train') AS train_mean, max(mean) FILTER (WHERE split = 'evaluation') AS evaluation_mean,
        max(med) FILTER (WHERE split = 'train') AS train_median, max(med) FILTER (WHERE split = 'evaluation') AS evaluation_median,
        max(std) FILTER (WHERE split = 'train') AS train_std, max(std) FILTER (WHERE split = 'evaluation') AS evaluation_std
      FROM g GROUP BY feature)
SELECT feature, train_mean, evaluation_mean, train_median, evaluation_median, train_std, evaluation_std,
       CASE WHEN train_mean <> 0 THEN (evaluation_mean - train_mean) / train_mean * 100 END AS mean_change_pct
FROM w
"""

UNSCORABLE_ROWS_SQL = f"""
WITH f AS ({SILVER_FEATURES_SQL})
SELECT event_id, ingest_path, bad AS bad_features FROM (
  SELECT event_id, ingest_path, list_filter([{', '.join(
      f"CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) OR isinf(CAST({f} AS DOUBLE)) THEN '{f}' END" for f in FEATURES)}],
      lambda x: x IS NOT NULL) AS bad FROM f)
WHERE len(bad) > 0
"""
