"""Reports over stored scores: labels and bands, evaluation against the fraud
labels in Silver, and contract checks of stored scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.parsing import is_finite, parse_wall_clock
from riskloom.functions.scoring import predicted_class, risk_band
from riskloom.operators import evaluation, keys, requests
from riskloom.plans.ingest import SILVER_SQL, silver
from riskloom.schema import (
    ANALYSIS_THRESHOLDS,
    DEFAULT_CHALLENGER_RUN,
    DEFAULT_SCORE_RUN,
    DEFAULT_THRESHOLD,
    FEATURES,
)
from riskloom.sources.sinks import work_folder, write_bucketed
from riskloom.sources.tables import read_table

SCORE_COLUMNS = ["score_id", "event_id", "trans_num", "model_run_id", "model_version",
                 "fraud_probability", "model_threshold", "scored_at"]


def prior_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prior_scores").select(*SCORE_COLUMNS)


def run_scores(spark: SparkSession, root: str, run: str = DEFAULT_SCORE_RUN, valid_only: bool = True) -> DataFrame:
    """One stored score per event of ``run``: the latest, then the highest id.
    ``valid_only`` keeps only finite probabilities within [0, 1]."""
    rows = prior_scores(spark, root).where(F.col("model_run_id") == run)
    if valid_only:
        p = F.col("fraud_probability")
        rows = rows.where(is_finite(p) & (p >= 0) & (p <= 1))
    return keys.latest_per_key(rows, "event_id", ["scored_at", "score_id"])


def risk_band_labels(spark: SparkSession, root: str, run: str = DEFAULT_SCORE_RUN,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Predicted class at ``threshold`` and risk band for each stored probability."""
    p = F.col("fraud_probability")
    return run_scores(spark, root, run).select(
        "event_id", "fraud_probability",
        predicted_class(p, threshold).alias("predicted_fraud"),
        risk_band(p).alias("risk_band"),
        F.lit(float(threshold)).alias("model_threshold"),
    )


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per risk band and per predicted class: each row is stacked under both
    dimensions and counted by one aggregate."""
    labels = risk_band_labels(spark, root)
    stacked = labels.select(F.inline(F.array(
        F.struct(F.lit("risk_band").alias("dimension"), F.col("risk_band").alias("value")),
        F.struct(F.lit("predicted_fraud").alias("dimension"), F.col("predicted_fraud").cast("string").alias("value")),
    )))
    return stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))


def evaluated(spark: SparkSession, root: str, run: str = DEFAULT_SCORE_RUN) -> DataFrame:
    """Stored scores of ``run`` joined one-to-one to their Silver rows (for the labels)."""
    labels = risk_band_labels(spark, root, run)
    context = silver(spark, root).select(
        "event_id", "is_fraud", "event_time", "trans_num", "merchant", "category", "amt", "state")
    return labels.join(context, "event_id")


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_metrics(evaluated(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.ranking_metrics(evaluated(spark, root)).select("roc_auc", "positives", "negatives")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.ranking_metrics(evaluated(spark, root)).select("average_precision", "positives")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.classification_report(evaluated(spark, root))


def threshold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per evaluated transaction: time, label, probability and the class at each threshold."""
    p = F.col("fraud_probability")
    return evaluated(spark, root).select(
        "event_id",
        parse_wall_clock(F.col("event_time")).alias("event_time"),
        F.col("is_fraud").alias("y_true"),
        "fraud_probability",
        *[predicted_class(p, t).alias(f"prediction_at_{int(round(t * 100)):03d}") for t in ANALYSIS_THRESHOLDS],
    )


def classifier_metrics(scored: DataFrame, score: str = "fraud_probability", label: str = "is_fraud") -> DataFrame:
    """The Gold classifier table: an overall row at 0.50 and one analysis row per threshold."""
    per_threshold = evaluation.threshold_metrics(scored, score, label)
    ranking = evaluation.ranking_metrics(scored, score, label).select(
        "roc_auc", F.col("average_precision").alias("pr_auc"))
    kinds = scored.sparkSession.createDataFrame(
        [("overall", DEFAULT_THRESHOLD)] + [("threshold_analysis", t) for t in ANALYSIS_THRESHOLDS],
        "metric_type string, threshold double",
    )
    # Both sides are tiny (four and one rows), so the broadcasts are bounded.
    return kinds.join(F.broadcast(per_threshold), "threshold").crossJoin(F.broadcast(ranking)).select(
        "metric_type", "threshold", "roc_auc", "pr_auc", "precision", "recall",
        "true_positive", "false_positive", "false_negative", "true_negative",
    )


def gold_classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    return classifier_metrics(evaluated(spark, root))


def vw_classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The report view: threshold-analysis rows in threshold order."""
    view = gold_classifier_metrics(spark, root).where(F.col("metric_type") == "threshold_analysis").orderBy("threshold")
    view.createOrReplaceTempView("vw_classifier_metrics")
    return view


def top_risk_transactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-probability evaluated transactions, ties by event ID."""
    order = [F.col("fraud_probability").desc(), F.col("event_id").asc()]
    top = evaluated(spark, root).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "event_id", "trans_num", parse_wall_clock(F.col("event_time")).alias("event_time"),
        "merchant", "category", "amt", "state", "is_fraud", "fraud_probability",
    )


def request_validate(spark: SparkSession, root: str) -> DataFrame:
    """Check every scoring request against the request contract, listing all failing fields."""
    return requests.request_validation(read_table(spark, root, "scoring_requests"))


# ---- contract checks of stored runs ----

def stored_score_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run: unique event keys and valid probabilities."""
    scores = prior_scores(spark, root)
    p = F.col("fraud_probability")
    bad = ~(is_finite(p) & (p >= 0) & (p <= 1))
    per_event = scores.groupBy("model_run_id", "event_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(bad).alias("_bad"))
    per_run = per_event.groupBy("model_run_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_if(F.col("event_id").isNotNull()).alias("distinct_events"),
        F.count_if(F.col("_n") > 1).alias("repeated_events"),
        F.sum("_bad").cast("bigint").alias("bad_probability"),
    )
    thresholds = scores.groupBy("model_run_id").agg(
        F.sort_array(F.collect_set("model_threshold")).alias("thresholds"))
    return per_run.join(thresholds, "model_run_id").select(
        "model_run_id", "rows", "distinct_events", "repeated_events", "bad_probability", "thresholds",
        ((F.col("repeated_events") == 0) & (F.col("bad_probability") == 0)).alias("passes"),
    )


def _reconcile_side(scores: DataFrame, run: str) -> DataFrame:
    side = scores.where(F.col("model_run_id") == run)
    keyed = keys.latest_per_key(side.where(F.col("trans_num").isNotNull()), "trans_num", ["scored_at", "score_id"])
    unkeyed = side.where(F.col("trans_num").isNull()).dropDuplicates(["score_id"])
    return keyed.unionByName(unkeyed)


def score_reconcile(spark: SparkSession, root: str, run_a: str = DEFAULT_SCORE_RUN,
                    run_b: str = DEFAULT_CHALLENGER_RUN) -> DataFrame:
    """Compare two stored runs transaction by transaction."""
    scores = prior_scores(spark, root)

    def side(run: str, tag: str) -> DataFrame:
        return _reconcile_side(scores, run).select(
            F.col("trans_num").alias("_k"), F.lit(True).alias(f"in_{tag}"),
            F.col("fraud_probability").alias(f"p_{tag}"), F.col("model_threshold").alias(f"t_{tag}"))

    a, b = side(run_a, "a"), side(run_b, "b")
    keyed = F.col("_k").isNotNull()
    pairs = a.where(keyed).join(b.where(keyed), "_k", "full_outer")
    for alone in (a, b):  # rows without a key match nothing, so they needn't meet
        pairs = pairs.unionByName(alone.where(~keyed), allowMissingColumns=True)
    matched = F.col("in_a") & F.col("in_b") & F.col("_k").isNotNull()
    valid = matched & is_finite(F.col("p_a")) & is_finite(F.col("p_b"))
    diff = F.abs(F.col("p_a") - F.col("p_b"))
    return pairs.agg(
        F.count_if(F.coalesce(F.col("in_a"), F.lit(False))).alias("a_rows"),
        F.count_if(F.coalesce(F.col("in_b"), F.lit(False))).alias("b_rows"),
        F.count_if(F.coalesce(matched, F.lit(False))).alias("matched"),
        F.count_if(F.coalesce(matched, F.lit(False)) & ~valid).alias("invalid_pairs"),
        F.max(F.when(valid, diff)).alias("max_abs_diff"),
        F.avg(F.when(valid, diff)).alias("mean_abs_diff"),
        F.count_if(valid & (diff <= 1e-6)).alias("within_1e6"),
        F.count_if(valid & ((F.col("p_a") >= F.col("t_a")) != (F.col("p_b") >= F.col("t_b")))).alias("class_disagreements"),
        F.count_if(valid & (risk_band(F.col("p_a")) != risk_band(F.col("p_b")))).alias("band_disagreements"),
    ).select(
        "a_rows", "b_rows", "matched",
        (F.col("a_rows") - F.col("matched")).alias("only_a"),
        (F.col("b_rows") - F.col("matched")).alias("only_b"),
        "invalid_pairs", "max_abs_diff", "mean_abs_diff", "within_1e6", "class_disagreements", "band_disagreements",
    )


def by_event(rows: DataFrame) -> DataFrame:
    """``rows`` stored in buckets of ``event_id``: tables stored this way are joined on it without a shuffle."""
    spark = rows.sparkSession
    return write_bucketed(rows, work_folder(spark, "by_event"), ["event_id"], int(spark.conf.get("spark.sql.shuffle.partitions")))


def matched_events(silver_rows: DataFrame, gold: DataFrame) -> DataFrame:
    """Counts of the one-to-one join of Silver and Gold on ``event_id``, and of what it leaves on each side."""
    sides = silver_rows.select("event_id", F.lit(True).alias("_s")).join(
        gold.select("event_id", F.lit(True).alias("_g")), "event_id", "full_outer")
    in_silver, in_gold = F.col("_s").isNotNull(), F.col("_g").isNotNull()
    return sides.agg(
        F.count_if(in_silver).alias("silver_rows"), F.count_if(in_gold).alias("gold_rows"),
        F.count_if(in_silver & in_gold).alias("matched"), F.count_if(~in_silver).alias("gold_only"),
        F.count_if(~in_gold).alias("silver_only"))


def silver_gold_join(spark: SparkSession, root: str, run: str = DEFAULT_SCORE_RUN) -> DataFrame:
    """Matched and unmatched counts of the one-to-one Silver/Gold join on event ID."""
    gold = run_scores(spark, root, run, valid_only=False).select("event_id", "fraud_probability")
    return matched_events(by_event(silver(spark, root).select("event_id")), by_event(gold))


SILVER_REQUIRED = ["event_id", "event_time", "dob", "amt", "city_pop", "lat", "long", "merch_lat", "merch_long", "trans_num"]
SCORES_REQUIRED = ["event_id", "fraud_probability", "model_threshold", "model_version"]


def key_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns and key uniqueness of Silver and of each stored scoring run."""
    base = silver(spark, root)
    scores = read_table(spark, root, "prior_scores")
    sides = base.select(F.lit("silver").alias("side"), "event_id").unionByName(
        scores.select(F.concat(F.lit("scores:"), F.col("model_run_id")).alias("side"), "event_id"))
    profile = keys.key_profile(sides, "side", "event_id")
    missing = F.when(F.col("side") == "silver", keys.missing_columns(base, SILVER_REQUIRED)).otherwise(
        keys.missing_columns(scores, SCORES_REQUIRED))
    return profile.select(
        "side", "rows", "null_keys", "distinct_keys", "repeated_keys", missing.alias("missing_columns"),
    ).withColumn(
        "passes", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0) & (F.size("missing_columns") == 0))


def model_run_check(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded run's feature list against the scoring contract."""
    expected = F.array(*[F.lit(f) for f in FEATURES])
    runs = read_table(spark, root, "model_runs")
    match = F.coalesce(F.col("features") == expected, F.lit(False))
    return runs.select(
        "run_id", "model_version",
        match.alias("features_match"),
        keys.list_difference(expected, F.coalesce(F.col("features"), F.array().cast("array<string>"))).alias("missing_features"),
        keys.list_difference(F.coalesce(F.col("features"), F.array().cast("array<string>")), expected).alias("extra_features"),
        (F.coalesce(F.sort_array("features") == F.sort_array(expected), F.lit(False)) & ~match).alias("order_differs"),
        match.alias("pinnable"),
    )


# ---- reference SQL (DuckDB) ----

# Some NaN bit patterns escape isnan() in DuckDB, so the text form is checked too.
_FINITE = ("(fraud_probability IS NOT NULL AND NOT isnan(fraud_probability) AND NOT isinf(fraud_probability)"
           " AND lower(CAST(fraud_probability AS VARCHAR)) NOT LIKE '%nan%')")

RUN_SCORES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM prior_scores WHERE model_run_id = '{DEFAULT_SCORE_RUN}' AND {_FINITE}
    AND fraud_probability BETWEEN 0 AND 1) WHERE rn = 1
"""

RISK_BAND_LABELS_SQL = f"""
SELECT event_id, fraud_probability, CAST(fraud_probability >= 0.5 AS INTEGER) AS predicted_fraud,
       CASE WHEN fraud_probability <= 0.3 THEN 'Low' WHEN fraud_probability <= 0.7 THEN 'Medium' ELSE 'High' END AS risk_band,
       0.5 AS model_threshold
FROM ({RUN_SCORES_SQL})
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH l AS ({RISK_BAND_LABELS_SQL})
SELECT 'risk_band' AS dimension, risk_band AS value, CAST(count(*) AS BIGINT) AS rows FROM l GROUP BY risk_band
UNION ALL
SELECT 'predicted_fraud', CAST(predicted_fraud AS VARCHAR), CAST(count(*) AS BIGINT) FROM l GROUP BY predicted_fraud
"""

EVALUATED_SQL = f"""
SELECT l.*, s.is_fraud, s.event_time, s.trans_num, s.merchant, s.category, s.amt, s.state
FROM ({RISK_BAND_LABELS_SQL}) l JOIN ({SILVER_SQL}) s USING (event_id)
"""

THRESHOLD_METRICS_SQL = f"""
WITH e AS ({EVALUATED_SQL}), t AS (SELECT unnest([0.3, 0.5, 0.7]) AS threshold),
c AS (SELECT threshold,
        CAST(count(*) FILTER (WHERE fraud_probability >= threshold AND is_fraud = 1) AS BIGINT) AS true_positive,
        CAST(count(*) FILTER (WHERE fraud_probability >= threshold AND is_fraud = 0) AS BIGINT) AS false_positive,
        CAST(count(*) FILTER (WHERE fraud_probability < threshold AND is_fraud = 1) AS BIGINT) AS false_negative,
        CAST(count(*) FILTER (WHERE fraud_probability < threshold AND is_fraud = 0) AS BIGINT) AS true_negative
      FROM t, e GROUP BY threshold)
SELECT CAST(threshold AS DOUBLE) AS threshold, true_positive, false_positive, false_negative, true_negative,
       coalesce(true_positive / nullif(true_positive + false_positive, 0), 0) AS precision,
       coalesce(true_positive / nullif(true_positive + false_negative, 0), 0) AS recall
FROM c
"""

# Pairwise definition of the AUC, tie counted half (quadratic, for small test inputs).
ROC_AUC_SQL = f"""
WITH e AS ({EVALUATED_SQL}),
pos AS (SELECT fraud_probability AS p FROM e WHERE is_fraud = 1),
neg AS (SELECT fraud_probability AS p FROM e WHERE is_fraud = 0),
c AS (SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN
         (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0 END) FROM pos, neg) / (n_pos * n_neg) END AS roc_auc,
       CAST(n_pos AS BIGINT) AS positives, CAST(n_neg AS BIGINT) AS negatives
FROM c
"""

AVERAGE_PRECISION_SQL = f"""
WITH e AS ({EVALUATED_SQL}),
d AS (SELECT fraud_probability AS p, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) AS n FROM e GROUP BY 1),
r AS (SELECT p, pos, sum(pos) OVER (ORDER BY p DESC) AS cum_pos, sum(n) OVER (ORDER BY p DESC) AS cum_n FROM d),
t AS (SELECT sum(pos) AS total_pos FROM d)
SELECT CASE WHEN total_pos > 0 THEN (SELECT sum(pos / total_pos * cum_pos / cum_n) FROM r) END AS average_precision,
       CAST(coalesce(total_pos, 0) AS BIGINT) AS positives
FROM t
"""

THRESHOLD_PREDICTIONS_SQL = f"""
SELECT event_id, TRY_CAST(regexp_extract(event_time, '^([0-9-]{{10}})', 1) || ' ' ||
         coalesce(nullif(regexp_extract(event_time, '^[0-9-]{{10}}[ T]([0-9:.]+)', 1), ''), '00:00:00') AS TIMESTAMP) AS event_time,
       is_fraud AS y_true, fraud_probability,
       CAST(fraud_probability >= 0.3 AS INTEGER) AS prediction_at_030,
       CAST(fraud_probability >= 0.5 AS INTEGER) AS prediction_at_050,
       CAST(fraud_probability >= 0.7 AS INTEGER) AS prediction_at_070
FROM ({EVALUATED_SQL})
"""

STORED_SCORE_VALIDATION_SQL = f"""
WITH k AS (SELECT model_run_id, event_id, count(*) AS n,
                  count(*) FILTER (WHERE NOT ({_FINITE} AND fraud_probability BETWEEN 0 AND 1)) AS bad
           FROM prior_scores GROUP BY ALL),
r AS (SELECT model_run_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(event_id) AS BIGINT) AS distinct_events,
             CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_events, CAST(sum(bad) AS BIGINT) AS bad_probability
      FROM k GROUP BY model_run_id),
t AS (SELECT model_run_id, list_sort(list_distinct(list(model_threshold))) AS thresholds FROM prior_scores GROUP BY model_run_id)
SELECT r.model_run_id, rows, distinct_events, repeated_events, bad_probability, thresholds,
       repeated_events = 0 AND bad_probability = 0 AS passes
FROM r JOIN t USING (model_run_id)
"""

MODEL_RUN_CHECK_SQL = f"""
WITH e AS (SELECT {['amt', 'city_pop', 'lat', 'long', 'merch_lat', 'merch_long', 'transaction_hour', 'day_of_week', 'month', 'customer_age', 'distance_km']}::VARCHAR[] AS expected)
SELECT run_id, model_version, coalesce(features = expected, false) AS features_match,
       list_filter(expected, lambda x: NOT list_contains(coalesce(features, []::VARCHAR[]), x)) AS missing_features,
       list_filter(coalesce(features, []::VARCHAR[]), lambda x: NOT list_contains(expected, x)) AS extra_features,
       coalesce(list_sort(features) = list_sort(expected), false) AND NOT coalesce(features = expected, false) AS order_differs,
       coalesce(features = expected, false) AS pinnable
FROM model_runs, e
"""
