"""Training, scoring and explaining the fraud classifier.

Jobs read stored Silver and keep each run (model, manifest, predictions, metrics) in a
folder of its own. Query functions store Silver and a run once per table folder and
session, and load that run as any other job would.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.features import all_features_finite, bad_features, with_features
from riskloom.functions.scoring import predicted_class, risk_band
from riskloom.operators import classifier, evaluation, profiling, sampling, treeshap
from riskloom.operators.boosting import BoostedTrees
from riskloom.plans import ingest
from riskloom.plans.features import silver_features
from riskloom.plans.scores import classifier_metrics
from riskloom.schema import ANALYSIS_THRESHOLDS, DEFAULT_THRESHOLD, FEATURES, GOLD_COLUMNS
from riskloom.sources import sinks
from riskloom.sources.tables import silver_scan, table_state

MANIFEST_SCHEMA = """
run_id string, created_at timestamp, training_source string, evaluation_source string,
training_rows bigint, evaluation_rows bigint, training_fraud_rows bigint, evaluation_fraud_rows bigint,
training_fraud_rate double, evaluation_fraud_rate double,
training_first_event_time timestamp_ntz, training_last_event_time timestamp_ntz,
evaluation_first_event_time timestamp_ntz, evaluation_last_event_time timestamp_ntz,
features array<string>,
params struct<n_trees:int,max_depth:int,learning_rate:double,subsample:double,colsample:double,seed:bigint,positive_weight:double>,
report_threshold double, thresholds_reported array<double>, roc_auc double, pr_auc double
"""

VERSION_PREFIX = "gbt-"

_FITTED: dict[tuple, dict] = {}


def model_sets(spark: SparkSession, root: str) -> DataFrame:
    """Scorable Silver rows with their split; unscorable rows are left out."""
    return silver_features(spark, root).where(F.col("split").isNotNull() & all_features_finite())


def stored_features(spark: SparkSession, silver: str) -> DataFrame:
    """Every stored Silver row with its features and split; both are missing where the time is unreadable."""
    return profiling.with_split(with_features(silver_scan(spark, silver)))


def stored_sets(spark: SparkSession, silver: str) -> DataFrame:
    """Stored Silver rows of both splits with their features, unscorable rows included."""
    return stored_features(spark, silver).where(F.col("split").isNotNull())


def train_run(sets: DataFrame, source: str, params: classifier.BoostingParams = classifier.BoostingParams(),
              run_id: str | None = None) -> tuple[BoostedTrees, DataFrame, DataFrame]:
    """Fit on the scorable 'train' rows and evaluate on the scorable 'evaluation' rows.

    The weight of fraud rows comes from all rows of ``sets``, which are read several times.
    ``source`` names where they come from. Returns the model, its one-row manifest and the
    scored evaluation rows."""
    spark = sets.sparkSession
    started = datetime.now(timezone.utc)
    weights = profiling.class_weight(sets).first()
    if not weights["both_classes"]:
        raise ValueError("training needs fraud and non-fraud rows in both splits")
    weight = float(weights["scale_pos_weight"])
    sets = sets.where(all_features_finite())
    model = classifier.fit(sets.where(F.col("split") == "train"), weight, params)
    predictions = sinks.store(classifier.fraud_probability(model, sets.where(F.col("split") == "evaluation")).select(
        "event_id", "event_ts", "is_fraud", "fraud_probability"))
    ranking = evaluation.ranking_metrics(predictions).first()
    profiles = {row["split"]: row for row in profiling.dataset_profile(sets).collect()}
    both = [profiles["train"], profiles["evaluation"]]
    counted = [p[name] for name in ("rows", "fraud_rows", "fraud_rate") for p in both]
    periods = [p[name] for p in both for name in ("first_event_time", "last_event_time")]
    fitted_with = [value for name, value in asdict(params).items() if name != "max_bins"]
    manifest = spark.createDataFrame([(
        run_id or started.strftime("%Y%m%dT%H%M%SZ"), datetime.now(timezone.utc), source, source, *counted, *periods,
        list(FEATURES), (*fitted_with, weight), DEFAULT_THRESHOLD, list(ANALYSIS_THRESHOLDS),
        ranking["roc_auc"], ranking["average_precision"],
    )], MANIFEST_SCHEMA)
    return model, manifest, predictions


def open_run(spark: SparkSession, silver: str, runs: str, run_id: str, sets: DataFrame | None = None) -> dict:
    """A saved run, checked and loaded, with the stored Silver rows it is applied to: ``sets``, if
    their features are stored already."""
    path = f"{runs}/{run_id}"
    model, _ = classifier.load_run(spark, path, run_id)
    return {"run_id": run_id, "model": model, "path": path, "silver": silver,
            "sets": stored_sets(spark, silver) if sets is None else sets}


def run_key(spark: SparkSession, root: str, params: object = classifier.BoostingParams()) -> tuple:
    """What a run for ``root``'s tables is remembered by: the session, the tables' files and the parameters."""
    return (spark.sparkContext.applicationId, table_state(spark, root, ["card_txn_batch", "txn_event_log"]), params)


def fitted(spark: SparkSession, root: str, params: classifier.BoostingParams = classifier.BoostingParams()) -> dict:
    """The run saved for ``root``'s tables in this session, trained and saved on first use."""
    key = run_key(spark, root, params)
    if key not in _FITTED:
        work = sinks.work_folder(spark, "models")
        ingest.bronze_to_silver(spark, root, f"{work}/lake")
        silver, runs = f"{work}/lake/silver", f"{work}/runs"
        sets = sinks.store(stored_sets(spark, silver))
        _FITTED[key] = open_run(spark, silver, runs, train_job(spark, silver, runs, params, sets), sets)
    return _FITTED[key]


def evaluation_set(run: dict) -> DataFrame:
    """The scorable rows after the time cut."""
    return run["sets"].where((F.col("split") == "evaluation") & all_features_finite())


def score_frame(model: BoostedTrees, rows: DataFrame, run_id: str, model_version: str,
                threshold: float = DEFAULT_THRESHOLD, divert: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Score rows that carry the eleven features. Rows with a missing or
    non-finite feature are refused: with ``divert`` they come back as a side
    table, otherwise they make the job fail."""
    ok = all_features_finite()
    side = rows.where(~ok) if divert else None
    if not divert:
        # In a filter the check has to run; a column that is dropped again would not.
        rows = rows.where(F.assert_true(ok, "unscorable row: missing or non-finite feature").isNull())
    else:
        rows = rows.where(ok)
    scored = classifier.fraud_probability(model, rows)
    p = F.col("fraud_probability")
    return scored.withColumns({
        "predicted_fraud": predicted_class(p, threshold),
        "risk_band": risk_band(p),
        "model_threshold": F.lit(float(threshold)),
        "model_version": F.lit(model_version),
        "model_run_id": F.lit(run_id),
    }), side


def gold_rows(scored: DataFrame) -> DataFrame:
    """The 32 Gold columns (wall-clock times as timestamps)."""
    return scored.withColumns({"event_time": F.col("event_ts"), "dob": F.col("dob_ts")}).select(*GOLD_COLUMNS)


def check_gold(gold: DataFrame) -> None:
    """Reject repeated column names, repeated event IDs and invalid probabilities."""
    if len(set(gold.columns)) != len(gold.columns):
        raise ValueError("Gold has repeated column names")
    p = F.col("fraud_probability")
    bad = gold.agg(
        F.count_if(~(p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1))).alias("bad"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("repeats"),
    ).first()
    if bad["bad"] or bad["repeats"]:
        raise ValueError(f"Gold contract broken: {bad['bad']} bad probabilities, {bad['repeats']} repeated event IDs")


def model_version_of(run_id: str) -> str:
    return f"{VERSION_PREFIX}{run_id}"


def run_id_of(model_version: Column) -> Column:
    """The run that a model version names."""
    return F.regexp_replace(model_version, f"^{VERSION_PREFIX}", "")


# ---- query functions ----

def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest saved with a run; fails when it or the Silver it names is missing."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")
    for source in set(manifest.select("training_source", "evaluation_source").first()):
        silver_scan(spark, source)
    return manifest


def training_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What the saved classifier was trained on: sources, periods, class counts, features, parameters."""
    return read_manifest(spark, fitted(spark, root)["path"]).drop("roc_auc", "pr_auc")


def train_fraud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the class-weighted boosted trees on history, evaluate on the later month."""
    return read_manifest(spark, fitted(spark, root)["path"]).select(
        "run_id", F.col("training_rows").alias("train_rows"), "evaluation_rows",
        F.col("training_fraud_rows").alias("train_fraud"), F.col("evaluation_fraud_rows").alias("evaluation_fraud"),
        F.col("training_first_event_time").alias("train_first_event_time"),
        F.col("training_last_event_time").alias("train_last_event_time"),
        "evaluation_first_event_time", "evaluation_last_event_time",
        F.col("params.positive_weight").alias("scale_pos_weight"), "features", "roc_auc", "pr_auc")


def score_transactions(spark: SparkSession, root: str, all_rows: bool = False) -> DataFrame:
    """Score the evaluation set (or every scorable Silver row) into the Gold table."""
    run = fitted(spark, root)
    scope = run["sets"].where(all_features_finite()) if all_rows else evaluation_set(run)
    scored, _ = score_frame(run["model"], scope, run["run_id"], model_version_of(run["run_id"]))
    return gold_rows(scored)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The fitted trees' own importance per feature, summing to 1."""
    return classifier.importance_frame(spark, fitted(spark, root)["model"])


# ---- jobs that save and load runs ----

def train_job(spark: SparkSession, silver: str, runs: str,
              params: classifier.BoostingParams = classifier.BoostingParams(), sets: DataFrame | None = None) -> str:
    """Fit on stored Silver, then save model, manifest, evaluation predictions and
    classifier metrics under ``runs/<run_id>``; returns the run ID. ``sets`` are Silver's
    rows with their features, if those are stored already."""
    if sets is None:
        sets = sinks.store(stored_sets(spark, silver).select("event_id", "event_ts", "is_fraud", "split", *FEATURES))
    model, manifest, predictions = train_run(sets, silver, params)
    run_id = manifest.first()["run_id"]
    path = f"{runs}/{run_id}"
    classifier.save_run(model, manifest, path)
    p = F.col("fraud_probability")
    sinks.write_table(predictions.select(
        "event_id", F.col("event_ts").alias("event_time"), F.col("is_fraud").alias("y_true"), "fraud_probability",
        *[predicted_class(p, t).alias(f"prediction_at_{int(round(t * 100)):03d}") for t in ANALYSIS_THRESHOLDS],
    ), f"{path}/predictions")
    sinks.write_table(classifier_metrics(predictions), f"{path}/metrics")
    return run_id


def score_job(spark: SparkSession, silver: str, runs: str, run_id: str, gold_path: str,
              all_rows: bool = False, divert_path: str | None = None, dry_run: bool = False) -> DataFrame:
    """Score stored Silver with a pinned saved run and overwrite the Gold table.

    The run is checked before any scoring; the Gold output is checked before it is
    written; a dry run checks everything and writes nothing. Unscorable rows make the
    job fail, or go to ``divert_path``. Returns counts per risk band and per predicted class."""
    run = open_run(spark, silver, runs, run_id)
    scope = stored_features(spark, silver) if all_rows else run["sets"].where(F.col("split") == "evaluation")
    scored, side = score_frame(run["model"], scope, run_id, model_version_of(run_id), divert=divert_path is not None)
    gold = sinks.cut_lineage(gold_rows(scored))
    check_gold(gold)
    if not dry_run:
        sinks.write_table(gold, gold_path)
        if side is not None:
            sinks.write_table(side.select("event_id", "ingest_path", bad_features().alias("bad_features")), divert_path)
    return gold.select(F.inline(F.array(
        F.struct(F.lit("risk_band").alias("dimension"), F.col("risk_band").alias("value")),
        F.struct(F.lit("predicted_fraud").alias("dimension"), F.col("predicted_fraud").cast("string").alias("value")),
    ))).groupBy("dimension", "value").count()


# ---- explanations ----

def explained_rows(run: dict, n: int = 5_000, seed: int = 42, all_rows: bool = False) -> DataFrame:
    """Tree Shapley contributions of a run's model for a seeded sample of evaluation
    transactions (or all of them)."""
    rows = evaluation_set(run)
    if not all_rows:
        picked = sampling.seeded_sample(rows.select("event_id"), "event_id", n, seed)
        rows = rows.join(picked, "event_id", "left_semi")
    scored = classifier.fraud_probability(run["model"], rows.select("event_id", *FEATURES))
    if "explainer" not in run:
        run["explainer"] = treeshap.explainer(treeshap.trees_from_model(run["model"]))
    return treeshap.explain(rows.sparkSession, run["explainer"], scored, FEATURES)


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    return explained_rows(fitted(spark, root)).select("event_id", "fraud_probability", "base_value", "shap", "sum_abs_shap")


def global_importance(explained: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, descending, ties in feature order."""
    long = explained.select(F.posexplode("shap").alias("pos", "value"))
    names = F.array(*[F.lit(f) for f in FEATURES])
    return long.groupBy("pos").agg(F.avg(F.abs("value")).alias("mean_absolute_shap")).select(
        F.element_at(names, F.col("pos") + 1).alias("feature"), "mean_absolute_shap", "pos",
    ).orderBy(F.desc("mean_absolute_shap"), "pos").drop("pos")


def shap_global_importance(spark: SparkSession, root: str) -> DataFrame:
    return global_importance(explained_rows(fitted(spark, root)))


def rank_importance(importance: DataFrame) -> DataFrame:
    """Rank 1 + number of strictly larger values; eleven rows, so one small window."""
    w = Window.orderBy(F.desc("mean_absolute_shap"))
    return importance.select("feature", "mean_absolute_shap", F.rank().over(w).cast("int").alias("rank")).orderBy(
        "rank", "feature")


def importance_rank(spark: SparkSession, root: str) -> DataFrame:
    return rank_importance(shap_global_importance(spark, root))


def local_explanation(explained: DataFrame, k: int = 10) -> DataFrame:
    """The top-``k`` contributions of the highest-probability explained row."""
    top = explained.orderBy(F.desc("fraud_probability"), F.asc("event_id")).limit(1)
    names = F.array(*[F.lit(f) for f in FEATURES])
    values = F.array(*[F.col(f).cast("double") for f in FEATURES])
    items = top.select("event_id", F.inline(F.arrays_zip(
        names.alias("feature"), values.alias("feature_value"), F.col("shap").alias("contribution"),
        F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)).alias("pos"))))
    w = Window.orderBy(F.desc(F.abs("contribution")), "pos")
    return items.orderBy(F.desc(F.abs("contribution")), "pos").limit(k).select(
        "event_id", F.row_number().over(w).cast("int").alias("rank"), "feature", "feature_value", "contribution")


def shap_local_explanation(spark: SparkSession, root: str) -> DataFrame:
    return local_explanation(explained_rows(fitted(spark, root)))
