"""The class-weighted boosted-tree fraud classifier, and its saved runs.

A run is a folder holding the fitted trees' nodes and their ordered features
under ``model/`` and a one-row JSON manifest under ``manifest/``.
Loading a run checks that both exist and that the run ID and the ordered
feature list agree between manifest, model and the scoring contract.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.boosting import BoostedTrees, fit_trees
from riskloom.schema import FEATURES


@dataclass(frozen=True)
class BoostingParams:
    """Training parameters; the defaults are the production model's."""

    n_trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    max_bins: int = 64


def fit(train: DataFrame, positive_weight: float, params: BoostingParams = BoostingParams(),
        label: str = "is_fraud", key: str = "event_id") -> BoostedTrees:
    """Fit the trees; fraud rows carry ``positive_weight``. ``key`` decides which rows each tree sees."""
    return fit_trees(train, list(FEATURES), label, key, positive_weight, params.n_trees, params.max_depth,
                     params.learning_rate, params.subsample, params.colsample, params.seed, params.max_bins)


def fraud_probability(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to ``df``, which holds the model's features, all finite."""
    return df.withColumn("fraud_probability", model.probability())


def feature_importance(model: BoostedTrees) -> list[tuple[str, float]]:
    return list(zip(model.features, model.importance()))


def importance_frame(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    return spark.createDataFrame(feature_importance(model), "feature string, importance double")


def save_run(model: BoostedTrees, manifest: DataFrame, path: str) -> None:
    spark = manifest.sparkSession
    model.nodes(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "model", "nodes"))
    features = spark.createDataFrame(list(enumerate(model.features)), "position int, feature string")
    features.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "model", "features"))
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(path, "manifest"))


class RunContractError(ValueError):
    """A saved run is incomplete or does not match the scoring contract."""


def load_run(spark: SparkSession, path: str, run_id: str, expected: list[str] = FEATURES) -> tuple[BoostedTrees, dict]:
    """Load a saved run after checking files, run ID and ordered features."""
    model_path, manifest_path = os.path.join(path, "model"), os.path.join(path, "manifest")
    try:
        manifest_row = spark.read.json(manifest_path).first()
    except Exception as exc:
        raise RunContractError(f"run {run_id}: manifest missing under {path}") from exc
    try:
        model_features = [row["feature"] for row in spark.read.parquet(os.path.join(model_path, "features")).orderBy("position").collect()]
        model = BoostedTrees.from_nodes(model_features, spark.read.parquet(os.path.join(model_path, "nodes")))
    except Exception as exc:
        raise RunContractError(f"run {run_id}: model missing under {path}") from exc
    if manifest_row is None:
        raise RunContractError(f"run {run_id}: empty manifest")
    manifest = manifest_row.asDict(recursive=True)
    if manifest.get("run_id") != run_id:
        raise RunContractError(f"manifest run_id {manifest.get('run_id')} is not {run_id}")
    if list(manifest.get("features") or []) != model_features or model_features != list(expected):
        raise RunContractError(f"run {run_id}: feature order differs from the scoring contract")
    return model, manifest
