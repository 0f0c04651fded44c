"""Training, saved runs, scoring, explanations, parity and the stream that scores events."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import classifier
from riskloom.plans import features, models
from riskloom.schema import FEATURES

SMALL = classifier.BoostingParams(n_trees=4, max_depth=3)


@pytest.fixture(scope="module")
def run(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fitted = models.fitted(spark, root, SMALL)
    models._FITTED[models.run_key(spark, root)] = fitted
    return root, fitted


def test_manifest_tells_what_the_model_was_fitted_with(spark, run):
    root, fitted = run
    manifest = models.training_manifest(spark, root).first()
    profile = {r["split"]: r for r in models.profiling.dataset_profile(models.model_sets(spark, root)).collect()}
    weight = models.profiling.class_weight(models.stored_sets(spark, fitted["silver"])).first()["scale_pos_weight"]
    assert manifest["run_id"] == fitted["run_id"] and manifest["features"] == FEATURES
    assert manifest["params"].asDict() == {"n_trees": 4, "max_depth": 3, "learning_rate": 0.05, "subsample": 0.8,
                                           "colsample": 0.8, "seed": 42, "positive_weight": weight}
    assert manifest["training_rows"] == profile["train"]["rows"]
    assert manifest["evaluation_fraud_rows"] == profile["evaluation"]["fraud_rows"]
    assert manifest["evaluation_first_event_time"] == profile["evaluation"]["first_event_time"]
    assert manifest["training_source"] == fitted["silver"]


def test_features_are_read_as_stored_not_derived_for_every_use(spark, run):
    sets = run[1]["sets"]
    assert not any("/lake/silver/" in file for file in sets.inputFiles())
    assert sets.columns == models.stored_sets(spark, run[1]["silver"]).columns


def test_runs_that_break_the_contract_are_not_loaded(spark, run):
    fitted = run[1]
    with pytest.raises(classifier.RunContractError):
        classifier.load_run(spark, fitted["path"], "another-run")
    with pytest.raises(classifier.RunContractError):
        classifier.load_run(spark, fitted["path"], fitted["run_id"], FEATURES[::-1])
    with pytest.raises(classifier.RunContractError):
        classifier.load_run(spark, fitted["path"] + "-absent", fitted["run_id"])


def test_unscorable_rows_are_refused_or_diverted(spark, run):
    fitted = run[1]
    rows = fitted["sets"].limit(3).withColumn("amt", F.lit(float("inf")))
    scored, _ = models.score_frame(fitted["model"], rows, "r", "v")
    with pytest.raises(Exception, match="unscorable row"):
        scored.collect()
    scored, side = models.score_frame(fitted["model"], rows, "r", "v", divert=True)
    assert (scored.count(), side.count()) == (0, 3)


def test_contributions_add_up_to_the_log_odds(spark, run):
    explained = models.explained_rows(run[1], n=20).collect()
    assert len(explained) == 20
    for r in explained:
        log_odds = math.log(r["fraud_probability"] / (1 - r["fraud_probability"]))
        assert r["base_value"] + sum(r["shap"]) == pytest.approx(log_odds, abs=1e-6)
    ranks = models.rank_importance(models.global_importance(models.explained_rows(run[1], n=20))).collect()
    assert len(ranks) == len(FEATURES) and ranks[0]["rank"] == 1
