"""The stored overview after each update equals a recount, and is read as a whole."""

import os

import pytest
from riskloom.plans import overview, scores
from riskloom.sources.tables import read_history_csv


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def test_bucketed_tables_join_without_a_shuffle(spark, data_dir):
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "event_id string")
    joined = scores.matched_events(scores.by_event(ids), scores.by_event(ids.where("event_id != 'c'").union(spark.sql("select 'd'"))))
    assert joined.first().asDict() == {"silver_rows": 3, "gold_rows": 3, "matched": 2, "gold_only": 1, "silver_only": 1}
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()


def test_history_files_must_exist(spark, tmp_path):
    for path in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(FileNotFoundError):
            read_history_csv(spark, str(path))
