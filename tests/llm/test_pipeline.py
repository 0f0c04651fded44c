"""The corpus stages on made-up documents, with odd rows and columns whose names clash."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ri", "tol", "mun") for b in ("ka", "len", "os", "ti", "dur")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of documents: every fourth holds invented insults, every fifth is a row of symbols,
    and IDs from 500 on are copies of those 500 below them."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(400):
        words = [rng.choice(WORDS) for _ in range(60)]
        if i % 4 == 0:
            words += [rng.choice(["grobnik", "zlurp"]) for _ in range(1 + i % 5)]
        if i % 5 == 0:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words) + ".", "en", f"s{i % 3}", i))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0)))
    rows += [(500 + i, text, lang, source, n) for i, text, lang, source, n in rows[:100]]
    rows += [(900, None, None, None, None), (901, "", "en", "s1", 0), (902, rows[1][1] + " " + "tolka munti " * 9000, "en", "s1", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clashing = {name: F.lit("clash") for name in ("id", "label", "component_id", "toxic", "length")}
    documents.withColumns(clashing).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_decision_takes_effect_and_good_documents_stay(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    kept = {r.doc_id for r in rows}
    good = {i for i in range(400) if i % 4 and i % 5}
    assert kept & set(range(400)) <= good
    assert len(kept & good) >= 0.97 * len(good)
    assert not {i + 500 for i in kept} & kept
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_stages_take_empty_tables_and_keep_the_columns(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents.limit(0), corpus)
        assert result.columns == documents.columns and result.count() == 0
    assert corpus_pipeline.pack_sequences(spark, documents.limit(0), corpus).count() == 0


def test_rows_without_id_stay_and_repeated_rows_become_one(spark, corpus, tmp_path):
    documents = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 400")
    good = documents.where("doc_id in (1, 2, 3)")
    unnamed = documents.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))
    documents.where("doc_id not in (1, 7)").unionByName(good).unionByName(good).unionByName(unnamed).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, corpus).write.parquet(str(tmp_path / f"{number}"))
        docs = spark.read.parquet(str(tmp_path / f"{number}"))
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    assert ids.count(None) == 1 and all(ids.count(i) == 1 for i in (1, 2, 3))
