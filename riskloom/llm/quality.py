"""Document quality by co-training two classifiers that see different things.

One view is the text's style (length, symbols, repetition), the other its page metadata
(source, language, size). Over some rounds each view labels documents it is sure of, and
the other learns from them. Calibrated on held-out labels, the two are then combined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, QuantileDiscretizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches
from riskloom.llm.training import copy_signature, hash_share, labelled_sample
from riskloom.sources.sinks import cut_lineage

SENTENCE_END = re.compile(r"[.!?\n]+\s*")
SYMBOLS = re.compile(r"[^\w\s]")
STYLE = ["n_words", "word_length", "symbols", "bare_symbols", "capitals", "repeats", "distinct_words", "distinct_sentences"]
METADATA = ["source", "lang", "size"]
HELD_OUT = 0.25


def style(text: str | None) -> list[float]:
    """The figures named in STYLE, in that order; all 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STYLE)
    sentences = SENTENCE_END.split(text)
    n = len(words)
    return [
        float(np.log2(n)),
        len(text) / n,
        len(SYMBOLS.findall(text)) / len(text),
        sum(not w[0].isalnum() and not w[-1].isalnum() for w in words) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n**0.9,
        len(set(sentences)) / len(sentences),
    ]


def views(df: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str, sign: bool = False) -> DataFrame:
    """``id``, the columns of STYLE and those of METADATA for every row.

    Missing metadata count as a value of their own. ``sign`` adds ``signature``, which
    near copies mostly share."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text").to_pylist()
            figures = np.array([style(t) for t in texts]).reshape(-1, len(STYLE))
            return {
                "id": batch.column("id"), "source": batch.column("source"), "lang": batch.column("lang"),
                "size": [str(len(t or "").bit_length()) for t in texts],
                "signature": [copy_signature(t or "") if sign else None for t in texts],
            } | {name: figures[:, i] for i, name in enumerate(STYLE)}
        return convert

    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("?")).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("?")).alias("lang"))
    return map_batches(rows, start, "id long, source string, lang string, size string, signature long, "
                       + ", ".join(f"{name} double" for name in STYLE))


@dataclass(frozen=True)
class QualityModel:
    features: PipelineModel
    text: LogisticRegressionModel
    metadata: LogisticRegressionModel
    text_scale: tuple[float, float]
    metadata_scale: tuple[float, float]
    prior: float


def _margin(model: LogisticRegressionModel, df: DataFrame, name: str) -> DataFrame:
    """Adds the log odds that ``model`` gives, as column ``name``."""
    scored = model.transform(df).withColumn(name, vector_to_array("rawPrediction")[1])
    return scored.drop("rawPrediction", "probability", "prediction")


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str,
                label_col: str, per_class: int = 3000, rounds: int = 2, sure: float = 3.0,
                seed: int = 42) -> QualityModel | None:
    """Co-train on about ``per_class`` labelled documents of each class and all others.

    One document per group of near copies takes part. In each round a view passes on the
    labels of all other documents whose log odds are beyond ``sure``, as counts per
    combination of what the other view sees. A quarter of the labels is held out for
    calibration. Returns None unless both classes are labelled in both parts."""
    sample = labelled_sample(labels, id_col, label_col, per_class, seed).select("id", (F.col("label") > 0).cast("double").alias("label"))
    seen = views(documents, id_col, text_col, source_col, lang_col, sign=True).join(F.broadcast(sample), "id", "left")
    first = F.min(F.struct("id", *METADATA, *STYLE)).alias("first")
    seen = cut_lineage(seen.groupBy("signature", "label").agg(first).select("label", "first.*"))
    held = hash_share("id", seed + 2) < HELD_OUT
    counts = {(r["label"], r["held"]): r["count"] for r in
              seen.where("label is not null").groupBy("label", held.alias("held")).count().collect()}
    if len(counts) < 4:
        return None
    bins = [f"{name}_bin" for name in STYLE]
    cut = QuantileDiscretizer(inputCols=STYLE, outputCols=bins, numBuckets=16, relativeError=0.002).fit(seen)
    text_view = FeatureHasher(inputCols=bins, categoricalCols=bins, outputCol="text_view", numFeatures=4096)
    metadata_view = FeatureHasher(inputCols=METADATA, categoricalCols=METADATA, outputCol="metadata_view", numFeatures=1 << 16)
    features = PipelineModel([cut, text_view, metadata_view])
    known = features.transform(seen.where("label is not null").coalesce(4)).withColumn("weight", F.lit(1.0)).persist()
    train, held_out = known.where(~held), known.where(held)
    n_train = counts[0.0, False] + counts[1.0, False]
    pool = cut.transform(seen.where("label is null")).select(*bins, *METADATA).persist()

    def fit(view: FeatureHasher, lessons: DataFrame | None = None, most: float = float("inf")) -> LogisticRegressionModel:
        """Fit on the labels and on ``lessons``, which together weigh ``most`` at most.

        The penalty stays that of the labels alone, so that a rare value's weight doesn't
        shrink as the table grows."""
        name, rows, total = view.getOutputCol(), train, 0.0
        if lessons is not None:
            total = lessons.agg(F.sum("weight")).first()[0] or 0.0
            share = min(1.0, most / total) if total else 1.0
            total *= share
            lessons = view.transform(lessons).withColumn("weight", F.col("weight") * share)
            rows = train.select("label", name, "weight").unionByName(lessons.select("label", name, "weight"))
        penalty = 1e-3 * n_train / (n_train + total)
        return LogisticRegression(featuresCol=name, weightCol="weight", maxIter=15, regParam=penalty).fit(rows)

    def lessons(model: LogisticRegressionModel, view: FeatureHasher, other: FeatureHasher) -> DataFrame:
        """How many documents ``model`` is sure of, by label and what the other view sees."""
        certain = _margin(model, view.transform(pool), "margin").where(F.abs("margin") > sure)
        return certain.groupBy((F.col("margin") > 0).cast("double").alias("label"), *other.getInputCols()).agg(
            F.count("*").cast("double").alias("weight")).persist()

    text, metadata = fit(text_view), fit(metadata_view)
    for _ in range(rounds):
        from_text, from_metadata = lessons(text, text_view, metadata_view), lessons(metadata, metadata_view, text_view)
        # A source is a coarse judge of single texts, so what it teaches never outweighs the labels.
        text, metadata = fit(text_view, from_metadata, most=n_train), fit(metadata_view, from_text)
        from_text.unpersist()
        from_metadata.unpersist()

    def scale(model: LogisticRegressionModel) -> tuple[float, float]:
        """Slope and intercept that turn the view's margin into calibrated log odds."""
        rows = _margin(model, held_out, "margin").select("label", array_to_vector(F.array("margin")).alias("margin"))
        line = LogisticRegression(featuresCol="margin", maxIter=15, regParam=1e-3).fit(rows)
        return float(line.coefficients[0]), float(line.intercept)

    good, bad = counts[1.0, True], counts[0.0, True]
    model = QualityModel(features, text, metadata, scale(text), scale(metadata), float(np.log(good / bad)))
    known.unpersist()
    pool.unpersist()
    return model


def score_documents(df: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str,
                    model: QualityModel | None) -> DataFrame:
    """``id, quality, accepted`` for every row: the chance of good quality, and whether it is at least a half.

    Both views' calibrated log odds hold the share of good documents, so it is taken off
    once. Without a model quality is null and every row is accepted."""
    if model is None:
        return df.select(F.col(id_col).cast("long").alias("id"), F.lit(None).cast("double").alias("quality"),
                         F.lit(True).alias("accepted"))

    def calibrated(name: str, scale: tuple[float, float]) -> Column:
        return F.col(name) * scale[0] + scale[1]

    seen = model.features.transform(views(df, id_col, text_col, source_col, lang_col))
    scored = _margin(model.metadata, _margin(model.text, seen, "text_margin"), "metadata_margin")
    odds = calibrated("text_margin", model.text_scale) + calibrated("metadata_margin", model.metadata_scale) - model.prior
    return scored.select("id", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn("accepted", F.col("quality") >= 0.5)
