"""Toxicity grades by cumulative-link ordinal regression on sparse term features.

One weight per term is shared by all grade thresholds: a text's terms add up to a score,
and the chance that its severity exceeds grade k is the logistic of the score less the
k-th threshold. The expected severity is the sum of these chances.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches
from riskloom.llm.training import copy_signature, labelled_sample
from riskloom.sources.sinks import cut_lineage

WORDS = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]
    toxic_from: float

    def exceed(self, text: str | None) -> list[float]:
        """Chance that the text's severity exceeds grade 0, 1, ..."""
        uses = Counter(filter(self.weights.__contains__, WORDS.findall((text or "").lower())))
        score = sum(self.weights[term] * use_value(n) for term, n in uses.items())
        return [1 / (1 + exp(min(t - score, 700.0))) for t in self.thresholds]


def use_value(n: int) -> float:
    """What ``n`` uses of a term count: the first one fully, each further one less."""
    return 1 + log(n)


def clearest_cut(chance: np.ndarray, flagged: np.ndarray) -> float:
    """The chance from which to call a text toxic that gives the best F1 on the labels."""
    order = np.argsort(-chance, kind="stable")
    hits = np.cumsum(flagged[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + flagged.sum())
    last_of_tie = np.append(np.diff(chance[order]) != 0, True)
    best = int(np.argmax(np.where(last_of_tie, f1, -1)))
    below = chance[order][min(best + 1, len(order) - 1)]
    return float((chance[order][best] + below) / 2)


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, steps: int = 600, ridge: float = 1e-3,
                        rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the likelihood P(grade = k) = F(t[k] - xw) - F(t[k-1] - xw).

    Weights are kept at 0 or above: terms can only raise severity, so that long harmless
    passages never hide an insult. Grades must run from 0 to K, each used at least once."""
    levels = int(grade.max())
    above = np.array([(grade > k).mean() for k in range(levels)])
    start = np.log((1 - above) / above)
    params = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:x.shape[1]], np.exp(params[x.shape[1] + 1:])
        edges = np.concatenate([[-np.inf], params[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = x @ weights
        upper = 1 / (1 + np.exp(np.clip(score - edges[grade + 1], -700, 700)))
        lower = 1 / (1 + np.exp(np.clip(score - edges[grade], -700, 700)))
        inside = np.maximum(upper - lower, 1e-12)
        by_edge = np.zeros(levels + 2)
        np.add.at(by_edge, grade + 1, upper * (1 - upper) / inside)
        np.add.at(by_edge, grade, -lower * (1 - lower) / inside)
        by_edge = by_edge[1:-1] / len(x)
        slope = np.concatenate([
            x.T @ (upper + lower - 1) / len(x) - ridge * weights,
            [by_edge.sum()],
            np.cumsum(by_edge[::-1])[::-1][1:] * gaps,
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params[:x.shape[1]] = np.maximum(params[:x.shape[1]], 0)
    gaps = np.exp(params[x.shape[1] + 1:])
    return params[:x.shape[1]], params[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])


def fit_severity(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                 per_class: int = 4000, grades: int = 3, seed: int = 42) -> SeverityModel | None:
    """Learn term weights and thresholds from flagged documents.

    Fits on about ``per_class`` documents of each class, one per group of near copies.
    Features are all terms that mark flagged texts beyond what chance does to any of the
    vocabulary's terms; how rare a term is matters only through that. Labels
    only flag toxic texts, so their severity, 1 to ``grades``, follows from how often they
    use such terms, in equal shares. Returns None when labelled texts of both classes or
    such terms are missing."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            uses = [Counter(WORDS.findall(t.as_py().lower())) for t in batch.column("text")]
            return {
                "id": batch.column("id"), "label": batch.column("label"),
                "signature": [copy_signature(t.as_py()) for t in batch.column("text")],
                "uses": [list(u.items()) for u in uses],
            }
        return convert

    sample = F.broadcast(labelled_sample(labels, id_col, label_col, per_class, seed))
    texts = (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .where("text is not null").join(sample, "id").selectExpr("id", "text", "int(label > 0) as label")
    )
    counted = map_batches(texts, start, "id long, label int, signature long, uses map<string,int>")
    counted = cut_lineage(counted)
    chosen = counted.groupBy("signature", "label").agg(F.min("id").alias("id"))
    counted = counted.join(chosen.select("id"), "id", "left_semi")
    totals = {r["label"]: r["count"] for r in counted.groupBy("label").count().collect()}
    if set(totals) != {0, 1}:
        return None
    # Lift of a term among flagged texts, shrunk by one standard error so that rare terms don't win by chance.
    rate = [(F.col(c) + 0.5) / (totals[i] + 1) for i, c in enumerate(("harmless", "flagged"))]
    lift = F.log(rate[1] / rate[0]) - F.sqrt(1 / (F.col("flagged") + 0.5) + 1 / (F.col("harmless") + 0.5))
    terms = cut_lineage(
        counted.select("label", F.explode(F.map_keys("uses")).alias("term"))
        .groupBy("term").agg(F.sum("label").alias("flagged"), F.sum(1 - F.col("label")).alias("harmless"))
    )
    # The log likelihood ratio of the term's split over the classes against the classes' own
    # split; chance takes one of n terms beyond log(n) about once.
    share = totals[1] / (totals[0] + totals[1])
    uses = F.col("flagged") + F.col("harmless")
    surprise = sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (uses * part))).otherwise(0.0)
                   for c, part in (("flagged", share), ("harmless", 1 - share)))
    marks = terms.where(surprise > log(max(terms.count(), 1))).withColumn("lift", lift).where("lift > 1").orderBy(F.desc("lift"), "term")
    vocabulary = [r["term"] for r in marks.select("term").collect()]
    if not vocabulary:
        return None
    used = F.map_filter("uses", lambda term, _: term.isin(vocabulary))
    rows = counted.select("label", used.alias("uses")).collect()
    place = {term: i for i, term in enumerate(vocabulary)}
    x, flagged = np.zeros((len(rows), len(vocabulary))), np.array([r["label"] for r in rows])
    for i, row in enumerate(rows):
        for term, n in row["uses"].items():
            x[i, place[term]] = use_value(n)
    strength = x.sum(axis=1)[flagged == 1]
    cuts = np.unique(np.quantile(strength, np.arange(1, grades) / grades))
    grade = np.zeros(len(rows), dtype=int)
    grade[flagged == 1] = 1 + np.unique(np.searchsorted(cuts, strength, side="left"), return_inverse=True)[1]
    weights, thresholds = fit_cumulative_link(x, grade)
    toxic_from = clearest_cut(1 / (1 + np.exp(thresholds[0] - x @ weights)), flagged)
    return SeverityModel({t: float(w) for t, w in zip(vocabulary, weights) if w > 0}, [float(t) for t in thresholds], toxic_from)


def grade_documents(df: DataFrame, id_col: str, text_col: str, model: SeverityModel | None) -> DataFrame:
    """``id, severity, toxic`` for every row: the expected grade and whether the text counts as toxic.

    Null and empty texts get the severity of a text without marked terms. Without a model
    severity is null and nothing is toxic."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return rows.select("id", F.lit(None).cast("double").alias("severity"), F.lit(False).alias("toxic"))

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            exceed = [model.exceed(t.as_py()) for t in batch.column("text")]
            return {"id": batch.column("id"), "severity": [sum(e) for e in exceed], "toxic": [e[0] >= model.toxic_from for e in exceed]}
        return convert

    return map_batches(rows, start, "id long, severity double, toxic boolean")
