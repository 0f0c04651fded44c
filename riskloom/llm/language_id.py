"""Language identification that also works on texts of several languages.

Each word is scored per language from its letters: scripts rule out languages that aren't
written in them, letter triples tell the others apart. The best sequence of languages,
with a penalty for every switch (Viterbi), then labels spans of the text.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches
from riskloom.llm.training import labelled_sample

UNKNOWN = "und"
BUCKETS = 1 << 16
CHARS_AT_ONCE = 1 << 20
# A language takes part for a script that at least this share of its letters is in.
SCRIPT_SHARE = 0.001
OTHER_SCRIPT = -50.0
# First code points of ranges of one script; "" ends the range before it.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, ""), (0x0750, "arabic"), (0x0780, ""), (0x08A0, "arabic"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "odia"), (0x0B80, "tamil"),
    (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"),
    (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x13A0, ""), (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, ""), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, ""), (0x3040, "kana"), (0x3100, ""), (0x3130, "hangul"), (0x3190, ""),
    (0x3400, "han"), (0xA000, ""), (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, ""),
    (0x20000, "han"), (0x32000, ""),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


@dataclass(frozen=True)
class Words:
    """Letter positions, their triples and scripts, and where in these arrays each word starts."""
    position: np.ndarray
    triple: np.ndarray
    script: np.ndarray
    start: np.ndarray


def read_words(text: str) -> Words:
    small = text.lower()
    if len(small) != len(text):  # a few letters have a longer small form; places must stay
        small = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(small.encode("utf-32-le"), dtype=np.uint32)
    is_letter = letters()[codes]
    padded = np.zeros(len(codes) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(is_letter, codes, 0)
    triples = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (padded[2:] * np.uint32(0xC2B2AE3D))
    triples = (triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    position = np.flatnonzero(is_letter)
    first = np.flatnonzero(np.diff(position, prepend=-2) > 1) if len(position) else position
    script = SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, codes[position[first]], side="right") - 1]
    return Words(position, triples[position], script, first)


def parts(text: str) -> list[str]:
    """The text in parts of bounded size, cut at white space where there is any."""
    found, start = [], 0
    while len(text) - start > CHARS_AT_ONCE:
        end = text.rfind(" ", start, start + CHARS_AT_ONCE) + 1 or start + CHARS_AT_ONCE
        end = end if end > start else start + CHARS_AT_ONCE
        found.append(text[start:end])
        start = end
    return [*found, text[start:]]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    triples: np.ndarray  # log chance of each triple per language, less the mean over languages
    scripts: np.ndarray  # 0, or OTHER_SCRIPT for languages not written in a script
    switch: float

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Language number of every word on the path of the highest score."""
        only = int(scores.sum(axis=0).argmax())
        if len(self.languages) == 1:
            return np.zeros(len(scores), dtype=np.int64)
        # Any other path leaves this language for one or more runs of words. If no run gains
        # what its switches cost, two inside the text and one at either end, it is the best.
        gain = np.delete(scores, only, axis=1).max(axis=1) - scores[:, only]
        total = np.concatenate([[0.0], np.cumsum(gain)])
        lowest = np.minimum.accumulate(total)
        if (total - lowest).max() <= 2 * self.switch and max(total.max(), total[-1] - lowest[-1]) <= self.switch:
            return np.full(len(scores), only)
        best, came_from = scores[0].tolist(), []
        for word in scores[1:].tolist():
            top = max(best)
            origin, after = best.index(top), top - self.switch
            came_from.append([origin if after > b else i for i, b in enumerate(best)])
            best = [max(b, after) + s for b, s in zip(best, word)]
        path = [best.index(max(best))]
        for origins in reversed(came_from):
            path.append(origins[path[-1]])
        return np.array(path[::-1])

    def label(self, text: str | None) -> tuple[str, float, list[dict]]:
        """Main language, its share of the letters, and the spans ``start, end, lang`` in characters."""
        scores, starts, ends, sizes, before = [], [], [], [], 0
        for part in parts(text or ""):
            words = read_words(part)
            if len(words.start):
                letter_scores = self.triples[words.triple]
                scores.append(np.add.reduceat(letter_scores, words.start, axis=0) + self.scripts[words.script])
                last = np.append(words.start[1:], len(words.position)) - 1
                starts.append(words.position[words.start] + before)
                ends.append(words.position[last] + 1 + before)
                sizes.append(last + 1 - words.start)
            before += len(part)
        if not scores or not self.languages:
            return UNKNOWN, 0.0, []
        path = self.best_path(np.concatenate(scores).astype(np.float64))
        starts, ends = np.concatenate(starts), np.concatenate(ends)
        share = np.bincount(path, weights=np.concatenate(sizes), minlength=len(self.languages))
        first = np.flatnonzero(np.diff(path, prepend=-1))
        last = np.append(first[1:], len(path)) - 1
        spans = [{"start": int(starts[a]), "end": int(ends[b]), "lang": self.languages[path[a]]} for a, b in zip(first, last)]
        main = int(share.argmax())
        return self.languages[main], float(share[main] / share.sum()), spans


def fit_languages(df: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = 2000,
                  switch: float = 12.0, seed: int = 42) -> LanguageModel:
    """Learn from whole texts of known language, about ``per_language`` of each.

    ``switch`` is what changing the language costs, in units of log chance. Rows without
    text or language teach nothing; without any such row the model knows no language."""
    known = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    numbered = known.select("id", "text", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int").alias("lang")) \
        if languages else known.selectExpr("id", "text", "0 as lang")
    sample = labelled_sample(numbered, "id", "lang", per_language, seed)

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            counts: dict[int, np.ndarray] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                own = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), dtype=np.int64))
                for part in parts(text.as_py()):
                    words = read_words(part)
                    own[:BUCKETS] += np.bincount(words.triple, minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
            rows = [(lang, i, int(own[i])) for lang, own in counts.items() for i in np.flatnonzero(own).tolist()]
            return dict(zip(["lang", "feature", "uses"], zip(*rows) if rows else [[]] * 3))
        return convert

    texts = numbered.join(F.broadcast(sample.select("id")), "id", "left_semi")
    uses = map_batches(texts, start, "lang int, feature int, uses long").groupBy("lang", "feature").agg(F.sum("uses").alias("uses"))
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    found = uses.toPandas()  # at most one row per language and feature
    table[found["feature"], found["lang"]] = found["uses"]
    triples, scripts = table[:BUCKETS], table[BUCKETS:]
    chance = np.log((triples + 0.5) / (triples.sum(axis=0) + 0.5 * BUCKETS))
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(
        languages, (chance - chance.mean(axis=1, keepdims=True)).astype(np.float32) if languages else chance,
        np.where(written | ~written.any(axis=1, keepdims=True), 0.0, OTHER_SCRIPT), switch)


def label_languages(df: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """``id, lang, score, spans`` for every row, from the whole text alone.

    The language is that of most letters, the score its share of them. Null texts and
    texts without a letter are ``und`` with score 0 and no span."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            labels = [model.label(t.as_py()) for t in batch.column("text")]
            return {"id": batch.column("id")} | dict(zip(["lang", "score", "spans"], zip(*labels) if labels else [[]] * 3))
        return convert

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, start, "id long, lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
