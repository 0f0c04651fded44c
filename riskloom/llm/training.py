"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from heapq import nsmallest
from itertools import repeat

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1_000_000


def hash_share(id_col: str, seed: int):
    """A number from 0 to 1 that depends on the ID and the seed alone."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(HASH_STEPS)) / HASH_STEPS


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, per_class: int, seed: int = 42) -> DataFrame:
    """``id, label`` of about ``per_class`` labelled rows of each class, chosen by a hash of the ID.

    Rows without ID or label take no part; of repeated IDs the highest label counts."""
    known = (
        labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    wanted = F.lit(0.0)
    for row in known.groupBy("label").count().collect():
        wanted = F.when(F.col("label") == row["label"], per_class / row["count"]).otherwise(wanted)
    return known.where(hash_share("id", seed) < wanted)


def copy_signature(text: str) -> int:
    """A number made of the text's four smallest hashes of three-word shingles.

    Near copies mostly share all four, texts with only a header or footer in common hardly ever.
    Keeping one text per signature and class stops a text copied many times from
    teaching a classifier its own words."""
    words = text.encode().split()
    shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 2 else [b" ".join(words)]
    smallest = nsmallest(4, set(map(xxhash.xxh64_intdigest, shingles, repeat(7))))
    return xxhash.xxh64_intdigest(repr(smallest)) >> 1
