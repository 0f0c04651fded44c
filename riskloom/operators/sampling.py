"""Exact-size, repeatable samples.

Rows are ordered by a seeded 64-bit hash of their key, which makes the sample
independent of partitioning and file layout, and uniform over rows. Taking the
``n`` smallest hashes directly would merge ``n`` rows from every task in one
final task; instead a hash cut slightly above the expected ``n/N`` quantile
pre-filters the rows (a Chernoff margin makes a short fall vanishingly
unlikely, and a short fall simply widens the cut), so the final top-``n`` only
sees about ``n`` candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.sinks import cut_lineage

_SPAN = 2.0 ** 64


def seeded_order(key: str, seed: int) -> Column:
    """Uniform value in [0, 1) from a seeded hash of ``key``; ties broken by the key."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key)).cast("double")
    return (h + F.lit(2.0 ** 63)) / F.lit(_SPAN)


def seeded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the same for the same input, ``n`` and ``seed``."""
    ordered = df.withColumn("_u", seeded_order(key, seed))
    total = ordered.count()
    if total <= n:
        return ordered.drop("_u")
    expected = n / total
    margin = 6.0 * math.sqrt(max(expected * (1 - expected) / total, 1e-18)) + 64.0 / total
    cut = min(1.0, expected + margin)
    while True:
        candidates = ordered.where(F.col("_u") < F.lit(cut))
        if cut >= 1.0 or candidates.count() >= n:
            break
        cut = min(1.0, cut * 2)
    return candidates.orderBy("_u", key).limit(n).drop("_u")


def stratified_sample(df: DataFrame, key: str, stratum: str, n: int, seed: int = 42) -> DataFrame:
    """``min(stratum rows, max(1, n // strata))`` rows from each stratum present,
    topped up from the remaining rows in hash order, cut to ``n``.

    Strata are few (a closed set of bands), so each per-stratum pick is a
    bounded top-k; nothing gathers a whole stratum in one task."""
    ordered = cut_lineage(df.select(key, stratum, seeded_order(key, seed).alias("_u")))
    present = [r[0] for r in ordered.select(stratum).distinct().collect()]
    if not present:
        return df.select(key, stratum).limit(0)
    per = max(1, n // len(present))
    chosen = None
    for value in present:
        part = ordered.where(F.col(stratum).eqNullSafe(F.lit(value))).orderBy("_u", key).limit(per)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = chosen.withColumn("_pri", F.lit(0))
    rest = ordered.join(chosen.select(key), key, "left_anti").orderBy("_u", key).limit(n).withColumn("_pri", F.lit(1))
    return chosen.unionByName(rest).orderBy("_pri", "_u", key).limit(n).select(key, stratum)
