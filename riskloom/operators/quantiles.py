"""Exact medians and percentiles that never hold a whole group in one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in memory.
Here an approximate sketch (bounded memory, map-side partial aggregation)
first brackets the wanted rank: a Greenwald-Khanna sketch of accuracy ``A``
misplaces ranks by at most ``n / A``, so the values at ranks ``q·n ± 2n/A``
enclose the exact answer. Only rows inside that narrow band are then counted
per distinct value, and a running count over the band finds the exact order
statistics. Heavy repeats collapse in the per-value count, so a value that
fills a third of the group costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.evaluation import running_totals

DEFAULT_ACCURACY = 100_000
WHOLE_GROUP = 100_000


def exact_percentiles(df: DataFrame, group_cols: list[str], value: str, probs: list[float],
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group.

    Null and NaN values are ignored. Returns ``group_cols`` plus ``n`` and one
    column ``p_<i>`` per entry of ``probs``."""
    clean = df.select(*group_cols, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    # The sketch's rank error is at most n / accuracy; a few ranks more absorb
    # differences in how a rank maps to a position. In groups up to WHOLE_GROUP
    # rows those few ranks weigh more, so the band is the whole, small group.
    slack = 2.0 / accuracy + 3.0 / WHOLE_GROUP
    small = F.col("n") <= WHOLE_GROUP
    bounds = []
    for p in probs:
        lo, hi = max(0.0, p - slack), min(1.0, p + slack)
        bounds += [lo, hi]
    sketch = clean.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", bounds, accuracy).alias("_b"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # Ranks (0-based) of the two order statistics around each percentile.
    rank_cols = {}
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        rank_cols[f"_lo{i}"] = F.floor(pos)
        rank_cols[f"_hi{i}"] = F.ceil(pos)
        rank_cols[f"_fr{i}"] = pos - F.floor(pos)
        rank_cols[f"_blo{i}"] = F.when(small | (F.lit(p - slack) <= 0), F.col("_min")).otherwise(F.col("_b")[2 * i])
        rank_cols[f"_bhi{i}"] = F.when(small | (F.lit(p + slack) >= 1), F.col("_max")).otherwise(F.col("_b")[2 * i + 1])
    sketch = sketch.withColumns(rank_cols)

    results = sketch.select(*group_cols, "n")
    for i in range(len(probs)):
        band = sketch.select(*group_cols, F.col(f"_blo{i}").alias("_lo_v"), F.col(f"_bhi{i}").alias("_hi_v"),
                             F.col(f"_lo{i}").alias("_rlo"), F.col(f"_hi{i}").alias("_rhi"),
                             F.col(f"_fr{i}").alias("_frac"))
        picked = _pick_ranks(clean, band, group_cols)
        results = results.join(F.broadcast(picked.withColumnRenamed("_p", f"p_{i}")), group_cols, "left")
    return results


def _pick_ranks(clean: DataFrame, band: DataFrame, group_cols: list[str]) -> DataFrame:
    """Values at ranks ``_rlo`` and ``_rhi`` of each group, interpolated by ``_frac``."""
    # The band has one row per group, of which reports have a few.
    tagged = clean.join(F.broadcast(band), group_cols)
    below = tagged.groupBy(*group_cols).agg(F.count_if(F.col("_v") < F.col("_lo_v")).alias("_below"))
    in_band = (
        tagged.where((F.col("_v") >= F.col("_lo_v")) & (F.col("_v") <= F.col("_hi_v")))
        .groupBy(*group_cols, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        in_band.join(F.broadcast(below), group_cols)
        .join(F.broadcast(band.select(*group_cols, "_rlo", "_rhi", "_frac")), group_cols)
        .withColumn("_end", F.col("_below") + F.sum("_c").over(w))  # exclusive end rank of this value
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )
    def hit(rank: str) -> Column:
        return (F.col("_start") <= F.col(rank)) & (F.col(rank) < F.col("_end"))

    picked = running.groupBy(*group_cols).agg(
        F.max(F.when(hit("_rlo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(hit("_rhi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    interpolated = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    )
    return picked.select(*group_cols, interpolated.alias("_p"))


def overall_percentiles(df: DataFrame, value: str, probs: list[float]) -> DataFrame:
    """One row with the exact, linearly interpolated percentiles ``p_<i>`` of a whole column.

    Distinct values are counted and dealt out by range, so no task holds them all."""
    counts = df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(F.col(value).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"))
    running = running_totals(counts, ["rows"])
    n = running.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    def at(rank: int) -> Column:  # 0-based, from the smallest
        from_top = n - 1 - rank
        return F.max(F.when((F.col("above_rows") <= from_top) & (from_top < F.col("above_rows") + F.col("rows")), F.col("score")))

    picked = []
    for i, p in enumerate(probs):
        place = p * max(n - 1, 0)
        low = int(place)
        low_value, high_value = at(low), at(min(low + 1, max(n - 1, 0)))
        picked.append((low_value + (high_value - low_value) * (place - low)).alias(f"p_{i}"))
    return running.agg(*picked)
