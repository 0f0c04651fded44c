"""Key-level reductions and contract checks on keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (e.g. latest time, then
    highest id). Done as one aggregate of ``max(struct(order..., row...))``, so
    repeats of a hot key collapse map-side instead of meeting in one task."""
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]).alias("_latest")
    picked = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + others]).select(*df.columns)


def key_profile(sides: DataFrame, side: str, key: str) -> DataFrame:
    """Per side: rows, null keys, distinct non-null keys and keys seen more than once.

    Counting per (side, key) first is a map-side combined aggregate, so a key
    repeated a billion times is one row by the time it is shuffled."""
    per_key = sides.groupBy(side, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(side).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull()).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
    )


def missing_columns(df: DataFrame, required: list[str]) -> Column:
    """Sorted required columns absent from ``df``, as a literal array column."""
    absent = sorted(c for c in required if c not in df.columns)
    return F.array(*[F.lit(c) for c in absent]).cast("array<string>")


def list_difference(left: Column, right: Column) -> Column:
    """Elements of ``left`` not in ``right``, keeping ``left``'s order."""
    return F.filter(left, lambda x: ~F.array_contains(right, x))
