"""Feature statistics stored per day, which add up to those of any period.

Each run stores a few figures and a quantile sketch for every day and feature it has rows of.
Periods are compared from these alone, however many transactions they hold. Late transactions
of an old day add a row to it, and a run that is repeated replaces what it stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.schema import FEATURES
from riskloom.sources.sinks import write_partitioned

# Items a sketch keeps per level. At 800 a median is off by less than 0.5 % of the ranks.
SKETCH_SIZE = 800
STATISTICS = "day date, feature string, rows long, mean double, squares double, sketch binary"


def daily_statistics(features: DataFrame) -> DataFrame:
    """``day, feature, rows, mean, squares, sketch`` of the values that aren't null or NaN.

    ``squares`` is the sum of squared distances from the mean. Rows without ``event_ts`` belong
    to no day."""

    def figures(feature: str) -> Column:
        number = F.col(feature).cast("double")
        value = F.when(~F.isnan(number), number)
        return F.struct(
            F.lit(feature).alias("feature"), F.count(value).alias("rows"), F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count(value)).alias("squares"),
            F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"))

    days = features.where(F.col("event_ts").isNotNull()).groupBy(F.to_date("event_ts").alias("day"))
    return days.agg(F.array(*map(figures, FEATURES)).alias("figures")).select("day", F.inline("figures")).where("rows > 0")


def add_statistics(features: DataFrame, path: str, run: int) -> None:
    """Store the daily statistics of what run number ``run`` added."""
    write_partitioned(daily_statistics(features).withColumn("run", F.lit(run)), path, ["run"])


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The stored statistics; no rows before the first run."""
    try:
        return spark.read.schema(f"{STATISTICS}, run int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], f"{STATISTICS}, run int")
        raise


def period_statistics(daily: DataFrame, period: Column) -> DataFrame:
    """``feature, split, mean, median, std`` of each period. ``period`` names the one a ``day``
    is in, or is null for days that don't count. Only the medians are approximate."""
    rows = daily.withColumn("split", period).where(F.col("split").isNotNull())
    together = Window.partitionBy("feature", "split")
    mean = F.sum(F.col("rows") * F.col("mean")).over(together) / F.sum("rows").over(together)
    apart = F.col("squares") + F.col("rows") * F.pow(F.col("mean") - F.col("period_mean"), F.lit(2))
    return rows.withColumn("period_mean", mean).groupBy("feature", "split").agg(
        F.first("period_mean").alias("mean"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("sketch"), F.lit(0.5)).alias("median"),
        F.when(F.sum("rows") > 1, F.sqrt(F.sum(apart) / (F.sum("rows") - 1))).alias("std"))
