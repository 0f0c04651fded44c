"""The daily overview as stored totals, brought up to date by what each run adds.

Each run has a number. It adds its accepted events to Silver and then stores a new version of
the overview under that number, in one file. That file completes the run: readers take the
newest version, and events of a run without one don't count and are written anew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import gate
from riskloom.plans.ingest import run_time_now, stream_lines
from riskloom.plans.scores import run_scores
from riskloom.plans.serving import investigation
from riskloom.schema import silver_fields
from riskloom.sources import sinks
from riskloom.sources.tables import history_rows

GROUP = ["transaction_date", "state"]
TOTALS = """transaction_date date, state string, transaction_count long, transaction_value double,
flagged_transaction_count long, flagged_transaction_value double, total_probability double, actual_fraud_count long"""
SUMMED = [column.split()[0] for column in TOTALS.replace("\n", " ").split(", ")][2:]


def totals(scored: DataFrame) -> DataFrame:
    """Figures per day and state that add up over runs."""
    flagged = F.col("predicted_fraud") == 1
    return scored.groupBy(F.to_date("event_time").alias("transaction_date"), "state").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amt").alias("transaction_value"),
        F.count_if(flagged).alias("flagged_transaction_count"),
        F.sum(F.when(flagged, F.col("amt")).otherwise(0.0)).alias("flagged_transaction_value"),
        F.sum("fraud_probability").alias("total_probability"), F.count_if(F.col("is_fraud") == 1).alias("actual_fraud_count"))


def last_run(spark: SparkSession, lake: str) -> int | None:
    """The number of the last complete run; None before the first."""
    try:
        return spark.read.schema(f"{TOTALS}, run long").parquet(f"{lake}/overview").agg(F.max("run")).first()[0]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_totals(spark: SparkSession, lake: str, run: int | None) -> DataFrame:
    if run is None:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(f"{TOTALS}, run long").parquet(f"{lake}/overview").where(F.col("run") == run).drop("run")


def read_overview(spark: SparkSession, lake: str) -> DataFrame:
    """The stored overview, in the columns of ``vw_executive_overview``."""
    return _shown(stored_totals(spark, lake, last_run(spark, lake)))


def _shown(rows: DataFrame) -> DataFrame:
    average = F.col("total_probability") / F.col("transaction_count")
    return rows.withColumn("total_probability", average).withColumnRenamed("total_probability", "average_fraud_probability")


def add_events(spark: SparkSession, lake: str, received: DataFrame, scores: DataFrame) -> DataFrame:
    """Gate ``received`` (in gate shape) against the lake's Silver and add what it accepts to both
    Silver and the overview. Only accepted events are counted, never those of earlier runs.

    Returns the groups that gained transactions, as they are now, with ``new_transaction_count``."""
    last = last_run(spark, lake)
    known = None
    if last is not None:
        silver = spark.read.schema(", ".join([*silver_fields(), "run long"])).parquet(f"{lake}/silver")
        known = silver.where(F.col("run") <= last).select("event_id")
    run = 0 if last is None else last + 1
    gate.run_gate(received, run_time_now(), known).accepted().withColumn("run", F.lit(run)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{lake}/silver")
    accepted = spark.read.schema(", ".join([*silver_fields(), "run long"])).parquet(f"{lake}/silver").where(F.col("run") == run).drop("run")
    gained = totals(investigation(scores, accepted)).withColumn("new_transaction_count", F.col("transaction_count"))
    before = stored_totals(spark, lake, last).withColumn("new_transaction_count", F.lit(0).cast("long"))
    # One row per day and state, so the new version fits one file, which appears as a whole.
    now = sinks.cut_lineage(before.unionByName(gained).groupBy(*GROUP).agg(
        *[F.sum(name).alias(name) for name in [*SUMMED, "new_transaction_count"]]).coalesce(1))
    now.drop("new_transaction_count").withColumn("run", F.lit(run)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{lake}/overview")
    return _shown(now.where("new_transaction_count > 0"))


def overview_update(spark: SparkSession, root: str, since: str = "2024-11-10 00:00:00") -> DataFrame:
    """What the stream lines from ``since`` on (time of arrival, UTC) change in an overview stored before them."""
    lake, scores = sinks.work_folder(spark, "overview"), run_scores(spark, root)
    lines = stream_lines(spark, root)
    first_new = lines.where(F.col("enqueued_at") >= F.lit(since).cast("timestamp")).agg(F.min("seq_no")).first()[0]
    is_new = F.lit(False) if first_new is None else F.col("seq_no") >= first_new
    history = gate.prepare_history(history_rows(spark, root), run_time_now())
    add_events(spark, lake, history.unionByName(gate.prepare_events(lines.where(~is_new))), scores)
    return add_events(spark, lake, gate.prepare_events(lines.where(is_new)), scores)
