"""Readers for the landed tables and the lake layers.

Every reader takes its location as an argument. Table readers add a
``copy_key``: a deterministic per-physical-row number built from the file
path and the row's position in that file, so that exact copies of a row can
still be told apart (and exactly one of them accepted) whatever the split of
files into tasks.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import RAW_COLUMNS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, names: list[str]) -> tuple:
    """The tables' files with their sizes and times, which change when a table is written anew."""
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    return tuple(sorted(tuple(row) for name in names for row in read_table(spark, root, name).select(*file).distinct().collect()))


def physical_row_key() -> Column:
    """64-bit key of the physical row: hash of file path and row position."""
    return F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def row_key(df: DataFrame) -> Column:
    """A key that tells every row of ``df`` apart: that of the physical row, or its place if ``df`` isn't read from files."""
    return physical_row_key() if _has_metadata(df) else F.monotonically_increasing_id()


def with_copy_key(df: DataFrame) -> DataFrame:
    return df.withColumn("copy_key", row_key(df))


def _has_metadata(df: DataFrame) -> bool:
    try:
        df.select("_metadata.row_index").schema
        return True
    except Exception:
        return False


def history_rows(spark: SparkSession, root: str) -> DataFrame:
    """The history export as landed: ``row_index`` plus every raw column as text."""
    return with_copy_key(read_table(spark, root, "card_txn_batch"))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """History rows from the CSV files under ``path``, every cell as text; fail when there is no file.

    The unnamed index column (``_c0``, ``Unnamed: 0`` or an empty header) becomes ``row_index``,
    which orders the rows however they are spread over files; columns not in the raw contract
    pass through. Cells come back as they were written, but an empty one is null."""
    reader = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', recursiveFileLookup=True)
    try:
        df = reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no history file under {path}") from error
        raise
    index = next((name for name in df.columns if name in ("_c0", "Unnamed: 0", "")), None)
    if index is None:
        raise ValueError(f"history files under {path} have no unnamed index column")
    cells = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in df.columns if name != index]
    missing = [F.lit(None).cast("string").alias(name) for name in RAW_COLUMNS if name not in df.columns]
    return df.select(F.col(f"`{index}`").try_cast(T.LongType()).alias("row_index"), *cells, *missing)


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """Landed event lines: ``seq_no``, ``partition_id``, ``enqueued_at``, ``body``."""
    return read_table(spark, root, "txn_event_log")


def landed_line(seq_no: Column, body: Column) -> Column:
    """A line of landed Bronze: the event's JSON text, and its place in the source partition."""
    return F.concat(F.lit('{"seq_no":'), seq_no, F.lit(',"body":'), body, F.lit("}"))


def read_landed_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Landed Bronze lines in any ``.jsonl`` file below ``path``; fail when there is no such file.

    Returns ``partition`` (name of the ``partition=<id>`` folder), ``seq_no`` and ``body``,
    the JSON text as it was landed. Blank lines are skipped; other lines that ``landed_line``
    did not write come back whole as ``body``, after all numbered ones."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.jsonl").text(path)
    if not any(file.endswith(".jsonl") for file in lines.inputFiles()):
        raise FileNotFoundError(f"no landed .jsonl file under {path}")
    written = r'(?s)^\{"seq_no":(-?[0-9]+),"body":(.*)\}$'
    numbered = F.col("value").rlike(written)
    return lines.where(F.trim("value") != "").select(
        F.regexp_extract("_metadata.file_path", "partition=([^/]*)", 1).alias("partition"),
        F.when(numbered, F.regexp_extract("value", written, 1).cast("long")).otherwise(F.lit(2**63 - 1)).alias("seq_no"),
        F.when(numbered, F.regexp_extract("value", written, 2)).otherwise(F.col("value")).alias("body"))


def silver_scan(spark: SparkSession, silver_path: str, ingest_path: str | None = None) -> DataFrame:
    """Read stored Silver, optionally one ingestion path; fail when nothing is stored."""
    df = spark.read.parquet(silver_path)
    if ingest_path is not None:
        df = df.where(F.col("ingest_path") == ingest_path)
    if df.limit(1).count() == 0:
        raise FileNotFoundError(f"no Silver rows under {silver_path} for {ingest_path or 'any path'}")
    return df
