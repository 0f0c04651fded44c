"""Writers for the lake layers.

Silver and quarantine are partitioned by ``ingest_path``; the audit table by
``run_date``. Overwrites are dynamic, so a job replaces only the partitions it
produced. Quarantine, audit and statistics are rebalanced first, so that a few
rows from many tasks land in few files. Silver holds nearly all rows a task has
read, so its files are large enough as they are, and it is written unshuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _dynamic_overwrite(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite",
                      max_records_per_file: int = 5_000_000, rebalance: bool = True) -> None:
    _dynamic_overwrite(df.sparkSession)
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_silver(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_partitioned(df, path, ["ingest_path"], mode, rebalance=False)


def write_quarantine(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_partitioned(df, path, ["ingest_path"], mode)


def write_audit(metrics: DataFrame, path: str) -> None:
    """Write audit rows under ``run_date``; a rerun on the same day replaces that day."""
    dated = metrics.withColumn("run_date", F.to_date("run_time"))
    write_partitioned(dated.coalesce(1), path, ["run_date"], "overwrite")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def _detached(spark: SparkSession, table: str) -> DataFrame:
    """A stored table as a DataFrame that outlives its definition, which is dropped; the files stay."""
    stored = spark.table(table)
    stored.schema  # resolved now, while the definition exists
    spark.sql(f"DROP TABLE {table}")
    return stored


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` at ``path`` in ``buckets`` hash buckets of ``keys``, each one sorted file, and
    return it as stored. Joins and groupings on the keys then read bucket by bucket, unshuffled."""
    table = f"bucketed_{uuid.uuid4().hex}"
    (
        df.repartition(buckets, *keys).write.format("parquet").mode("overwrite")
        .bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    )
    return _detached(df.sparkSession, table)


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], buckets: int) -> DataFrame:
    """What ``write_bucketed`` stored at ``path``, also in a later session. Only a table
    definition tells Spark of the buckets, so one is made for the time it takes to read it."""
    table = f"bucketed_{uuid.uuid4().hex}"
    names = ", ".join(f"`{key}`" for key in keys)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
              f"CLUSTERED BY ({names}) SORTED BY ({names}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return _detached(spark, table)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder lineage is cut in: the one ``spark.checkpoint.dir`` names, else
    one under the warehouse, which driver and executors share as well."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        )
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder for what one job stores on its way."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it as stored. What follows reads
    only the columns it needs, where a checkpoint is read whole."""
    path = work_folder(df.sparkSession, "stored")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder, so later actions read
    it back instead of recomputing its plan, also after executors are lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
