"""The stream's JSON event envelope: wrap history rows, flatten landed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.gate import event_id
from riskloom.schema import DEFAULT_SOURCE, ENVELOPE_FIELDS, RAW_COLUMNS

# Columns of a flattened event: envelope fields, then every raw payload column as text.
FLAT_COLUMNS = ENVELOPE_FIELDS + [c for c in RAW_COLUMNS if c not in ENVELOPE_FIELDS]

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def wrap(rows: DataFrame, run_time: Column) -> DataFrame:
    """One JSON envelope per history row.

    The payload holds every column as a JSON string: the row index under the
    empty key, a null cell as the empty string, text unchanged."""
    value_columns = [c for c in rows.columns if c not in ("row_index", "copy_key")]
    entries = [F.lit(""), F.coalesce(F.col("row_index").cast("string"), F.lit(""))]
    for name in value_columns:
        entries += [F.lit(name), F.coalesce(F.col(name).cast("string"), F.lit(""))]
    envelope = F.struct(
        event_id().alias("event_id"),
        F.col("trans_date_trans_time").alias("event_time"),
        F.date_format(run_time, ISO_UTC).alias("ingestion_time"),
        F.lit(DEFAULT_SOURCE).alias("source"),
        F.create_map(*entries).alias("payload"),
    )
    return rows.select("row_index", event_id().alias("event_id"), F.to_json(envelope, {"ignoreNullFields": "false"}).alias("body"))
