"""Bronze-to-Silver: land the history export and the event stream through one gate.

Query functions take ``(spark, root)`` where ``root`` is the folder holding
the landed tables, and return DataFrames. ``bronze_to_silver`` is the job
that writes Silver, quarantine and the audit table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import envelope as env
from riskloom.operators import gate
from riskloom.schema import INGEST_BATCH, INGEST_STREAM
from riskloom.sources import sinks
from riskloom.sources.tables import event_log, history_rows, read_history_csv, read_landed_jsonl, silver_scan, with_copy_key


def run_time_now() -> Column:
    """The run's UTC time as one literal, so every output of a run carries the same value."""
    return F.lit(datetime.now(timezone.utc)).cast(T.TimestampType())


def first_rows(history: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` history rows in file order (all when ``limit`` is None)."""
    if limit is None:
        return history
    return history.orderBy("row_index", "copy_key").limit(limit)


def history_gate(spark: SparkSession, root: str, run_time: Column | None = None,
                 limit: int | None = None) -> gate.GateResult:
    run_time = run_time if run_time is not None else run_time_now()
    prepared = gate.prepare_history(first_rows(history_rows(spark, root), limit), run_time)
    return gate.run_gate(prepared, run_time)


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    return with_copy_key(event_log(spark, root))


def stream_gate(spark: SparkSession, root: str, run_time: Column | None = None,
                stored_ids: DataFrame | None = None) -> gate.GateResult:
    run_time = run_time if run_time is not None else run_time_now()
    prepared = gate.prepare_events(stream_lines(spark, root))
    return gate.run_gate(prepared, run_time, stored_ids)


def landed_gate(spark: SparkSession, bronze: str, run_time: Column | None = None) -> gate.GateResult:
    """Gate the event files landed under ``bronze``, without earlier Silver.

    Lines arrive by partition name, compared as text, then by their place in the partition."""
    run_time = run_time if run_time is not None else run_time_now()
    lines = read_landed_jsonl(spark, bronze).withColumn("copy_key", F.monotonically_increasing_id())
    # One row per source partition: a bounded broadcast.
    names = lines.select("partition").distinct()
    ranked = names.select("partition", (F.lit(gate.RANK_STREAM) + F.row_number().over(Window.orderBy("partition"))).alias("arrival_rank"))
    return gate.run_gate(gate.prepare_events(lines.join(F.broadcast(ranked), "partition")), run_time)


def received(spark: SparkSession, root: str, run_time: Column, stream_only: bool = False,
             batch_limit: int | None = None) -> DataFrame:
    """The rows of both sources in gate shape, every value still the text that arrived."""
    stream = gate.prepare_events(stream_lines(spark, root))
    if stream_only:
        return stream
    return gate.prepare_history(first_rows(history_rows(spark, root), batch_limit), run_time).unionByName(stream)


def full_gate(spark: SparkSession, root: str, run_time: Column | None = None,
              stream_only: bool = False, batch_limit: int | None = None) -> gate.GateResult:
    """History and stream through one gate, history first."""
    run_time = run_time if run_time is not None else run_time_now()
    return gate.run_gate(received(spark, root, run_time, stream_only, batch_limit), run_time)


# ---- query functions -------------------------------------------------------

def gate_batch_history(spark: SparkSession, root: str) -> DataFrame:
    """Accepted history rows, typed, one per event ID."""
    return history_gate(spark, root).accepted()


def gate_stream_replay(spark: SparkSession, root: str) -> DataFrame:
    """Accepted stream events with no earlier Silver consulted."""
    return stream_gate(spark, root).accepted()


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as the full run produces it: history and stream, history first."""
    return full_gate(spark, root).accepted()


def gate_full_run(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root)


def gate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every row the full run rejects, with its first failing rule."""
    return full_gate(spark, root).quarantine_report()


def gate_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Audit counts of the full run, per path and in total."""
    return full_gate(spark, root).metrics()


def gate_incremental_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream events newly accepted against the Silver of an earlier history run."""
    stored = history_gate(spark, root).accepted().select("event_id")
    return stream_gate(spark, root, stored_ids=stored).accepted()


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per path and reason, with their share of the path's received rows."""
    result = full_gate(spark, root)
    return reason_counts(result.rows)


def reason_counts(gated_rows: DataFrame) -> DataFrame:
    received = gated_rows.groupBy("ingest_path").agg(F.count(F.lit(1)).alias("_received"))
    counts = (
        gated_rows.where(F.col("quarantine_reason").isNotNull())
        .groupBy("ingest_path", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # ``received`` holds one row per ingestion path: a bounded broadcast.
    return counts.join(F.broadcast(received), "ingest_path").select(
        "ingest_path", "quarantine_reason", "rows",
        (F.col("rows") / F.col("_received")).alias("share"),
    )


def lost_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that only ever appear among rejected rows, with the reasons and paths."""
    rejected = F.col("quarantine_reason").isNotNull()
    per_transaction = full_gate(spark, root).rows.where(F.col("trans_num") != "").groupBy("trans_num").agg(
        F.count_if(rejected).alias("attempts"),
        F.count_if(~rejected).alias("_accepted"),
        F.sort_array(F.collect_set("quarantine_reason")).alias("reasons"),
        F.sort_array(F.collect_set("ingest_path")).alias("ingest_paths"),
    )
    return per_transaction.where("_accepted = 0").drop("_accepted")


def repeated_purchases(rows: DataFrame) -> DataFrame:
    """Per ``trans_num`` on several accepted rows: the copies, what differs between them, and their surplus value.

    ``rows`` are gated rows with ``amt_text``, the amount as received."""
    accepted = rows.where(F.col("quarantine_reason").isNull() & (F.col("trans_num") != "")).withColumn(
        "order", F.struct("arrival_rank", "arrival_id", "copy_key"))
    repeated = accepted.groupBy("trans_num").agg(F.count(F.lit(1)).alias("copies"), F.min("order").alias("original")).where("copies > 1")
    texts = {"trans_date_trans_time": "trans_date_trans_time", "cc_num": "cc_num", "amt": "amt_text", "merchant": "merchant"}
    differing = [F.when(F.min(F.coalesce(text, F.lit(""))) != F.max(F.coalesce(text, F.lit(""))), F.lit(name)) for name, text in texts.items()]
    return accepted.join(repeated, "trans_num").groupBy("trans_num").agg(
        F.first("copies").alias("copies"),
        F.sort_array(F.collect_set("event_id")).alias("event_ids"), F.sort_array(F.collect_set("ingest_path")).alias("ingest_paths"),
        F.array_compact(F.array(*differing)).alias("differing_columns"),
        F.sum(F.when(F.col("order") != F.col("original"), F.col("amt"))).alias("surplus_value"))


def double_counted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Purchases that Silver holds under several event IDs, as deliveries wrote them differently."""
    run_time = run_time_now()
    rows = received(spark, root, run_time).withColumn("amt_text", F.col("amt"))
    return repeated_purchases(gate.run_gate(rows, run_time).rows)


def event_id_hash(spark: SparkSession, root: str) -> DataFrame:
    """Every history row with the event ID the stream producer would give it."""
    return history_rows(spark, root).select("row_index", gate.event_id().alias("event_id"))


def envelope_wrap(spark: SparkSession, root: str) -> DataFrame:
    """History rows as stream event envelopes, ready to replay through the stream path."""
    return env.wrap(history_rows(spark, root), run_time_now())


def envelope_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Landed event lines with payload fields lifted beside the envelope fields."""
    flat = gate.flatten_envelopes(event_log(spark, root).select("seq_no", "body"))
    return flat.select("seq_no", *env.FLAT_COLUMNS)


# ---- the job ---------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, root: str, lake: str, stream_only: bool = False,
                     batch_limit: int | None = None) -> DataFrame:
    """Full rebuild of Silver from both sources; writes Silver, quarantine and
    the audit rows (last). Returns the audit rows."""
    run_time = run_time_now()
    result = full_gate(spark, root, run_time, stream_only=stream_only, batch_limit=batch_limit)
    sinks.write_silver(result.accepted(), f"{lake}/silver")
    sinks.write_quarantine(result.quarantined(), f"{lake}/quarantine")
    paths = [INGEST_STREAM] if stream_only else None
    metrics = result.metrics(paths)
    sinks.write_audit(metrics, f"{lake}/dq_audit")
    return metrics


def store_side(result: gate.GateResult, lake: str, ingest_path: str) -> DataFrame:
    """Replace one ingestion path's Silver and quarantine, and write and return its audit row."""
    sinks.write_silver(result.accepted(), f"{lake}/silver")
    sinks.write_quarantine(result.quarantined(), f"{lake}/quarantine")
    metrics = result.metrics([ingest_path]).drop("ingest_path")
    sinks.write_audit(metrics, f"{lake}/dq_audit")
    return metrics


def history_to_silver(spark: SparkSession, root: str, lake: str, limit: int | None = None,
                      run_time: Column | None = None) -> DataFrame:
    """Land the history export alone; writes its Silver partition, quarantine and one audit row."""
    run_time = run_time if run_time is not None else run_time_now()
    return store_side(history_gate(spark, root, run_time, limit), lake, INGEST_BATCH)


def history_files_to_silver(spark: SparkSession, files: str, lake: str, run_time: Column | None = None) -> DataFrame:
    """Gate the history export from its CSV files; writes the same as ``history_to_silver``.

    Rows arrive in the order of the files' index column. Equal rows under one index are copies,
    and the gate stores rows before it picks one, so how the files are split makes no difference."""
    run_time = run_time if run_time is not None else run_time_now()
    prepared = gate.prepare_history(read_history_csv(spark, files), run_time)
    return store_side(gate.run_gate(prepared, run_time), lake, INGEST_BATCH)


def stream_to_silver(spark: SparkSession, root: str, lake: str, run_time: Column | None = None) -> DataFrame:
    """Gate the landed events against the history IDs already in Silver; replaces Silver's
    streaming partition, so that a rerun gives the same rows, and writes one audit row."""
    run_time = run_time if run_time is not None else run_time_now()
    stored = silver_scan(spark, f"{lake}/silver", INGEST_BATCH).select("event_id")
    return store_side(stream_gate(spark, root, run_time, stored_ids=stored), lake, INGEST_STREAM)


def landed_to_silver(spark: SparkSession, bronze: str, lake: str, run_time: Column | None = None) -> DataFrame:
    """Rebuild Silver's streaming partition from the event files landed under ``bronze``, when
    the stream can't be read again. The history's partition stays as it is."""
    return store_side(landed_gate(spark, bronze, run_time), lake, INGEST_STREAM)


# ---- reference SQL (DuckDB), used by the tests as an independent statement of the gate ----

_NUM = r"'^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_INF = r"'^\s*[+-]?(?i:inf|infinity)\s*$'"


def _sql_double(expr: str) -> str:
    parsed = f"(CASE WHEN regexp_matches({expr}, {_NUM}) OR regexp_matches({expr}, {_INF}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"
    return f"(CASE WHEN NOT isnan({parsed}) THEN {parsed} END)"


def _sql_int(expr: str, sql_type: str) -> str:
    d = _sql_double(expr)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {sql_type}) END)"


_TEXT = ["trans_date_trans_time", "cc_num", "merchant", "category", "first", "last", "gender",
         "street", "city", "state", "zip", "job", "dob", "trans_num", "merch_zipcode"]


def _typed_select(src: str) -> str:
    out = []
    for name in ["event_id", "ingest_path", "trans_date_trans_time", "cc_num", "merchant", "category",
                 "amt", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
                 "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat", "merch_long",
                 "is_fraud", "merch_zipcode", "event_time", "ingestion_time", "source"]:
        if name in ("amt", "lat", "long", "city_pop", "merch_lat", "merch_long"):
            out.append(f"{_sql_double(name)} AS {name}")
        elif name == "unix_time":
            out.append(f"{_sql_int(name, 'BIGINT')} AS {name}")
        elif name == "is_fraud":
            out.append(f"{_sql_int(name, 'INTEGER')} AS {name}")
        else:
            out.append(name)
    return f"SELECT arrival_rank, arrival_id, {', '.join(out)} FROM {src}"


_HISTORY_SQL = f"""
SELECT 0 AS arrival_rank, row_index AS arrival_id, 'batch' AS ingest_path,
  sha256(coalesce(trans_date_trans_time, '') || '|' || coalesce(cc_num, '') || '|' || coalesce(amt, '') || '|' || coalesce(merchant, '')) AS event_id,
  {', '.join(_TEXT)}, amt, lat, long, city_pop, unix_time, merch_lat, merch_long, is_fraud,
  trans_date_trans_time AS event_time, CAST(NULL AS TIMESTAMPTZ) AS ingestion_time,
  'sparkov_simulated_transactions' AS source
FROM card_txn_batch
"""

_EVENTS_SQL = """
SELECT 1 AS arrival_rank, seq_no AS arrival_id, 'streaming' AS ingest_path,
  j->>'$.event_id' AS event_id,
  """ + ",\n  ".join(f"j->>'$.payload.{c}' AS {c}" for c in _TEXT + ["amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud"]) + """,
  j->>'$.event_time' AS event_time, TRY_CAST(j->>'$.ingestion_time' AS TIMESTAMPTZ) AS ingestion_time,
  j->>'$.source' AS source
FROM (SELECT seq_no, CASE WHEN regexp_matches(body, '^\\s*[{]') AND json_valid(body) THEN CAST(body AS JSON) END AS j
      FROM txn_event_log WHERE NOT regexp_matches(coalesce(body, ''), '^\\s*$'))
"""

_RULES_SQL = """
CASE
  WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id'
  WHEN amt IS NULL THEN 'missing_amount'
  WHEN amt < 0 THEN 'negative_amount'
  WHEN NOT coalesce(lat BETWEEN -90 AND 90, false) THEN 'invalid_latitude'
  WHEN NOT coalesce(long BETWEEN -180 AND 180, false) THEN 'invalid_longitude'
  WHEN NOT coalesce(merch_lat BETWEEN -90 AND 90, false) THEN 'invalid_merchant_latitude'
  WHEN NOT coalesce(merch_long BETWEEN -180 AND 180, false) THEN 'invalid_merchant_longitude'
  WHEN NOT coalesce(is_fraud IN (0, 1), false) THEN 'invalid_fraud_flag'
END
"""

SILVER_COLUMN_LIST_SQL = ", ".join([
    "event_id", "ingest_path", "trans_date_trans_time", "cc_num", "merchant", "category",
    "amt", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat", "merch_long",
    "is_fraud", "merch_zipcode", "event_time", "ingestion_time", "source"])


def gated_rows_sql(sources: str) -> str:
    """DuckDB statement of the gate over ``sources`` ('history', 'events' or 'both');
    yields every received row with ``quarantine_reason``."""
    parts = {"history": [_HISTORY_SQL], "events": [_EVENTS_SQL], "both": [_HISTORY_SQL, _EVENTS_SQL]}[sources]
    union = " UNION ALL ".join(f"({p})" for p in parts)
    return f"""
WITH raw AS ({union}),
typed AS ({_typed_select('raw')}),
ruled AS (SELECT *, {_RULES_SQL} AS rule_reason FROM typed),
ranked AS (
  SELECT *, CASE WHEN rule_reason IS NULL THEN row_number() OVER (
      PARTITION BY CASE WHEN rule_reason IS NULL THEN event_id END,
                   rule_reason IS NULL
      ORDER BY arrival_rank, arrival_id) END AS rn
  FROM ruled)
SELECT *, coalesce(rule_reason, CASE WHEN rn > 1 THEN 'duplicate_event_id' END) AS quarantine_reason
FROM ranked
"""


# Stream events accepted with no earlier Silver.
GATE_STREAM_REPLAY_SQL = f"SELECT {SILVER_COLUMN_LIST_SQL} FROM ({gated_rows_sql('events')}) WHERE quarantine_reason IS NULL"

# Silver of the full run (history first); ingestion_time of history rows is the run time, so
# the SQL leaves it null.
SILVER_SQL = f"SELECT {SILVER_COLUMN_LIST_SQL} FROM ({gated_rows_sql('both')}) WHERE quarantine_reason IS NULL"

# Streaming rows newly accepted against the Silver of the history run.
GATE_INCREMENTAL_STREAM_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE ingest_path = 'streaming'"

# Rejected rows per path and reason with their share of the path's received rows.
QUARANTINE_REASON_COUNTS_SQL = f"""
WITH g AS ({gated_rows_sql('both')})
SELECT ingest_path, quarantine_reason, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM g g2 WHERE g2.ingest_path = g.ingest_path) AS share
FROM g WHERE quarantine_reason IS NOT NULL GROUP BY ingest_path, quarantine_reason
"""

# Event ID of every history row.
EVENT_ID_HASH_SQL = """
SELECT row_index, sha256(coalesce(trans_date_trans_time, '') || '|' || coalesce(cc_num, '') || '|'
       || coalesce(amt, '') || '|' || coalesce(merchant, '')) AS event_id
FROM card_txn_batch
"""

# Gate counts without the run time, per path and in total.
GATE_RUN_COUNTS_SQL = f"""
WITH g AS ({gated_rows_sql('both')}),
p AS (SELECT ingest_path, count(*) AS rows_received, count(*) FILTER (WHERE quarantine_reason IS NULL) AS rows_valid,
             count(*) FILTER (WHERE quarantine_reason = 'duplicate_event_id') AS duplicate_rows FROM g GROUP BY ingest_path
      UNION ALL
      SELECT 'all', count(*), count(*) FILTER (WHERE quarantine_reason IS NULL),
             count(*) FILTER (WHERE quarantine_reason = 'duplicate_event_id') FROM g)
SELECT ingest_path, CAST(rows_received AS BIGINT) AS rows_received, CAST(rows_valid AS BIGINT) AS rows_valid,
       CAST(rows_received - rows_valid AS BIGINT) AS rows_quarantined, CAST(duplicate_rows AS BIGINT) AS duplicate_rows,
       coalesce(duplicate_rows / nullif(rows_received, 0), 0) AS duplicate_rate,
       coalesce(rows_valid / nullif(rows_received, 0), 0) AS dq_pass_rate
FROM p
"""
