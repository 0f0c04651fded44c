"""The data-quality gate shared by the history file, the event stream and
incremental stream runs.

Rows from every source are brought to one shape (``prepare_history``,
``prepare_events``), parsed and checked against the ordered rules
(``classify``), then deduplicated on ``event_id`` (``deduplicate``): among
rows that pass the rules, the earliest-arriving row of an ID is accepted and
every other is a ``duplicate_event_id``. Arrival order is the source rank
(history before stream), then ``row_index`` or ``seq_no``, then the physical
row key that separates exact copies.

Only rows whose ID may occur again take part in the search for duplicates. A bitmap of
bounded size tells them from the rest, which is never shuffled. The winner of each such ID
comes from an aggregate with a map-side partial step (a hot ID costs one row per map task),
and its rows are then marked by an equi-join that adaptive execution can split when one ID
holds a large share of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.parsing import is_one_json_value, parse_number
from riskloom.schema import (
    DEFAULT_SOURCE,
    ENVELOPE_FIELDS,
    INGEST_BATCH,
    INGEST_STREAM,
    NUMERIC_COLUMNS,
    QUARANTINE_REASONS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
)
from riskloom.sources.sinks import cut_lineage, store

# Source ranks: stored Silver first, then history, then stream lines.
RANK_STORED = -1
RANK_HISTORY = 0
RANK_STREAM = 1

GATE_COLUMNS = ["arrival_rank", "arrival_id", "copy_key"] + SILVER_COLUMNS

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_COLUMNS])
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ENVELOPE_FIELDS]
    + [T.StructField("payload", PAYLOAD_SCHEMA)]
)

# Words of 64 bits in the bitmap of repeated IDs, which is broadcast.
BITMAP_WORDS = 1 << 19

# A key of a JSON object and the number that follows it.
BARE_NUMBER = r'([{,]\s*"(?:[^"\\]|\\.)*"\s*:\s*)(-?[0-9][-+.0-9eE]*)'


def event_id(
    time_col: Column | str = "trans_date_trans_time",
    card_col: Column | str = "cc_num",
    amount_col: Column | str = "amt",
    merchant_col: Column | str = "merchant",
) -> Column:
    """Lower-case SHA-256 hex of ``time|card|amount|merchant`` over the raw texts,
    a null part taken as the empty string."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (time_col, card_col, amount_col, merchant_col)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def prepare_history(rows: DataFrame, run_time: Column) -> DataFrame:
    """History rows in gate shape. ``event_id``, ``event_time``,
    ``ingestion_time`` and ``source`` are filled only when the input lacks them."""
    cols = set(rows.columns)
    defaults = {
        "event_id": event_id(),
        "event_time": F.col("trans_date_trans_time"),
        "ingestion_time": run_time,
        "source": F.lit(DEFAULT_SOURCE),
    }
    out = rows
    for name, value in defaults.items():
        if name not in cols:
            out = out.withColumn(name, value)
    if "copy_key" not in cols:
        out = out.withColumn("copy_key", F.monotonically_increasing_id())
    return out.select(
        F.lit(RANK_HISTORY).alias("arrival_rank"),
        F.col("row_index").cast(T.LongType()).alias("arrival_id"),
        F.col("copy_key").cast(T.LongType()),
        *_text_columns(out, INGEST_BATCH),
    )


def flatten_envelopes(lines: DataFrame, body: str = "body") -> DataFrame:
    """Parse each non-blank line with the declared envelope schema.

    Returns the input columns plus ``event_id``, ``event_time``,
    ``ingestion_time`` (text), ``source`` and every raw payload column as
    text, numbers as they are written. A body that is not one whole JSON object
    (cut off, or with text after it) gives nulls throughout; envelope fields
    win over payload fields of the same name."""
    received = lines.where(~F.coalesce(F.col(body).rlike(r"^\s*$"), F.lit(True)))
    one_object = F.col(body).rlike(r"^\s*\{") & is_one_json_value(F.col(body))
    # A parsed number loses its spelling, so bare ones are quoted first.
    as_text = F.when(F.col(body).rlike(r'":\s*-?[0-9]'), F.regexp_replace(body, BARE_NUMBER, '$1"$2"')).otherwise(F.col(body))
    with_env = received.withColumn("_env", F.when(one_object, F.from_json(as_text, ENVELOPE_SCHEMA)))
    payload_cols = [
        F.col(f"_env.payload.{name}").alias(name) for name in RAW_COLUMNS if name not in ENVELOPE_FIELDS
    ]
    envelope_cols = [F.col(f"_env.{name}").alias(name) for name in ENVELOPE_FIELDS]
    keep = [F.col(c) for c in lines.columns]
    return with_env.select(*keep, *envelope_cols, *payload_cols)


def prepare_events(lines: DataFrame) -> DataFrame:
    """Landed event lines (``seq_no``, ``body``) in gate shape.

    ``arrival_rank``, if there, orders lines before their ``seq_no`` does."""
    flat = flatten_envelopes(lines)
    rank = F.col("arrival_rank") if "arrival_rank" in lines.columns else F.lit(RANK_STREAM)
    copy_key = F.col("copy_key") if "copy_key" in lines.columns else F.lit(0).cast(T.LongType())
    flat = flat.withColumns({
        "ingestion_time": F.col("ingestion_time").try_cast(T.TimestampType()),
        "copy_key": copy_key,
    })
    return flat.select(
        rank.alias("arrival_rank"),
        F.col("seq_no").cast(T.LongType()).alias("arrival_id"),
        F.col("copy_key").cast(T.LongType()),
        *_text_columns(flat, INGEST_STREAM),
    )


def _text_columns(df: DataFrame, ingest_path: str) -> list[Column]:
    cols = set(df.columns)
    out = []
    for name in SILVER_COLUMNS:
        if name == "ingest_path":
            out.append(F.lit(ingest_path).alias(name))
        elif name == "ingestion_time":
            out.append(F.col(name).cast(T.TimestampType()).alias(name))
        elif name in cols:
            out.append(F.col(name).cast(T.StringType()).alias(name))
        else:
            out.append(F.lit(None).cast(T.StringType()).alias(name))
    return out


def _outside(value: Column, low: float, high: float) -> Column:
    # A missing value fails the range rule too.
    return ~F.coalesce(value.between(low, high), F.lit(False))


def rule_reason(df: DataFrame) -> Column:
    """Reason of the first of rules 1 to 8 that the parsed row fails, else null."""
    checks = [
        F.col("event_id").isNull() | (F.col("event_id") == ""),
        F.col("amt").isNull(),
        F.col("amt") < 0,
        _outside(F.col("lat"), -90.0, 90.0),
        _outside(F.col("long"), -180.0, 180.0),
        _outside(F.col("merch_lat"), -90.0, 90.0),
        _outside(F.col("merch_long"), -180.0, 180.0),
        ~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False)),
    ]
    reason = None
    for check, name in zip(checks, QUARANTINE_REASONS[:8]):
        reason = F.when(check, F.lit(name)) if reason is None else reason.when(check, F.lit(name))
    return reason


def classify(prepared: DataFrame) -> DataFrame:
    """Parse the numeric columns and attach the rule reason (null when rules 1-8 pass)."""
    parsed = prepared.withColumns(
        {name: parse_number(F.col(name), dtype) for name, dtype in NUMERIC_COLUMNS.items()}
    )
    return parsed.withColumn("rule_reason", rule_reason(parsed))


def _place(id_hash: Column) -> tuple[Column, Column]:
    """The word and bit of the bitmap that an ID's hash falls on."""
    return F.pmod(F.shiftright(id_hash, 6), F.lit(BITMAP_WORDS)), F.pmod(id_hash, F.lit(64)).cast("int")


def repeated_ids(ids: DataFrame) -> DataFrame:
    """A bitmap (``word``, ``bits``) in which every ``event_id`` found more than once has its bit set."""
    repeated = ids.groupBy(F.xxhash64("event_id").alias("id_hash")).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    word, bit = _place(F.col("id_hash"))
    return repeated.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def with_may_repeat(rows: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Add ``may_repeat``: false only if the row's ``event_id`` is surely not one of the bitmap's."""
    word, bit = _place(F.xxhash64("event_id"))
    found = rows.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    return found.withColumn("may_repeat", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("word", "bits")


def deduplicate(classified: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Mark every received row with its final ``quarantine_reason`` (null = accepted).

    ``stored_ids`` (a single ``event_id`` column) are IDs accepted by earlier
    runs: rows carrying them are duplicates."""
    order = F.struct("arrival_rank", "arrival_id", "copy_key")
    candidates = classified.where(F.col("rule_reason").isNull()).select("event_id", order.alias("first_key"))
    if stored_ids is not None:
        stored_arrival = F.col("arrival_id") if "arrival_id" in stored_ids.columns else F.lit(None)
        stored = stored_ids.select(
            "event_id",
            F.struct(
                F.lit(RANK_STORED).alias("arrival_rank"),
                stored_arrival.cast(T.LongType()).alias("arrival_id"),
                F.lit(0).cast(T.LongType()).alias("copy_key"),
            ).alias("first_key"),
        ).where(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
        candidates = candidates.unionByName(stored)
    bitmap = cut_lineage(repeated_ids(candidates))
    winners = with_may_repeat(candidates, bitmap).where("may_repeat").groupBy("event_id").agg(F.min("first_key").alias("first_key"))

    # A row without a place in the order of arrival is never the first of its ID.
    searched = (F.col("may_repeat") | F.col("arrival_id").isNull()) & F.col("rule_reason").isNull()
    flagged = with_may_repeat(classified, bitmap)
    alone = flagged.where(~searched).withColumns({
        "quarantine_reason": F.col("rule_reason"), "accepted_arrival_id": F.lit(None).cast(T.LongType())})
    is_first = F.coalesce((F.col("first_key") == order) & F.col("arrival_id").isNotNull(), F.lit(False))
    marked = flagged.where(searched).join(winners, "event_id", "left").withColumns({
        "quarantine_reason": F.when(~is_first, F.lit("duplicate_event_id")),
        "accepted_arrival_id": F.when(~is_first, F.col("first_key.arrival_id")),
    }).drop("first_key")
    return alone.unionByName(marked).drop("may_repeat", "rule_reason")


@dataclass
class GateResult:
    """All received rows, each with its reason (null when accepted)."""

    rows: DataFrame
    run_time: Column

    def accepted(self) -> DataFrame:
        """Silver rows in contract order."""
        return self.rows.where(F.col("quarantine_reason").isNull()).select(*SILVER_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Rejected rows: Silver columns plus arrival id, reason and time."""
        return self.rows.where(F.col("quarantine_reason").isNotNull()).select(
            "arrival_id", *SILVER_COLUMNS, "quarantine_reason", self.run_time.alias("quarantine_time")
        )

    def quarantine_report(self) -> DataFrame:
        """The review listing of rejected rows with their parsed values."""
        return self.rows.where(F.col("quarantine_reason").isNotNull()).select(
            "ingest_path", "arrival_id", "event_id", "quarantine_reason",
            "amt", "lat", "long", "merch_lat", "merch_long", "is_fraud", "trans_num",
            self.run_time.alias("quarantine_time"),
        )

    def metrics(self, paths: list[str] | None = None) -> DataFrame:
        """Audit counts per ingestion path and for ``all``; one global aggregate."""
        return run_metrics(self.rows, self.run_time, paths)


def run_metrics(rows: DataFrame, run_time: Column, paths: list[str] | None = None) -> DataFrame:
    paths = paths if paths is not None else [INGEST_BATCH, INGEST_STREAM]
    aggs = []
    for p in paths:
        on_path = F.col("ingest_path") == p
        aggs += [
            F.count_if(on_path).alias(f"{p}__received"),
            F.count_if(on_path & F.col("quarantine_reason").isNull()).alias(f"{p}__valid"),
            F.count_if(on_path & (F.col("quarantine_reason") == "duplicate_event_id")).alias(f"{p}__dups"),
        ]
    totals = rows.agg(*aggs)
    entries = []
    for p in paths:
        entries.append(F.struct(
            F.lit(p).alias("ingest_path"),
            F.col(f"{p}__received").alias("rows_received"),
            F.col(f"{p}__valid").alias("rows_valid"),
            F.col(f"{p}__dups").alias("duplicate_rows"),
        ))
    if len(paths) > 1:
        entries.append(F.struct(
            F.lit("all").alias("ingest_path"),
            sum((F.col(f"{p}__received") for p in paths), F.lit(0)).cast("bigint").alias("rows_received"),
            sum((F.col(f"{p}__valid") for p in paths), F.lit(0)).cast("bigint").alias("rows_valid"),
            sum((F.col(f"{p}__dups") for p in paths), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        ))
    exploded = totals.select(F.inline(F.array(*entries)))
    received = F.col("rows_received")
    return exploded.select(
        "ingest_path",
        "rows_received",
        "rows_valid",
        (received - F.col("rows_valid")).alias("rows_quarantined"),
        "duplicate_rows",
        F.coalesce(F.try_divide(F.col("duplicate_rows").cast("double"), received), F.lit(0.0)).alias("duplicate_rate"),
        F.coalesce(F.try_divide(F.col("rows_valid").cast("double"), received), F.lit(0.0)).alias("dq_pass_rate"),
        run_time.alias("run_time"),
    )


def run_gate(prepared: DataFrame, run_time: Column, stored_ids: DataFrame | None = None) -> GateResult:
    """Gate all rows. They are parsed and checked once, and stored: finding the first row of an
    ID and marking the others would otherwise read and parse every row again."""
    return GateResult(deduplicate(store(classify(prepared)), stored_ids), run_time)
