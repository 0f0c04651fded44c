"""Column contracts shared by every job: raw fields, Silver, features and Gold."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw transaction columns of the history export, in file order (the
# unnamed index column is handled separately as the arrival id).
RAW_COLUMNS = [
    "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
    "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
    "trans_num", "unix_time", "merch_lat", "merch_long", "is_fraud", "merch_zipcode",
]

# Raw columns the gate parses as numbers, with their Silver types.
NUMERIC_COLUMNS = {
    "amt": T.DoubleType(),
    "lat": T.DoubleType(),
    "long": T.DoubleType(),
    "city_pop": T.DoubleType(),
    "unix_time": T.LongType(),
    "merch_lat": T.DoubleType(),
    "merch_long": T.DoubleType(),
    "is_fraud": T.IntegerType(),
}

# Envelope fields that win over same-named payload fields.
ENVELOPE_FIELDS = ["event_id", "event_time", "ingestion_time", "source"]

# Source label stamped on history rows that carry none of their own.
DEFAULT_SOURCE = "sparkov_simulated_transactions"

INGEST_BATCH = "batch"
INGEST_STREAM = "streaming"

# Silver column order.
SILVER_COLUMNS = [
    "event_id", "ingest_path", "trans_date_trans_time", "cc_num", "merchant", "category",
    "amt", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat", "merch_long",
    "is_fraud", "merch_zipcode", "event_time", "ingestion_time", "source",
]


def silver_fields() -> list[str]:
    """Silver's columns as DDL."""
    types = {name: data_type.simpleString() for name, data_type in NUMERIC_COLUMNS.items()} | {"ingestion_time": "timestamp"}
    return [f"`{name}` {types.get(name, 'string')}" for name in SILVER_COLUMNS]


# Gate rules in precedence order; a row gets the reason of the first it fails.
QUARANTINE_REASONS = [
    "missing_event_id",
    "missing_amount",
    "negative_amount",
    "invalid_latitude",
    "invalid_longitude",
    "invalid_merchant_latitude",
    "invalid_merchant_longitude",
    "invalid_fraud_flag",
    "duplicate_event_id",
]

# The model's ordered feature list; models, scoring and explanations use this order.
FEATURES = [
    "amt", "city_pop", "lat", "long", "merch_lat", "merch_long",
    "transaction_hour", "day_of_week", "month", "customer_age", "distance_km",
]

# The eight raw fields a single scoring request carries.
REQUEST_FIELDS = ["amt", "city_pop", "lat", "long", "merch_lat", "merch_long", "event_time", "dob"]
REQUEST_NUMBER_FIELDS = ["amt", "city_pop", "lat", "long", "merch_lat", "merch_long"]

# The 32 columns of the Gold scored table, in order.
GOLD_COLUMNS = [
    "trans_num", "event_id", "event_time", "ingestion_time", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip", "dob", "lat", "long",
    "city_pop", "merch_lat", "merch_long", "transaction_hour", "day_of_week", "month",
    "customer_age", "distance_km", "is_fraud", "fraud_probability", "predicted_fraud",
    "risk_band", "model_threshold", "model_version", "source",
]

# Risk band cuts (each inclusive on the lower band) and the default decision threshold.
LOW_BAND_MAX = 0.30
MEDIUM_BAND_MAX = 0.70
DEFAULT_THRESHOLD = 0.50
ANALYSIS_THRESHOLDS = [0.30, 0.50, 0.70]

# Training/evaluation cut and the stored scoring runs compared by default.
DEFAULT_CUTOFF = "2024-11-01 00:00:00"
DEFAULT_SCORE_RUN = "20241128T031502Z"
DEFAULT_CHALLENGER_RUN = "20241215T094011Z"
