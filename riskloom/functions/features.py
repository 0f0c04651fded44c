"""The eleven model features as plain column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.parsing import is_finite, parse_wall_clock
from riskloom.schema import FEATURES

EARTH_RADIUS_KM = 6371.0
DAYS_PER_YEAR = 365.25
MICROS_PER_DAY = 86_400_000_000


def haversine_km(lat: Column, lon: Column, merch_lat: Column, merch_lon: Column) -> Column:
    """Great-circle distance; the haversine term is clipped to [0, 1] so that
    rounding can never push asin out of its domain. Null in, null out."""
    lat1, lon1 = F.radians(lat), F.radians(lon)
    lat2, lon2 = F.radians(merch_lat), F.radians(merch_lon)
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    clipped = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clipped))


def customer_age(event_ts: Column, dob_ts: Column) -> Column:
    """Whole days from birth to the transaction, rounded down, over 365.25."""
    micros = F.timestamp_diff("MICROSECOND", dob_ts, event_ts)
    days = F.floor(micros / F.lit(float(MICROS_PER_DAY)))
    return days.cast(T.DoubleType()) / F.lit(DAYS_PER_YEAR)


def with_features(df: DataFrame, event_time: str = "event_time", dob: str = "dob") -> DataFrame:
    """Add ``event_ts``, ``dob_ts`` and the five derived features.

    ``event_time`` and ``dob`` may be text (parsed as wall-clock time) or
    already timestamps."""
    fields = {f.name: f.dataType for f in df.schema.fields}

    def as_ts(name: str) -> Column:
        if isinstance(fields[name], T.StringType):
            return parse_wall_clock(F.col(name))
        return F.col(name).cast(T.TimestampNTZType())

    out = df.withColumns({"event_ts": as_ts(event_time), "dob_ts": as_ts(dob)})
    return out.withColumns({
        "transaction_hour": F.hour("event_ts"),
        "day_of_week": F.weekday("event_ts"),
        "month": F.month("event_ts"),
        "customer_age": customer_age(F.col("event_ts"), F.col("dob_ts")),
        "distance_km": haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")),
    })


def feature_columns() -> list[Column]:
    return [F.col(name) for name in FEATURES]


def bad_features(features: list[str] = FEATURES) -> Column:
    """The features that are null, NaN or infinite, in feature order."""
    flagged = [F.when(~is_finite(F.col(name).cast(T.DoubleType())), F.lit(name)) for name in features]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def all_features_finite(features: list[str] = FEATURES) -> Column:
    condition = F.lit(True)
    for name in features:
        condition = condition & is_finite(F.col(name).cast(T.DoubleType()))
    return condition
