"""Column functions that turn raw text into typed values without ever failing a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal or exponent notation or a spelled-out infinity, optional sign,
# surrounding white space allowed.
_NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"
)

# Wall-clock text: a date, an optional time after a space or T with an optional
# fraction, and an optional trailing offset or Z that is dropped, not applied.
_WALL_CLOCK_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def is_one_json_value(text: Column) -> Column:
    """Whether the whole text is one JSON value. Parsers stop at the end of the first value, so the
    text is put before its own hash in a list: only a whole value leaves the hash in second place."""
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(listed, "$[1]", "long") == mark, F.lit(False))


def parse_double(text: Column) -> Column:
    """Text to double; empty, junk and NaN text become null, infinities stay."""
    parsed = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(T.DoubleType()))
    return F.nanvl(parsed, F.lit(None).cast(T.DoubleType()))


def parse_number(text: Column, data_type: T.DataType) -> Column:
    """Parse text as a double, then narrow to ``data_type``; non-integral or
    out-of-range values become null for integral targets."""
    value = parse_double(text)
    if isinstance(data_type, T.DoubleType):
        return value
    narrowed = value.try_cast(data_type)
    return F.when(narrowed.try_cast(T.DoubleType()) == value, narrowed)


def parse_wall_clock(text: Column) -> Column:
    """Read text as a zone-less wall-clock timestamp; any offset is dropped."""
    local = F.regexp_replace(text, _WALL_CLOCK_PATTERN, "$1")
    return F.when(text.rlike(_WALL_CLOCK_PATTERN), local.try_cast(T.TimestampNTZType()))


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """True only for a non-null, non-NaN, non-infinite number. ``value`` is worked out once; NaN is above infinity."""
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))
