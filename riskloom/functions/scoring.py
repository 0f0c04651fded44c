"""Decision and display rules applied to a fraud probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import LOW_BAND_MAX, MEDIUM_BAND_MAX


def predicted_class(probability: Column, threshold: Column | float) -> Column:
    """1 when the probability reaches the threshold, else 0; null stays null."""
    if not isinstance(threshold, Column):
        threshold = F.lit(float(threshold))
    return (probability >= threshold).cast("int")


def risk_band(probability: Column) -> Column:
    """Low up to 0.30, Medium up to 0.70, High above; each cut belongs to the lower band."""
    return (
        F.when(probability <= F.lit(LOW_BAND_MAX), F.lit("Low"))
        .when(probability <= F.lit(MEDIUM_BAND_MAX), F.lit("Medium"))
        .when(probability.isNotNull(), F.lit("High"))
    )


def category_display(category: Column) -> Column:
    """'shopping_net' and ' SHOPPING_NET' both read 'Shopping Net'."""
    spaced = F.regexp_replace(F.trim(F.regexp_replace(category, "_", " ")), r"\s+", " ")
    return F.initcap(F.lower(spaced))


def category_key(category: Column) -> Column:
    """Case- and spacing-insensitive form of a category, for filtering."""
    return F.lower(category_display(category))


def merchant_display(merchant: Column) -> Column:
    """Drop one leading 'fraud_' source prefix."""
    return F.regexp_replace(merchant, r"^fraud_", "")


def _half_up_2dp(value: Column) -> Column:
    # Round through decimal so that halves round up exactly as written.
    return F.round(value.cast("decimal(38,10)"), 2)


def amount_display(amount: Column) -> Column:
    """'$1,061.81': half-up to cents with comma thousands separators."""
    rounded = _half_up_2dp(amount)
    text = F.format_number(F.abs(rounded), 2)
    return F.when(rounded.isNotNull(), F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), text))


def probability_display(probability: Column) -> Column:
    """0.0092 reads '0.92%'."""
    pct = _half_up_2dp(probability * F.lit(100.0))
    return F.when(pct.isNotNull(), F.concat(F.format_number(pct, 2), F.lit("%")))
