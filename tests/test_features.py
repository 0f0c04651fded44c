"""Feature known answers and wall-clock parsing."""

import pytest

from riskloom.functions.features import with_features

CASES = [
    ("2026-10-13 13:15:00", "1994-02-26", 48.8878, -100.9893, 40.351813, -122.230347, 13, 1, 10, 32.626968, 1921.104771),
    ("2020-12-07 00:00:00", "2000-12-07", 0.0, 0.0, 0.0, 1.0, 0, 0, 12, 20.0, 111.194927),
    ("2020-12-06 23:59:59", "1990-01-01", 0.0, 0.0, 0.0, 180.0, 23, 6, 12, 30.929500, 20015.086796),
    ("2020-01-02 01:00:00", "2020-01-01 23:00:00", 10.0, 10.0, 10.0, 10.0, 1, 3, 1, 0.0, 0.0),
    ("2026-10-13T13:15:00+08:00", "1994-02-26", 48.8878, -100.9893, 40.351813, -122.230347, 13, 1, 10, 32.626968, 1921.104771),
]


def test_known_answers(spark):
    df = spark.createDataFrame([c[:6] for c in CASES],
                               "event_time string, dob string, lat double, long double, merch_lat double, merch_long double")
    out = with_features(df).collect()
    for row, case in zip(out, CASES):
        assert (row["transaction_hour"], row["day_of_week"], row["month"]) == case[6:9]
        assert row["customer_age"] == pytest.approx(case[9], abs=1e-6)
        assert row["distance_km"] == pytest.approx(case[10], abs=1e-6)


def test_bad_times_are_null(spark):
    df = spark.createDataFrame([("31/12/2023 10:00", "unknown", 0.0, 0.0, None, 1.0), ("2024-11", "2024", 0.0, 0.0, 0.0, 1.0)],
                               "event_time string, dob string, lat double, long double, merch_lat double, merch_long double")
    for row in with_features(df).collect():
        assert row["transaction_hour"] is None and row["customer_age"] is None
    assert with_features(df).collect()[0]["distance_km"] is None
