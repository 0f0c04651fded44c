"""Quality gate: rule order, dedup semantics, counts and the event ID."""

from pyspark.sql import functions as F

from riskloom.operators import gate
from riskloom.schema import RAW_COLUMNS
from riskloom.sources import sinks

VALID = {
    "trans_date_trans_time": "2020-12-01 00:00:55", "cc_num": "4000000000000002", "merchant": "fraud_Acme",
    "category": "misc_net", "amt": "10.50", "first": "Ann", "last": "Lee", "gender": "F", "street": "1 Main St",
    "city": "Town", "state": "NY", "zip": "01234", "lat": "40.0", "long": "-70.0", "city_pop": "500",
    "job": "Clerk", "dob": "1980-01-01", "trans_num": "t", "unix_time": "1606780855", "merch_lat": "40.1",
    "merch_long": "-70.1", "is_fraud": "0", "merch_zipcode": "",
}


def _rows(spark, rows):
    data = []
    for i, (eid, change) in enumerate(rows):
        r = dict(VALID, **change)
        r["trans_num"] = f"t{i}"
        data.append((i, eid, *[r[c] for c in RAW_COLUMNS]))
    schema = "row_index long, event_id string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_rule_order_and_dedup(spark):
    # Made-up rows in arrival order, one rule broken per row.
    rows = [
        ("a", {"amt": "0", "lat": "90", "long": "-180"}),
        ("a", {}),
        ("", {"amt": "-1"}),
        ("b", {"amt": "abc"}),
        ("b", {}),
        ("a", {"amt": "-1", "lat": "91"}),
        ("c", {"lat": None}),
        ("d", {"long": "180.01"}),
        ("e", {"merch_lat": "-91"}),
        ("f", {"merch_long": "NaN"}),
        ("g", {"is_fraud": "2"}),
        ("h", {"is_fraud": "1.0", "dob": "junk"}),
    ]
    run_time = F.current_timestamp()
    result = gate.run_gate(gate.prepare_history(_rows(spark, rows), run_time), run_time)
    reasons = {r["arrival_id"]: r["quarantine_reason"] for r in result.rows.select("arrival_id", "quarantine_reason").collect()}
    assert reasons == {
        0: None, 1: "duplicate_event_id", 2: "missing_event_id", 3: "missing_amount", 4: None,
        5: "negative_amount", 6: "invalid_latitude", 7: "invalid_longitude", 8: "invalid_merchant_latitude",
        9: "invalid_merchant_longitude", 10: "invalid_fraud_flag", 11: None,
    }
    metrics = {r["ingest_path"]: r for r in result.metrics(["batch"]).collect()}["batch"]
    assert (metrics["rows_received"], metrics["rows_valid"], metrics["rows_quarantined"], metrics["duplicate_rows"]) == (12, 3, 9, 1)
    accepted = result.accepted().where(F.col("event_id") == "h").first()
    assert accepted["is_fraud"] == 1


def test_exact_copies_accept_one(spark):
    df = _rows(spark, [("z", {}), ("y", {})]).where(F.col("event_id") == "z")
    copies = df.unionByName(df).unionByName(df)
    run_time = F.current_timestamp()
    result = gate.run_gate(gate.prepare_history(copies.withColumn("copy_key", F.monotonically_increasing_id()), run_time), run_time)
    assert result.accepted().count() == 1
    assert result.quarantined().where(F.col("quarantine_reason") == "duplicate_event_id").count() == 2


def test_empty_input_rates_are_zero(spark):
    run_time = F.current_timestamp()
    empty = _rows(spark, [("a", {})]).limit(0)
    m = gate.run_gate(gate.prepare_history(empty, run_time), run_time).metrics().collect()
    assert all(r["dq_pass_rate"] == 0.0 and r["duplicate_rate"] == 0.0 for r in m)


def test_event_id_known_answer(spark):
    df = spark.createDataFrame([("2020-12-01 00:00:55", "4000000000000002", "10.50", "fraud_Acme"),
                                ("2020-12-01 00:00:55", "4000000000000002", "10.5", "fraud_Acme")],
                               "trans_date_trans_time string, cc_num string, amt string, merchant string")
    ids = [r[0] for r in df.select(gate.event_id()).collect()]
    assert ids[0] == "9f8a07406ec49ef0ff95922337127d74f1c15f620178cbb52768f27de2721adb"
    assert ids[1].startswith("84e0f514")


def test_envelope_non_object_bodies(spark):
    # Made-up landed lines: a valid envelope and broken bodies.
    lines = spark.createDataFrame([
        (0, '{"event_id": "x", "event_time": "2024-11-01 00:00:00", "payload": {"amt": 12.5, "lat": ""}}'),
        (1, '{"event_id": "x", "payl'), (2, "[]"), (3, "null"), (4, "   "), (5, "ping"),
    ], "seq_no long, body string")
    flat = {r["seq_no"]: r for r in gate.flatten_envelopes(lines).collect()}
    assert 4 not in flat
    assert flat[0]["event_id"] == "x" and flat[0]["amt"] == "12.5" and flat[0]["lat"] == ""
    assert all(flat[i]["event_id"] is None for i in (1, 2, 3, 5))


def test_only_rows_whose_id_may_repeat_are_searched(spark):
    ids = spark.createDataFrame([(f"id{i % 990}",) for i in range(1000)], "event_id string")  # made up: ten IDs come twice
    flagged = gate.with_may_repeat(ids, gate.repeated_ids(ids)).where("may_repeat")
    found = {r[0] for r in flagged.collect()}
    assert {f"id{i}" for i in range(10)} <= found and len(found) < 15


def test_silver_is_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 400, numPartitions=4).select("id", F.lit("batch").alias("ingest_path"))
    sinks.write_silver(rows, str(tmp_path / "silver"))
    stored = spark.read.parquet(str(tmp_path / "silver"))
    assert stored.count() == 400
    # Each task writes what it has read; a shuffle would have gathered these few rows in one file.
    assert len(stored.inputFiles()) == 4 and all(".zstd." in name for name in stored.inputFiles())
