"""Cases, theft leads and repeated purchases against plain Python on made-up payments."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.plans import cases, ingest

START = datetime(2024, 1, 30)


def _payments(count, days, seed):
    """Made-up payments at full six hours, many exactly a day apart; one card has most of them."""
    rng = random.Random(seed)
    return [(f"e{i:04d}", "4000" if i % 3 else rng.choice(["41", "42", "43", "", None]), rng.choice("abcd"),
             None if i % 50 == 7 else START + timedelta(hours=6 * rng.randrange(4 * days)), float(i), int(rng.random() < 0.1),
             round(rng.random(), 2)) for i in range(count)]


SCHEMA = "event_id string, cc_num string, merchant string, at timestamp_ntz, amt double, is_fraud int, fraud_probability double"


def test_every_alert_is_in_one_case(spark):
    rows = _payments(400, 120, 1)
    alert = {r[0] for r in rows if r[6] > 0.7}
    expected = {}
    for card in {r[1] for r in rows if r[1]}:
        spell = []
        for row in sorted((r for r in rows if r[1] == card and r[3] and r[0] in alert), key=lambda r: (r[3], r[0])):
            if spell and row[3] - spell[-1][3] > timedelta(hours=24):
                expected[spell[0][0]], spell = spell, []
            spell.append(row)
        if spell:
            expected[spell[0][0]] = spell
    expected |= {r[0]: [r] for r in rows if r[0] in alert and not (r[1] and r[3])}
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("alert", F.col("fraud_probability") > 0.7)
    found = {r.case_id: r for r in cases.group_alerts(frame).collect()}
    assert found.keys() == expected.keys() and any(len(s) > 2 for s in expected.values())
    for case, spell in expected.items():
        r = found[case]
        assert (r.cc_num, r.first_alert, r.last_alert, r.alerts) == (spell[0][1], spell[0][3], spell[-1][3], len(spell))
        assert r.alert_value == pytest.approx(sum(s[4] for s in spell)) and r.highest_probability == max(s[6] for s in spell)
        assert r.confirmed_frauds == sum(s[5] for s in spell)
        others = [x for x in rows if x[1] and x[1] == r.cc_num and x[3] and r.first_alert and r.first_alert <= x[3] <= r.last_alert]
        assert r.other_transactions == (len([x for x in others if x[0] not in alert]) if r.first_alert else 0)


@pytest.mark.parametrize("count, days, seed", [(300, 200, 2), (60, 40, 3), (40, 70, 4)])
def test_leads_are_payments_before_fraud_elsewhere(spark, count, days, seed):
    rows = [r for r in _payments(count, days, seed)]
    usable = [r for r in rows if r[1] and r[3]]
    leads = {r[0] for r in usable if not r[5] and any(
        f[5] and f[1] == r[1] and f[2] != r[2] and r[3] < f[3] <= r[3] + timedelta(days=30) for f in usable)}
    genuine = [r for r in usable if not r[5]]
    found = {r.merchant: r for r in cases.theft_leads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {r[2] for r in genuine} and 0 < len(leads) < len(genuine)
    for merchant, r in found.items():
        own = [x for x in genuine if x[2] == merchant]
        hits = [x for x in own if x[0] in leads]
        times = [x[3] for x in hits]
        assert (r.payments, r.leads, r.hit_cards) == (len(own), len(hits), len({x[1] for x in hits}))
        assert (r.first_lead, r.last_lead) == (min(times, default=None), max(times, default=None))
        assert r.lift == pytest.approx(len(hits) / len(own) / (len(leads) / len(genuine)))
        near = {x[1] for x in own if times and min(times) <= x[3] <= max(times)}
        assert r.cards_at_risk == len(near - {x[1] for x in hits})


def test_no_fraud_gives_no_leads(spark):
    rows = [("a", "1", "m", START, 1.0, 0, 0.5)]
    r = cases.theft_leads(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.payments, r.leads, r.lead_share, r.lift, r.hit_cards, r.first_lead, r.cards_at_risk) == (1, 0, 0.0, None, 0, None, 0)


def test_purchases_delivered_twice_are_listed_with_what_differs(spark):
    columns = ("event_id string, trans_num string, arrival_rank int, arrival_id long, copy_key long, ingest_path string, "
               "trans_date_trans_time string, cc_num string, merchant string, amt_text string, amt double, quarantine_reason string")
    rows = [
        ("e2", "t1", 1, 5, 0, "streaming", "x", None, "m", "10.50", 10.5, None),
        ("e1", "t1", 0, 9, 0, "batch", "x", "", "M", "10.5", 10.5, None),
        ("e3", "t1", 1, 4, 0, "streaming", "x", "", "M", "99", 99.0, "negative_amount"),
        ("e4", "t2", 0, 1, 0, "batch", "x", "1", "m", "1", 1.0, None),
        ("e5", "", 0, 2, 0, "batch", "x", "1", "m", "1", 1.0, None), ("e6", "", 0, 3, 0, "batch", "x", "1", "m", "1", 1.0, None),
        ("e7", "t3", 0, 4, 0, "batch", "x", "1", "m", "inf", float("inf"), None), ("e8", "t3", 0, 5, 0, "batch", "x", "1", "m", "2", 2.0, None)]
    gated = spark.createDataFrame(rows, columns).withColumn("first", F.lit("Ann"))  # a column of Silver
    found = [tuple(r) for r in ingest.repeated_purchases(gated).orderBy("trans_num").collect()]
    assert found == [("t1", 2, ["e1", "e2"], ["batch", "streaming"], ["amt", "merchant"], 10.5),
                     ("t3", 2, ["e7", "e8"], ["batch"], ["amt"], 2.0)]
