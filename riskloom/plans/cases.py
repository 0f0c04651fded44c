"""Work for fraud investigators: alerts grouped into cases, and merchants where cards were stolen.

A busy card's transactions never meet in one task. They are summed up per calendar day first, and
only days are put in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_wall_clock
from riskloom.functions.scoring import predicted_class
from riskloom.plans.ingest import silver
from riskloom.plans.scores import run_scores
from riskloom.sources.sinks import cut_lineage

LEAD_DAYS = 30


def _day() -> Column:
    return F.to_date("at").alias("day")


def _given(*texts: str) -> Column:
    """Whether a row has a time and none of ``texts`` is missing or empty."""
    given = F.col("at").isNotNull()
    for text in texts:
        given &= F.coalesce(F.col(text) != "", F.lit(False))
    return given


def group_alerts(transactions: DataFrame) -> DataFrame:
    """One row per case: a card's alerts, each at most 24 hours after the one before.

    ``transactions`` has ``event_id, cc_num, at, amt, is_fraud, fraud_probability, alert``. Alerts of
    one calendar day are always in the same case, and a case has alerts on each of its days.
    An alert without card or time is a case of its own."""
    figures = {
        "first": (F.min(F.struct("at", "event_id")), F.min), "last_alert": (F.max("at"), F.max),
        "alerts": (F.count(F.lit(1)), F.sum), "alert_value": (F.sum("amt"), F.sum),
        "highest_probability": (F.max("fraud_probability"), F.max), "confirmed_frauds": (F.count_if(F.col("is_fraud") == 1), F.sum)}
    alerts = transactions.where("alert")
    days = alerts.where(_given("cc_num")).groupBy("cc_num", _day()).agg(*[value.alias(name) for name, (value, _) in figures.items()])
    in_order = Window.partitionBy("cc_num").orderBy("day")
    follows = F.col("first.at") <= F.lag("last_alert").over(in_order) + F.expr("INTERVAL 24 HOURS")
    days = days.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
    days = cut_lineage(days.withColumn("number", F.sum("starts").over(in_order)))
    cases = days.groupBy("cc_num", "number").agg(*[combine(name).alias(name) for name, (_, combine) in figures.items()])

    spans = days.select("cc_num", "day", "number").join(
        cases.select("cc_num", "number", F.col("first.at").alias("start"), F.col("last_alert").alias("end")), ["cc_num", "number"])
    meanwhile = transactions.where(_given("cc_num")).select("cc_num", _day(), "at").join(spans, ["cc_num", "day"]) \
        .where(F.col("at").between(F.col("start"), F.col("end"))).groupBy("cc_num", "number").agg(F.count(F.lit(1)).alias("all"))
    grouped = cases.join(meanwhile, ["cc_num", "number"]).withColumn("other_transactions", F.col("all") - F.col("alerts"))
    alone = alerts.where(~_given("cc_num")).select(
        "cc_num", F.struct("at", "event_id").alias("first"), F.col("at").alias("last_alert"), F.lit(1).cast("long").alias("alerts"),
        F.col("amt").alias("alert_value"), F.col("fraud_probability").alias("highest_probability"),
        F.coalesce((F.col("is_fraud") == 1).cast("long"), F.lit(0)).alias("confirmed_frauds"),
        F.lit(0).cast("long").alias("other_transactions"))
    return grouped.drop("number", "all").unionByName(alone).select(
        F.col("first.event_id").alias("case_id"), "cc_num", F.col("first.at").alias("first_alert"), "last_alert", "alerts",
        "alert_value", "highest_probability", "confirmed_frauds", "other_transactions")


def fraud_cases(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of the default scoring run in cases, so that each cardholder is called once."""
    scores = run_scores(spark, root).select(
        "event_id", "fraud_probability", (predicted_class(F.col("fraud_probability"), F.col("model_threshold")) == 1).alias("alert"))
    transactions = silver(spark, root).select("event_id", "cc_num", parse_wall_clock(F.col("event_time")).alias("at"), "amt", "is_fraud")
    scored = transactions.join(scores, "event_id", "left").withColumn("alert", F.coalesce("alert", F.lit(False)))
    return group_alerts(cut_lineage(scored))


def later_frauds(frauds: DataFrame) -> DataFrame:
    """Per card and day, what decides if a payment of that day was followed by fraud at another merchant.

    ``low`` and ``high`` are the first and last merchant by name with fraud on the days in
    between: one of them is another merchant if any is. On the payment's own day the latest fraud
    at each of two merchants decides (``same_day``), on the last day the earliest (``last_day``)."""
    merchants = frauds.groupBy("cc_num", _day(), "merchant").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    day = Window.partitionBy("cc_num", "day")
    ranked = merchants.withColumns({
        "late": F.row_number().over(day.orderBy(F.desc("last"), "merchant")),
        "early": F.row_number().over(day.orderBy("first", "merchant"))})
    days = ranked.groupBy("cc_num", "day").agg(
        F.collect_list(F.when(F.col("late") <= 2, F.struct(F.col("last").alias("at"), "merchant"))).alias("latest"),
        F.collect_list(F.when(F.col("early") <= 2, F.struct(F.col("first").alias("at"), "merchant"))).alias("earliest"),
        F.min("merchant").alias("low"), F.max("merchant").alias("high"))
    back = days.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(LEAD_DAYS)))).withColumn("day", F.date_sub("day", "back"))
    between = F.col("back").between(1, LEAD_DAYS - 1)
    return back.groupBy("cc_num", "day").agg(
        F.first(F.when(F.col("back") == 0, F.col("latest")), ignorenulls=True).alias("same_day"),
        F.first(F.when(F.col("back") == LEAD_DAYS, F.col("earliest")), ignorenulls=True).alias("last_day"),
        F.min(F.when(between, F.col("low"))).alias("low"), F.max(F.when(between, F.col("high"))).alias("high"))


def theft_leads(transactions: DataFrame) -> DataFrame:
    """Per merchant: genuine payments, and how many the same card's fraud elsewhere followed within 30 days.

    ``transactions`` has ``cc_num, merchant, at, is_fraud``; rows that lack one of the first three don't count."""
    usable = transactions.where(_given("cc_num", "merchant"))
    end = F.col("at") + F.expr(f"INTERVAL {LEAD_DAYS} DAYS")
    signs = [
        (F.col("low") != F.col("merchant")) | (F.col("high") != F.col("merchant")),
        F.exists("same_day", lambda f: (f["merchant"] != F.col("merchant")) & (f["at"] > F.col("at"))),
        F.exists("last_day", lambda f: (f["merchant"] != F.col("merchant")) & (f["at"] <= end))]
    lead = F.lit(False)
    for sign in signs:
        lead |= F.coalesce(sign, F.lit(False))
    payments = cut_lineage(
        usable.where("is_fraud = 0").withColumn("day", _day()).join(later_frauds(usable.where("is_fraud = 1")), ["cc_num", "day"], "left")
        .select("cc_num", "merchant", "at", lead.alias("lead")))
    merchants = payments.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if("lead").alias("leads"),
        F.min(F.when(F.col("lead"), F.col("at"))).alias("first_lead"), F.max(F.when(F.col("lead"), F.col("at"))).alias("last_lead"))
    near = F.coalesce(F.col("at").between(F.col("first_lead"), F.col("last_lead")), F.lit(False))
    cards = payments.join(merchants.select("merchant", "first_lead", "last_lead"), "merchant").groupBy("merchant", "cc_num").agg(
        F.bool_or("lead").alias("hit"), F.bool_or(near).alias("near"))
    counts = cards.groupBy("merchant").agg(
        F.count_if("hit").alias("hit_cards"), F.count_if(~F.col("hit") & F.col("near")).alias("cards_at_risk"))
    usual = merchants.agg(F.try_divide(F.sum("leads"), F.sum("payments")).alias("usual"))
    share = F.col("leads") / F.col("payments")
    return merchants.join(counts, "merchant").crossJoin(F.broadcast(usual)).select(  # ``usual`` is one row
        "merchant", "payments", "leads", share.alias("lead_share"), F.try_divide(share, F.col("usual")).alias("lift"),
        "hit_cards", "first_lead", "last_lead", "cards_at_risk")


def compromised_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants by how often payments there come before fraud elsewhere, as where cards are stolen."""
    return theft_leads(cut_lineage(silver(spark, root).select(
        "cc_num", "merchant", parse_wall_clock(F.col("event_time")).alias("at"), "is_fraud")))
