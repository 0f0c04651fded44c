"""Model evaluation over any table with a score and a 0/1 label.

Ranking metrics need running sums over the distinct scores. A single global
window would pull every distinct score into one task, so the running sums are
distributed: scores are dealt out by range, each range is summed and windowed in
its own task, and the few range totals give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schema import ANALYSIS_THRESHOLDS
from riskloom.sources.sinks import cut_lineage


def score_counts(df: DataFrame, score: str, label: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct score of each group: ``pos`` and ``neg`` counts (map-side combined)."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def running_totals(counts: DataFrame, value_cols: list[str], ranges: int | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``above_<c>``: the sum of ``c`` over all strictly greater scores of the same group.

    ``ranges`` is the number of score ranges, by default the session's number of
    shuffle partitions. Ranges are fixed once, as totals and running sums must agree on them."""
    dealt = counts.repartitionByRange(ranges, *by, "score") if ranges else counts.repartitionByRange(*by, "score")
    bucketed = cut_lineage(dealt.withColumn("_bucket", F.spark_partition_id()))
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    w_all = Window.partitionBy(*by).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(w_all), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    w_in = Window.partitionBy(*by, "_bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.select(
        "*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_w_{c}") for c in value_cols]
    )
    # ``offsets`` has one row per range, and one more for each group that starts within a range.
    joined = within.join(F.broadcast(offsets), [*by, "_bucket"])
    return joined.select(
        *counts.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"above_{c}") for c in value_cols]
    )


def ranking_metrics(df: DataFrame, score: str = "fraud_probability", label: str = "is_fraud",
                    ranges: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact ROC-AUC (ties count half), average precision (step sum over distinct
    scores, highest first), positives and negatives: one row, or one per group of ``by``."""
    counts = score_counts(df.where(F.col(score).isNotNull()), score, label, by)
    running = running_totals(counts, ["pos", "neg"], ranges, by)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    caught = F.col("above_pos") + pos  # fraud at or above this score
    sums = running.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(neg * (F.col("above_pos") + 0.5 * pos)).alias("_ordered_pairs"),
        F.sum(F.when(pos > 0, pos * caught / (caught + F.col("above_neg") + neg))).alias("_steps"),
    )
    return sums.select(
        *by,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_ordered_pairs") / F.col("positives") / F.col("negatives")).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_steps") / F.col("positives")).alias("average_precision"),
        "positives", "negatives",
    )


def threshold_metrics(df: DataFrame, score: str = "fraud_probability", label: str = "is_fraud",
                      thresholds: list[float] = ANALYSIS_THRESHOLDS) -> DataFrame:
    """Confusion counts, precision and recall per threshold, from one aggregate."""
    aggs = []
    for i, t in enumerate(thresholds):
        predicted = F.col(score) >= F.lit(t)
        aggs += [
            F.count_if(predicted & (F.col(label) == 1)).alias(f"tp{i}"),
            F.count_if(predicted & (F.col(label) == 0)).alias(f"fp{i}"),
            F.count_if(~predicted & (F.col(label) == 1)).alias(f"fn{i}"),
            F.count_if(~predicted & (F.col(label) == 0)).alias(f"tn{i}"),
        ]
    entries = [
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("true_positive"),
                 F.col(f"fp{i}").alias("false_positive"), F.col(f"fn{i}").alias("false_negative"),
                 F.col(f"tn{i}").alias("true_negative"))
        for i, t in enumerate(thresholds)
    ]
    rows = df.agg(*aggs).select(F.inline(F.array(*entries)))
    return rows.select(
        "threshold", "true_positive", "false_positive", "false_negative", "true_negative",
        _ratio(F.col("true_positive"), F.col("true_positive") + F.col("false_positive")).alias("precision"),
        _ratio(F.col("true_positive"), F.col("true_positive") + F.col("false_negative")).alias("recall"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def classification_report(df: DataFrame, score: str = "fraud_probability", label: str = "is_fraud",
                          threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    pred = (F.col(score) >= F.lit(threshold)).cast("int")
    c = df.agg(
        F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
        F.count_if((pred == 1) & (F.col(label) == 0)).alias("fp"),
        F.count_if((pred == 0) & (F.col(label) == 1)).alias("fn"),
        F.count_if((pred == 0) & (F.col(label) == 0)).alias("tn"),
    )

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    p1, r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fn")), _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    total = s1 + s0
    acc = _ratio(F.col("tp") + F.col("tn"), total)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.alias("support"))

    entries = [
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1(p0, r0), f1(p1, r1)), total),
    ]
    return c.select(F.inline(F.array(*entries))).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
