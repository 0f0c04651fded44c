"""Removing lines that many documents repeat, such as menus, notices and footers.

The hashes of all lines seen so far lie in sorted runs, bucketed by hash. Each new batch of
documents merge-anti-joins the runs: hashes that none of them holds become a run of their own,
the others are set aside as repeats. Runs never share a hash, so compacting a full level into
one run of the next is a plain union. Only the repeats, a small part of all lines, are counted
again when common lines are looked for.

Rows that share an ID count as one document, and so do all rows without one, which ranks
below every other. Lines are compared by 128 bits of hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.sinks import cut_lineage, work_folder, write_bucketed

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["low", "high"]
NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without white space at the ends, A-Z lower-cased."""
    text = F.btrim(line, F.lit(WHITE_SPACE))
    # Lower-casing touches nothing but A-Z in ASCII text, and is faster than translating.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


class LineRuns:
    """Levels of sorted runs of line hashes: ``low, high, docs, keeper`` (documents of the batch
    that first held the line, and the largest ID among them)."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.folder, self.fanout = work_folder(spark, "line_runs"), fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []
        self.written = 0

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _store(self, rows: DataFrame) -> DataFrame:
        self.written += 1
        return write_bucketed(rows, f"{self.folder}/{self.written}", HASH, self.buckets)

    def add(self, sightings: DataFrame) -> None:
        """Take in a batch of ``id, low, high``; no document may be in two batches."""
        own = cut_lineage(sightings.groupBy(*HASH).agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper")))
        run = self._store(reduce(lambda left, known: left.join(known, HASH, "left_anti"), self.runs(), own))
        if self.levels:
            self.repeats.append(own.join(run, HASH, "left_anti"))
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(self._store(reduce(DataFrame.unionByName, full)), level + 1)

    def common(self, least: int) -> DataFrame:
        """``low, high, keeper`` of the lines that at least ``least`` documents hold."""
        runs = self.runs()
        if self.repeats:
            again = self._store(reduce(DataFrame.unionByName, self.repeats).groupBy(*HASH).agg(
                F.sum("docs").alias("more"), F.max("keeper").alias("later")))
            runs = [run.join(again, HASH, "left").select(
                *HASH, (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("keeper", "later").alias("keeper"))
                for run in runs]
        return reduce(DataFrame.unionByName, runs).where(F.col("docs") >= least).drop("docs")


def drop_common_lines(df: DataFrame, id_col: str, text_col: str, min_length: int = 20, min_docs: int = 3,
                      batches: int = 4) -> DataFrame:
    """``id, n_lines, n_dropped, text`` for every row: its text without the common lines.

    A line of at least ``min_length`` characters in ``min_docs`` or more documents stays only in
    the one with the largest ID. Null counts as an empty text, which is one empty line. Documents
    enter the runs in ``batches`` parts; their number doesn't change the result."""
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Rows of one document that differ in text lose their own lines only.
    docs = docs.withColumn("row", F.xxhash64("text"))
    keys = docs.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "row", F.explode(_lines("text")).alias("line"))
    keys = keys.select("id", "row", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_length)
    sightings = cut_lineage(keys.select("id", "row", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high")))
    runs = LineRuns(df.sparkSession)
    for batch in range(batches):
        runs.add(sightings.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    dropped = (
        sightings.join(runs.common(min_docs), HASH).where("id != keeper")
        .groupBy("id", "row").agg(F.collect_set("low").alias("dropped"))
    )
    marked = docs.alias("d").join(
        dropped.alias("x"), (F.coalesce("d.id", F.lit(NO_ID)) == F.col("x.id")) & (F.col("d.row") == F.col("x.row")), "left")
    lines = _lines("d.text")
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("dropped", F.xxhash64(line_key(line)))))
    return marked.select("d.id", F.size(lines).alias("n_lines"), kept.alias("kept")).select(
        "id", F.col("n_lines").cast("long"), (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"))
