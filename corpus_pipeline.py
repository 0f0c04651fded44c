"""Prepares the documents of a corpus for training, in stages.

Toxic documents go first, then those of low quality, then near-duplicates; what is left is
packed into token sequences. Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import packing, quality, simhash, toxicity
from riskloom.llm.tokens import tokenizer_file
from riskloom.sources.sinks import work_folder, write_table
from riskloom.sources.tables import read_table, row_key


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, as IDs may be missing or repeated, and the key's name."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, row_key(docs)), name


def _kept(docs: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept`` (column ``id``), with their own columns."""
    return docs.join(kept.select(F.col("id").alias(key)), key, "left_semi").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model doesn't call toxic."""
    model = toxicity.fit_severity(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    docs, key = _keyed(docs)
    return _kept(docs, key, toxicity.grade_documents(docs, key, "text", model).where("not toxic"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality model accepts."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "source", "lang", "quality")
    docs, key = _keyed(docs)
    return _kept(docs, key, quality.score_documents(docs, key, "text", "source", "lang", model).where("accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ID, if any has one."""
    docs, key = _keyed(docs)
    groups = simhash.near_duplicates(docs, key, "text", shingle=3, budget=2).select("id", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("id"))
    first = docs.select(F.col(key).alias("id"), order.alias("order")).join(groups, "id").groupBy("component_id").agg(F.min("order").alias("first"))
    return _kept(docs, key, first.select("first.id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2048 tokens."""
    packed = packing.pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), capacity=2048)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written out before the next stage reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
