"""Queries over a corpus folder: each applies one operator to a whole table.

Every function takes the session and the folder that holds the tables ``documents``,
``labels`` and ``embeddings``, one Parquet table each.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    alignment, byte_bpe, embedding_dedup, language_id, licences, line_dedup, manifest, packing, quality, simhash, token_counts, toxicity, vector_search,
)
from riskloom.llm.batches import map_batches
from riskloom.llm.tokens import tokenizer_file
from riskloom.sources.sinks import cut_lineage
from riskloom.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two bits apart."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", shingle=3, budget=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, learned from the toxicity labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit_severity(documents, labels, "doc_id", "text", "toxic")
    return toxicity.grade_documents(documents, "doc_id", "text", model).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, co-trained on the quality labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit_quality(documents, labels, "doc_id", "text", "source", "lang", "quality")
    return quality.score_documents(documents, "doc_id", "text", "source", "lang", model).withColumnRenamed("id", "doc_id")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. A third of the documents, by a checksum of the ID, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, root, "documents")
    model = language_id.fit_languages(documents.where(~held_out), "doc_id", "text", "lang")
    labels = language_id.label_languages(documents, "doc_id", "text", model).withColumnRenamed("id", "doc_id")
    return labels.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens, one row per piece."""
    documents = read_table(spark, root, "documents")
    packed = packing.pack_documents(documents, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), capacity=2048)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counted = token_counts.count_tokens(
        read_table(spark, root, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, summed up by digests of its IDs and bytes."""
    ranks = Path(tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes()

    def start():
        codec = byte_bpe.codec(ranks)
        written = {rank: str(rank) for rank in codec.tokens}

        def convert(batch: pa.RecordBatch) -> dict:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = codec.encode(text.as_py())
                rows.append((doc, len(ids), hashlib.sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids)).hexdigest()))
            return dict(zip(["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], zip(*rows) if rows else [[]] * 4))
        return convert

    return map_batches(read_table(spark, root, "documents").select("doc_id", "text"), start,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes, with their places."""
    return licences.scan_licences(read_table(spark, root, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs are."""
    aligned = alignment.align_corpus(read_table(spark, root, "documents"), "doc_id", "text",
                                     tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                          "count_sum", "groups_sha256")


def common_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that three or more documents share."""
    kept = line_dedup.drop_common_lines(read_table(spark, root, "documents"), "doc_id", "text", min_length=20, min_docs=3)
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The documents' Merkle manifest, with a proof for every row and what it gives for tampered rows.

    Rows whose ID's checksum 7 divides are tampered with: they claim one character more."""
    def leaf(n_chars):
        return manifest.leaf_digest(*map(F.col, ["doc_id", "source", "lang"]), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = cut_lineage(read_table(spark, root, "documents").select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(tampered, leaf(F.col("n_chars") + 1)).alias("claim")))
    built = manifest.build_manifest(leaves.withColumn("claim", F.coalesce("claim", "leaf")), "doc_id", "lang", "leaf", "claim")
    return manifest.prove(built).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", F.lit(built.root).alias("root"),
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.lit(built.root)).alias("verified"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every hundredth vector."""
    vectors = vector_search.whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    best = vector_search.top_matches(vectors, vectors.where(F.col("id") % 100 == 0), k=10)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of at least 0.93; one of each group is kept."""
    groups = embedding_dedup.near_duplicates(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label", least=0.93)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
