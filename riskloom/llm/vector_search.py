"""Exact top-k search by inner product with MaxScore.

Components are the terms of a query, and each term's largest possible contribution bounds
its score. Terms whose bounds together can't reach the current k-th best score are
non-essential: only vectors found through the essential ones are candidates, and the
others are probed term by term for as long as a candidate can still compete. Every shard
of the vectors finds its own best, and these are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import map_sorted_groups
from riskloom.sources.sinks import cut_lineage

BLOCK = 4096


class Postings:
    """One shard's vectors by component, in blocks, each component's values positive or negative."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.columns = ids[order], np.ascontiguousarray(rows[order].T)
        starts = range(0, len(ids), BLOCK)
        self.blocks = [
            (self.columns[:, s:s + BLOCK], self.columns[:, s:s + BLOCK].max(axis=1), self.columns[:, s:s + BLOCK].min(axis=1))
            for s in starts]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """IDs and scores of the ``k`` best vectors other than the query, ties to the smaller ID."""
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for number, (values, high, low) in enumerate(self.blocks):
            most = np.maximum(query * high, query * low)  # a term's bound within the block
            terms = np.argsort(-most, kind="stable")
            rest = most.sum() - np.cumsum(most[terms])  # what the terms after each can still add
            enough = scores[-1] if len(scores) == k else None
            if enough is not None and most.sum() < enough:
                continue
            # A vector is reached by its essential terms; the bounds of the others alone stay below the k-th score.
            essential = len(terms) if enough is None else int(np.argmax(rest < enough)) + 1 if (rest < enough).any() else len(terms)
            partial = query[terms[:essential]] @ values[terms[:essential]]
            found = np.arange(values.shape[1])
            for place in range(essential, len(terms)):
                if (place - essential) % 8 == 0:  # drop candidates that can't compete any more
                    kept = partial + rest[place - 1] >= enough
                    found, partial = found[kept], partial[kept]
                    if not len(found):
                        break
                partial = partial + query[terms[place]] * values[terms[place]][found]
            own = self.ids[number * BLOCK + found]
            ids = np.concatenate([ids, own[own != query_id]])
            scores = np.concatenate([scores, partial[own != query_id]])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
        return ids, scores


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """``query_id, rank, id, score``: each query's ``k`` highest inner products with other rows.

    Both tables have ``id`` and ``vector`` (array of long, of one length with what it is
    compared to). Vectors lie in shards of about ``shard_rows`` and queries in blocks of
    about ``query_rows``; one task compares one block with one shard. Ranks start at 1, ties
    go to the smaller ID. Without vectors or queries the result is empty."""
    shards = max(1, ceil(vectors.count() / shard_rows))
    blocks = max(1, ceil(queries.count() / query_rows))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int, is_query: int) -> DataFrame:
        return df.select(
            F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(is_query).alias("is_query"), "id", "vector")

    both = dealt(vectors, "shard", shards, "block", blocks, 0).unionByName(dealt(queries, "block", blocks, "shard", shards, 1))

    def convert(table: pa.Table, bounds: np.ndarray) -> dict:
        ids, is_query = table.column("id").to_numpy(), table.column("is_query").to_numpy()
        found: list[tuple] = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            values = table.column("vector").slice(a, b - a).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
            first = int(np.searchsorted(is_query[a:b], 1))
            if not first or first == b - a:
                continue
            postings = Postings(ids[a:a + first], values[:first])
            for i in range(first, b - a):
                query = int(ids[a + i])
                best, scores = postings.best(query, values[i], k)
                found += zip([query] * len(best), best.tolist(), scores.tolist())
        return dict(zip(["query_id", "id", "score"], zip(*found) if found else [[]] * 3))

    best = map_sorted_groups(both, ["dims", "shard", "block"], ["is_query", "id"], convert, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``id, vector`` with components as ``floor(scale * x)``; rows that aren't wholly finite are left out."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return cut_lineage(rows.where(F.col("vector").isNotNull() & finite).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")))
