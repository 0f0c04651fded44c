"""Near-duplicate embeddings, found by the order of their nearest reference points.

Reference points (pivots) are vectors drawn from the data. Each vector is described by its
nearest pivots in order, and stands in the inverted list of each of them. Vectors that
share enough pivots are compared exactly, so no pair below the threshold is ever linked;
a pair above it is missed only if its vectors see too few pivots in common.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches, map_sorted_groups
from riskloom.llm.components import connected_components, local_roots
from riskloom.llm.training import hash_share
from riskloom.sources.sinks import cut_lineage

ROWS_AT_ONCE = 256


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` of every row; the vector is null unless the row can have links.

    That takes a label, and a finite vector other than zero."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                     F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    can_link = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    return rows.select("id", F.xxhash64("label").alias("label"), F.when(can_link, F.col("vector")).alias("vector"))


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, scaled first so that squares stay finite."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(unit: np.ndarray, apart: float = 0.8) -> np.ndarray:
    """Only vectors whose cosine with those kept before stays below ``apart``.

    Pivots within one crowd of near copies would order its members at random."""
    kept = np.ones(len(unit), dtype=bool)
    for i in range(len(unit)):
        if kept[i]:
            kept[i + 1:] &= unit[i + 1:] @ unit[i] < apart
    return unit[kept]


def posting_rows(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int) -> DataFrame:
    """Each vector once per pivot among its ``nearest``: ``dims, pivot, id, label, copies, order, unit``.

    ``pivots`` holds the reference points for each vector length."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {name: [] for name in ("dims", "pivot", "id", "label", "copies", "order", "unit")}
            sizes = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == dims))
                unit = unit_rows(rows.column("vector"))
                order = np.argsort(-(unit @ pivots[dims].T), axis=1, kind="stable")[:, :nearest]
                times = order.shape[1]
                out["pivot"] += order.ravel().tolist()
                out["dims"] += [dims] * order.size
                for name in ("id", "label", "copies"):
                    out[name] += np.repeat(rows.column(name).to_numpy(), times).tolist()
                out["order"] += [o for o in order.tolist() for _ in range(times)]
                out["unit"] += [u for u in unit for _ in range(times)]
            return out
        return convert

    return map_batches(vectors, start, "dims int, pivot int, id long, label long, copies long, order array<int>, unit array<double>")


def linked_pairs(order: np.ndarray, unit: np.ndarray, left: slice, right: slice, pivot: int, shared: int, least: float):
    """Positions of vectors that share ``shared`` pivots and have a cosine of ``least``.

    A pair stands in the lists of all pivots it shares; only the smallest reports it."""
    for start in range(left.start, left.stop, ROWS_AT_ONCE):
        own = np.arange(start, min(start + ROWS_AT_ONCE, left.stop))
        other = np.arange(right.start, right.stop)
        common = np.zeros((len(own), len(other)), dtype=np.int16)
        smallest = np.full(common.shape, np.iinfo(np.int32).max, dtype=np.int32)
        shared = min(shared, order.shape[1])
        for place in range(order.shape[1]):
            seen = (order[own, place][:, None, None] == order[other][None, :, :]).any(axis=2)
            common += seen
            np.minimum(smallest, order[own, place][:, None], out=smallest, where=seen)
        a, b = np.nonzero((common >= shared) & (smallest == pivot) & (own[:, None] < other[None, :]))
        near = np.concatenate([
            np.einsum("ij,ij->i", unit[own[a[i:i + 65536]]], unit[other[b[i:i + 65536]]]) for i in range(0, len(a), 65536)
        ] or [np.zeros(0)]) >= least
        yield own[a[near]], other[b[near]]


def near_duplicates(df: DataFrame, id_col: str, vector_col: str, label_col: str, least: float = 0.93, nearest: int = 8,
                    shared: int = 2, list_rows: int = 2000, max_pivots: int = 20_000, seed: int = 42) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``df``.

    Links join vectors of equal label and length with a cosine of at least ``least``;
    ``n_links`` counts a row's links, the component is the smallest ID reachable over them.
    Rows without label, and null, zero, or not wholly finite vectors have no link. Repeated
    rows are vectors of their own, linked with each other.

    There are about four times the square root of the vectors as pivots, at most
    ``max_pivots``. Equal vectors are searched for once and counted. Inverted lists of more
    than ``list_rows`` vectors are cut into blocks, and all pairs of blocks compared."""
    rows = usable_vectors(df, id_col, vector_col, label_col)
    valid = rows.where("vector is not null")
    distinct = cut_lineage(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    lengths = {r["dims"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("dims")).count().collect()}
    pivots = {}
    for dims, count in lengths.items():
        wanted = min(max_pivots, ceil(4 * sqrt(count)))
        drawn = distinct.where((F.size("vector") == dims) & (hash_share("id", seed) <= 2 * wanted / count + 20 / count))
        drawn = drawn.union(distinct.where(F.size("vector") == dims).limit(1)).select("vector").limit(3 * wanted + 50)
        pivots[dims] = spread_out(unit_rows(drawn.toArrow().column("vector").combine_chunks()))[:wanted]
    postings = cut_lineage(posting_rows(distinct, pivots, nearest))
    keys = ["dims", "label", "pivot"]
    blocks = postings.groupBy(*keys).agg(F.ceil(F.count("*") / list_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        postings.join(blocks, keys).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "copies", "order", "unit")
    )

    def convert(table: pa.Table, bounds: np.ndarray) -> dict:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        pivot, side = table.column("pivot").to_numpy(), table.column("side").to_numpy()
        low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
        links, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a < 2:
                continue
            part = table.slice(a, b - a)
            order, unit = (np.stack(part.column(c).combine_chunks().to_numpy(zero_copy_only=False)) for c in ("order", "unit"))
            middle = b - a if low[a] == high[a] else int(np.searchsorted(side[a:b], 1))
            right = slice(0, b - a) if low[a] == high[a] else slice(middle, b - a)
            root = np.arange(b - a)
            for left, near in linked_pairs(order, unit, slice(0, middle), right, int(pivot[a]), shared, least):
                np.add.at(links, a + left, copies[a + near])
                np.add.at(links, a + near, copies[a + left])
                if len(left):
                    root = local_roots(b - a, np.concatenate([left, np.arange(b - a)]), np.concatenate([near, root]))
            roots[a:b] = a + root
        found = np.flatnonzero(links)
        return {"id": ids[found], "links": links[found], "root": ids[roots[found]]}

    found = cut_lineage(map_sorted_groups(dealt, [*keys, "low", "high"], ["side", "id"], convert, "id long, links long, root long"))
    groups = connected_components(found, "id", "root")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    alone = rows.where("vector is null").selectExpr("id", "0L as n_links", "id as component_id")
    return valid.join(named, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)
