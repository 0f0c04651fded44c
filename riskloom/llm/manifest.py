"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs.

The rows of each group are the leaves of a binary tree, and the groups' roots are the leaves of
a last tree. Trees are stored as content-addressed records: the digest on top of up to 256 nodes
leads to those nodes. Requests for leaves descend from the root. At each record the next digits
of a leaf's rank choose the way, and the nodes not chosen along it are collected. These segments
are found from the top down and joined in reverse, as a proof runs from the leaf up.

Requests that take the same way travel as one until they part, so however many leaves lie below
the root, no task gets more than one record's worth of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches, map_sorted_groups
from riskloom.sources.sinks import cut_lineage

DIGITS = 8  # binary digits of a rank that one record resolves


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in UTF-8 bytes, a colon and its text; null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _join(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels_above(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the ``height`` levels above them. A last node without a partner is hashed alone."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([_join(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], rank: int) -> list[str]:
    """The nodes beside the way from the ``rank``-th node up to the top, lowest first."""
    beside = [(nodes, (rank >> level) ^ 1) for level, nodes in enumerate(levels[:-1])]
    return [nodes[at] for nodes, at in beside if at < len(nodes)]


def fold(leaf: str, proof: list[str], places: list[tuple[int, int]]) -> str:
    """The root that ``leaf`` and its proof lead to. ``places`` are its rank and the number of
    leaves in its own tree, then the same of that tree's root among all roots."""
    beside = iter(proof)
    for rank, size in places:
        while size > 1:
            if rank % 2:
                leaf = _join(next(beside), leaf)
            elif rank + 1 < size:
                leaf = _join(leaf, next(beside))
            else:
                leaf = _join(leaf)
            rank, size = rank >> 1, (size + 1) >> 1
    return leaf


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number that orders the groups, the row's ``rank`` in its group from 0, and
    the group's ``size``. Rows are sorted in ranges, so a large group is spread over many tasks."""
    place = cut_lineage(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn("place", F.monotonically_increasing_id()))
    place = place.withColumn("part", F.shiftright("place", 33))
    whole = Window.partitionBy("of")
    # One row per group and range.
    ranges = place.groupBy(F.col(group).alias("of"), F.col("part").alias("within")).agg(
        F.min("place").alias("first"), F.count("*").alias("rows"))
    ranges = ranges.select(
        "of", "within", "first", F.min("first").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("within")) - F.col("rows")).alias("before"))
    return place.join(ranges, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("within"))).select(
        *df.columns, "tree", (F.col("place") - F.col("first") + F.col("before")).alias("rank"), "size")


def _records(nodes: DataFrame) -> DataFrame:
    """One record per 256 consecutive ``nodes`` (tree, rank, size, digest) of a tree. Records
    have the same columns, as nodes of the next level, and ``height`` and ``children``."""
    def convert(table: pa.Table, bounds: np.ndarray) -> dict:
        first = bounds[:-1]
        trees, ranks, sizes = (table.column(c).to_numpy()[first] for c in ("tree", "rank", "size"))
        digests = table.column("digest").to_pylist()
        children = [digests[a:b] for a, b in zip(first, bounds[1:])]
        heights = [min(DIGITS, int(size - 1).bit_length()) for size in sizes]
        return {"tree": trees, "rank": ranks >> DIGITS, "size": -(-sizes >> DIGITS), "height": heights, "children": children,
                "digest": [levels_above(nodes, height)[-1][0] for nodes, height in zip(children, heights)]}

    blocks = nodes.select("tree", "rank", "size", "digest", F.shiftright("rank", DIGITS).alias("block"))
    return cut_lineage(map_sorted_groups(
        blocks, ["tree", "block"], ["rank"], convert,
        "tree long, rank long, size long, digest string, height int, children array<string>"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of all levels, lowest first, and the top node of each tree."""
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1 or not levels:
        levels.append(_records(nodes if not levels else levels[-1]))
        size = -(-size >> DIGITS)
    return levels, levels[-1].select("tree", "rank", "size", "digest")


def _content(records: DataFrame) -> DataFrame:
    return records.select("digest", "height", "children").dropDuplicates(["digest"])


def _descend(reached: DataFrame, records: DataFrame) -> DataFrame:
    """From the digests that requests have ``reached`` to all nodes one record below."""
    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            rows = []
            for row in batch.to_pylist():
                levels = levels_above(row["children"], row["height"])
                rows += [(row["tree"], (row["rank"] << DIGITS) + i, child, siblings(levels, i) + row["path"])
                         for i, child in enumerate(row["children"])]
            return dict(zip(["tree", "rank", "digest", "path"], zip(*rows) if rows else [[]] * 4))
        return convert

    return map_batches(reached.join(_content(records), "digest"), start, "tree long, rank long, digest string, path array<string>")


@dataclass
class Manifest:
    """``leaves`` with their places, the records below and above the groups' roots, and those
    roots with their own places; ``root`` is null for an empty table."""

    leaves: DataFrame
    lower: list[DataFrame]
    upper: list[DataFrame]
    subroots: DataFrame
    root: str | None


def build_manifest(leaves: DataFrame, id_col: str, group_col: str, digest_col: str, claim_col: str | None = None) -> Manifest:
    """Trees over ``leaves``: one per value of ``group_col``, null being a value, in order of ``id_col``.

    Nulls come first, texts are ordered by their bytes, and rows with the same ID by digest.
    ``claim_col`` holds the digest that someone claims for the row, by default its own."""
    leaves = leaves.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(digest_col).alias("digest"),
                           F.col(claim_col or digest_col).alias("claim"))
    nodes = cut_lineage(ranked(leaves, "group", ["id", "digest"]))
    lower, tops = _grow(nodes)
    subroots = cut_lineage(ranked(tops.select(F.lit(0).alias("all"), F.col("tree").alias("of_tree"), "digest"), "all", ["of_tree"]))
    upper, root = _grow(subroots)
    found = root.first()
    return Manifest(nodes, lower, upper, subroots, found["digest"] if found else None)


def prove(manifest: Manifest) -> DataFrame:
    """``id, leaf, subroot, proof, folded_root`` for every leaf.

    ``proof`` holds the nodes beside its way up to the root, and ``folded_root`` is where they
    lead from the digest that is claimed for the row: to the root if the claim is true."""
    reached = manifest.upper[-1].select("tree", "rank", "digest", F.array().cast("array<string>").alias("path"))
    for records in reversed(manifest.upper):
        reached = _descend(reached, records)
    trees = manifest.subroots.select("rank", "of_tree", F.col("size").alias("trees"))
    reached = reached.join(trees, "rank").select(
        F.col("of_tree").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", "path",
        F.col("digest").alias("subroot"), F.col("rank").alias("place"), "trees")
    tops = reached.select("tree", "subroot", "place", "trees")
    for records in reversed(manifest.lower[1:]):
        reached = _descend(reached, records)
    last = reached.select("tree", "rank", "digest", "path").join(_content(manifest.lower[0]), "digest").join(tops, "tree")

    def convert(table: pa.Table, bounds: np.ndarray) -> dict:
        rows = []
        ids, claims, ranks, sizes = (table.column(c).to_pylist() for c in ("id", "claim", "rank", "size"))
        for a, b in zip(bounds[:-1], bounds[1:]):
            record = table.slice(a, 1).to_pylist()[0]  # sorted before its requests
            levels = levels_above(record["children"], record["height"])
            for i in range(a + 1, b):
                at = ranks[i] & ((1 << DIGITS) - 1)
                proof = siblings(levels, at) + record["path"]
                places = [(ranks[i], sizes[i]), (record["place"], record["trees"])]
                rows.append((ids[i], levels[0][at], record["subroot"], proof, fold(claims[i], proof, places)))
        return dict(zip(["id", "leaf", "subroot", "proof", "folded_root"], zip(*rows) if rows else [[]] * 5))

    requests = manifest.leaves.select(
        "tree", F.shiftright("rank", DIGITS).alias("block"), "rank", "size", "id", "claim")
    records = last.select("tree", F.col("rank").alias("block"), F.lit(-1).cast("long").alias("rank"), "height", "children", "path",
                          "subroot", "place", "trees")
    return map_sorted_groups(requests.unionByName(records, allowMissingColumns=True), ["tree", "block"], ["rank"], convert,
                             "id long, leaf string, subroot string, proof array<string>, folded_root string")
