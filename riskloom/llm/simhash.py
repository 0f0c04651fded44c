"""SimHash near-duplicates: fingerprints of texts, joined with themselves as binary tries.

A fingerprint sums up a text's word shingles in 64 bits, so texts that differ in a few
words differ in a few bits. Fingerprints within ``budget`` bits of each other are linked,
without comparing all pairs: with ``budget + 1`` blocks of bits, two such fingerprints
agree in at least one block. Turned so that this block leads, they share a node of a
binary trie; below it, pairs of nodes are walked down together, adding up the bits in
which they differ and dropping a pair once it exceeds the budget.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches, map_sorted_groups
from riskloom.llm.components import connected_components, local_roots
from riskloom.sources.sinks import cut_lineage

WORD_BITS = 64
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
# Levels by which a node with too many fingerprints is divided among tasks.
SPLIT_LEVELS = 4


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Bitwise majority of the XXH64 hashes (seed 42) of all word shingles of a UTF-8 text.

    A-Z count as lower case, words end at ASCII white space. Fewer words than ``shingle``
    hash as one sequence; no word at all, or null, gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(WORD_BITS, dtype=np.int64), max(len(words) - shingle + 1, 1)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, WORD_BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit number) for every row, null texts included."""

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text").cast(pa.binary())
            return {"id": batch.column("id"), "fingerprint": [fingerprint(t.as_py(), shingle) for t in texts]}
        return convert

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, start, "id long, fingerprint long")


def _leading(value: Column, bits: int | Column) -> Column:
    """``value`` with only its first ``bits`` bits kept."""
    return value.bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), F.lit(WORD_BITS) - bits))


def trie_nodes(distinct: DataFrame, budget: int, node_rows: int) -> DataFrame:
    """Pairs of trie nodes to be walked down together, with the fingerprints below them.

    Each row puts one turned fingerprint under the node pair ``(turn, low, high)``; ``side``
    says below which of the two it lies (0: both are the same node). Node pairs with more
    than ``node_rows`` fingerprints are replaced by the pairs of their subnodes that stay
    within the budget, so no task gets an unbounded node and no link is lost."""
    blocks = budget + 1
    width = WORD_BITS // blocks
    turned = [
        F.struct(F.lit(i).alias("turn"), (
            F.shiftleft("fingerprint", i * width).bitwiseOR(F.shiftrightunsigned("fingerprint", WORD_BITS - i * width))
            if i else F.col("fingerprint")).alias("value"))
        for i in range(blocks)
    ]
    nodes = distinct.select(F.explode(F.array(*turned)).alias("t")).select(
        "t.turn", _leading(F.col("t.value"), width).alias("low"), _leading(F.col("t.value"), width).alias("high"),
        F.lit(0).alias("side"), F.col("t.value").alias("value"))
    whole, depth = None, width
    while True:
        crowded = cut_lineage(nodes.groupBy("turn", "low", "high").count().where(F.col("count") > node_rows).drop("count"))
        if crowded.isEmpty() or depth + SPLIT_LEVELS > WORD_BITS:
            return nodes if whole is None else whole.unionByName(nodes)
        keys = ["turn", "low", "high"]
        rest = nodes.join(crowded, keys, "left_anti")
        whole = rest if whole is None else whole.unionByName(rest)
        below = depth + SPLIT_LEVELS
        own = _leading(F.col("value"), below)
        partner = F.when(F.col("side") == 2, F.col("low")).otherwise(F.col("high"))
        partners = F.transform(
            F.sequence(F.lit(0), F.lit((1 << SPLIT_LEVELS) - 1)),
            lambda step: partner.bitwiseOR(F.call_function("shiftleft", step.cast("long"), F.lit(WORD_BITS - below))))
        split = (
            nodes.join(crowded, keys, "left_semi")
            .select("turn", "side", "value", own.alias("own"), F.explode(partners).alias("other"))
            .where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= budget)
        )
        # Below one shared node every pair of subnodes is seen from both ends: the smaller is the left one.
        side = (
            F.when(F.col("side") != 0, F.col("side")).when(F.col("own") == F.col("other"), 0)
            .when(F.col("own") < F.col("other"), 1).otherwise(2)
        )
        nodes = cut_lineage(split.withColumn("side", side).select(
            "turn", F.when(F.col("side") == 2, F.col("other")).otherwise(F.col("own")).alias("low"),
            F.when(F.col("side") == 2, F.col("own")).otherwise(F.col("other")).alias("high"), "side", "value"))
        depth = below


def walk_node_pairs(values: np.ndarray, pairs: np.ndarray, depth: int, budget: int):
    """Yield arrays of linked positions below the given pairs of trie nodes.

    ``values`` are unsigned and sorted below each node, so a node is a range of them.
    A row of ``pairs`` holds two ranges and the bits in which their nodes differ so far."""
    waiting = [(depth, pairs)]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:  # the rest waits, which bounds what is open at a time
            waiting.append((depth, pairs[PAIRS_AT_ONCE:]))
            pairs = pairs[:PAIRS_AT_ONCE]
        a, a_end, b, b_end, _ = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = np.bitwise_count(values[left] ^ values[right]) <= budget
        yield left[near & (left != right)], right[near & (left != right)]
        pairs = pairs[~single]
        if not len(pairs) or depth == WORD_BITS:
            continue
        bit = ((values >> np.uint64(WORD_BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)
        ones = np.concatenate([[0], np.cumsum(bit)])
        a, a_end, b, b_end, differ = pairs.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = (a == b) & (a_end == b_end)
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ], axis=1),
            np.stack([a_mid, a_end, b_mid, b_end, differ], axis=1),
            np.stack([a, a_mid, b_mid, b_end, differ + 1], axis=1),
            np.stack([a_mid, a_end, b, b_mid, differ + 1], axis=1)[~same],
        ])
        kept = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= budget)
        waiting.append((depth + 1, below[kept]))


def near_links(distinct: DataFrame, budget: int = 2, node_rows: int = 200_000) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``budget`` bits of each other.

    ``distinct`` has the column ``fingerprint``. Each task reduces the links it finds to
    trees, so that a crowd of similar fingerprints gives as many rows as it has members."""
    width = WORD_BITS // (budget + 1)

    def convert(table: pa.Table, bounds: np.ndarray) -> dict:
        value = table.column("value").to_numpy().astype(np.int64).view(np.uint64)
        side, turn = table.column("side").to_numpy(), table.column("turn").to_numpy()
        starts, ends = bounds[:-1], bounds[1:]
        right = np.concatenate([[0], np.cumsum(side == 2)])
        middle = ends - (right[ends] - right[starts])
        own = side[starts] == 0
        alike = np.stack([starts, ends, starts, ends, 0 * starts], axis=1)[own & (ends - starts > 1)]
        apart = np.stack([starts, middle, middle, ends, 0 * starts], axis=1)[~own & (starts < middle) & (middle < ends)]
        root = np.arange(len(value))
        for left, near in walk_node_pairs(value, np.concatenate([alike, apart]), width, budget):
            if len(left):
                members = np.flatnonzero(root != np.arange(len(root)))
                root = local_roots(len(root), np.concatenate([left, members]), np.concatenate([near, root[members]]))
        linked = np.flatnonzero(root != np.arange(len(root)))
        back = (turn[linked] * width).astype(np.uint64)

        def unturned(v: np.ndarray) -> np.ndarray:
            return ((v >> back) | np.where(back > 0, v << ((WORD_BITS - back) % WORD_BITS), 0)).view(np.int64)

        return {"a": unturned(value[linked]), "b": unturned(value[root[linked]])}

    nodes = trie_nodes(distinct, budget, node_rows)
    return map_sorted_groups(nodes, ["turn", "low", "high"], ["side", "value"], convert, "a long, b long")


def near_duplicates(df: DataFrame, id_col: str, text_col: str, shingle: int = 3, budget: int = 2,
                    node_rows: int = 200_000) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``df``.

    The component is the smallest ID reachable over fingerprints at most ``budget`` bits
    apart, the row's own included. Rows without a word share fingerprint zero. Equal
    fingerprints are one node of the search however many rows have them. An empty table
    gives an empty result."""
    rows = cut_lineage(fingerprints(df, id_col, text_col, shingle))
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_links(first.select("fingerprint"), budget, node_rows), "a", "b")
    named = (
        first.join(groups, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id")
