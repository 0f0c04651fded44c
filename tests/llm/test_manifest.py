"""Merkle proofs against a tree built level by level on one machine."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskloom.llm.manifest import build_manifest, leaf_digest, prove


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes``, and each node's siblings on the way there."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, place in zip(proofs, places):
            proof += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [joined(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], proofs


def digest(*values):
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 600, None: 3, "é": 1, "zz": 257, "a": 2}])
def test_every_row_is_proven_and_false_claims_are_not(spark, sizes):
    rows = [(1000 * n + i, group, "tëxt" * (i % 3) if i % 7 else None) for n, (group, size) in enumerate(sizes.items()) for i in range(size)]
    if len(sizes) > 1:
        rows += [rows[5], rows[5], (None, "en", "without ID")]
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subroots, known = [], {}
    for group in groups:
        own = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0))
        subroot, proofs = tree([digest(*r) for r in own])
        known |= {(r[0], tuple(p)): subroot for r, p in zip(own, proofs)}
        subroots.append(subroot)
    root, above = tree(subroots)
    upper = dict(zip(subroots, above))

    table = spark.createDataFrame(rows, "doc long, part string, text string").withColumn("tree", F.lit("clash"))
    leaves = table.withColumn("leaf", leaf_digest(F.col("doc"), F.col("part"), F.col("text")))
    claim = F.when(F.col("doc") % 5 == 1, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    manifest = build_manifest(leaves.withColumn("claim", claim), "doc", "part", "leaf", "claim")
    assert manifest.root == root
    found = prove(manifest).collect()
    assert len(found) == len(rows)
    for row in found:
        own = len(row.proof) - len(upper[row.subroot])
        assert known[row.id, tuple(row.proof[:own])] == row.subroot and row.proof[own:] == upper[row.subroot]
        assert (row.folded_root == root) == (row.id is None or row.id % 5 != 1)


def test_an_empty_table_has_no_root(spark):
    manifest = build_manifest(spark.createDataFrame([], "doc long, part string, leaf string"), "doc", "part", "leaf")
    assert manifest.root is None and prove(manifest).collect() == []
