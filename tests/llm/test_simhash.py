import random

import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import queries, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(values):
    """Smallest position reachable over values at most two bits apart, by comparing all pairs."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_a_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    texts = [None, "", " \t\n", "One", "one ", "ÀB c", "two words here now"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    expected = [plain_fingerprint(t) for t in texts]
    rows = simhash.near_duplicates(documents(texts).withColumn("fingerprint", F.lit("clash")), "doc_id", "text")
    found = {r.id: (r.fingerprint % 2**64, r.component_id) for r in rows.collect()}
    assert found == {i: pair for i, pair in enumerate(zip(expected, plain_components(expected)))}


@pytest.mark.parametrize("node_rows", [200_000, 20])
def test_links_connect_the_same_fingerprints_when_crowded_nodes_are_split(spark, node_rows):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):  # chains of neighbours, all in a few trie nodes
        for _ in range(6):
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.add(value)
    near = rng.getrandbits(64)
    values = sorted(values | {near ^ (1 << a) ^ (1 << b) ^ 5 for a in range(0, 60, 7) for b in range(3, 50, 5)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2, node_rows).collect()
    group = list(range(len(values)))
    place = {v: i for i, v in enumerate(signed)}
    for a, b in ((place[r.a], place[r.b]) for r in links):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == plain_components(values)


def test_empty_table_gives_no_rows(documents):
    assert simhash.near_duplicates(documents([]), "doc_id", "text").count() == 0


def test_query_keeps_every_document_and_names_groups_by_their_smallest_member(spark, data_dir):
    rows = queries.simhash_near_duplicates(spark, f"{data_dir}/sf0.001").toPandas()
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").toPandas()
    values = [plain_fingerprint(t) for t in documents.sort_values("doc_id").text]
    rows = rows.sort_values("doc_id")
    assert rows.fingerprint.tolist() == [f"{v:016x}" for v in values]
    ids = rows.doc_id.tolist()
    assert rows.component_id.tolist() == [ids[g] for g in plain_components(values)]
