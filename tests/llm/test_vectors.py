import numpy as np

from riskloom.llm import embedding_dedup, vector_search

rng = np.random.default_rng(4)


def vector_table(spark):
    """Made-up vectors with near copies, exact copies and unusable rows."""
    base = rng.normal(size=(300, 16))
    near = base[:40].repeat(5, axis=0) + rng.normal(size=(200, 16)) * 0.03
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, base[:30]]))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None, *[1.0] * 15], 1), (n + 4, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_top_matches_equal_a_full_comparison(spark):
    rows, table = vector_table(spark)
    vectors = vector_search.whole_vectors(table, "vec_id", "embedding")
    found = vector_search.top_matches(vectors, vectors.where("id % 7 = 0"), k=5, shard_rows=150, query_rows=30).collect()
    usable = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in usable if i % 7 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_matches(vectors.limit(0), vectors).count() == 0


def test_links_equal_a_full_comparison(spark):
    rows, table = vector_table(spark)
    usable = [(i, np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows
              if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, v, a in usable:
        links[i] = {j for j, w, b in usable if i != j and a == b and v @ w >= 0.93}
    group = {i: i for i in links}
    changed = True
    while changed:
        low = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
        changed, group = low != group, low
    for list_rows in (2000, 20):
        found = embedding_dedup.near_duplicates(table, "vec_id", "embedding", "label", list_rows=list_rows).collect()
        assert {r.id for r in found} == set(links)
        assert all(r.n_links <= len(links[r.id]) for r in found)
        assert sum(r.n_links for r in found) >= 0.9 * sum(map(len, links.values()))
        assert sum(r.component_id == group[r.id] for r in found) >= 0.97 * len(found)
    assert embedding_dedup.near_duplicates(table.limit(0), "vec_id", "embedding", "label").count() == 0


def test_repeated_rows_are_vectors_of_their_own(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (3, None, 1), (3, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(table, "vec_id", "embedding", "label").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (1, 1, 1), (2, 0, 2), (3, 0, 3), (3, 0, 3)]
