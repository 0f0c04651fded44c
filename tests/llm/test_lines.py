"""Line removal against a plain count of all lines."""

import random
from collections import defaultdict

import pytest

from riskloom.llm.line_dedup import drop_common_lines

WHITE = " \t\n\x0b\x0c\r"
SHARED = ["Subscribe to our weekly letter", "All rights reserved, Überlingen 2020", "x" * 20, "too short to go", "z" * 19]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(rows):
    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if doc is None else doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(held[key(line)]) < 3
                or max(held[key(line)]) == (-1 if doc is None else doc)]
        result.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines_stay_only_in_the_last_document(spark, batches):
    rng = random.Random(1)
    rows = []
    for doc in range(120):
        lines = [rng.choice(SHARED) for _ in range(rng.randrange(4))] + [f"a line that only document {doc} holds", ""]
        rows.append((doc, "\n".join(rng.choice(["", "\t "]) + rng.choice([line, line.upper()]) + rng.choice(["", " \r"]) for line in lines)))
    rows += [(500, None), (501, ""), (502, "\n"), (None, SHARED[0]), (None, SHARED[1] + "\nown"), rows[3], rows[3],
             (4, "another text under an ID that is taken\n" + SHARED[2]), (503, "long " * 50_000 + "\n" + SHARED[0])]
    documents = spark.createDataFrame(rows, "doc long, text string").selectExpr("doc", "text", "'x' as id", "1 as row", "2 as low")
    got = drop_common_lines(documents, "doc", "text", batches=batches).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_no_documents_give_no_rows(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc long, text string"), "doc", "text").collect() == []
