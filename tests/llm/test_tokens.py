import gc
import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm import byte_bpe, packing, queries, token_counts
from riskloom.llm.batches import map_batches
from riskloom.llm.tokens import SPLIT, tokenizer_file

rng = random.Random(3)
# Made-up texts with unusual characters and white space.
TEXTS = [
    "", " ", "   ", "a  b\n\n c\t", "x\n \ny", "end  ", "<|endoftext|> a<|endoftext|>", "don't 'RE", "é́ ﬁ ½ ٣",
    "ΟΔΟΣ Σ", "՘ new", "日本 \U0001f389", "\x1c\x1d a\x85b\xa0 c", "a" * 3000, "word " * 3000,
] + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2000), 32, 10])) for _ in range(80)) for _ in range(60)]


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def test_encoding_equals_the_library_and_decodes_to_the_same_bytes(codec):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    for text in TEXTS:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    assert codec.encode(None) == []


def test_tokens_are_compatible_when_merging_gives_them_back(codec):
    ranks = list(codec.tokens)
    for _ in range(3000):
        pair = rng.choice(ranks), rng.choice(ranks[:3000])
        text = [codec.tokens[r].decode("latin-1") for r in pair]
        assert codec.compatible[pair] == (codec.merge("".join(text)) == text)


def test_counts_equal_the_library(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents([None, *TEXTS]), "doc_id", "text", path).collect()
    expected = {0: (0, 0)} | {i + 1: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    assert {r.id: (r.n_bytes, r.n_tokens) for r in rows} == expected


def test_packing_holds_every_piece_once_without_gaps(documents):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, *TEXTS] * 3
    rows = packing.pack_documents(documents(texts), "doc_id", "text", path, capacity=100).collect()
    pieces = {(r.id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = ids[start:start + 100]
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert pieces == expected and len(rows) == len(pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert len(ends) <= packing.fewest_sequences(np.array([r.length for r in rows]), 100) + 1
    assert packing.pack_documents(documents([]), "doc_id", "text", path).count() == 0


def test_packing_gives_repeated_rows_places_of_their_own(documents):
    twice = documents(["one two three", None]).union(documents(["one two three"]))
    rows = packing.pack_documents(twice, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), capacity=8).collect()
    assert sorted((r.id, r.length) for r in rows) == [(0, 4), (0, 4), (1, 1)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_bound_is_never_above_a_packing():
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3
    assert packing.fewest_sequences(np.array([34, 34, 34]), 100) == 2
    for _ in range(200):
        lengths = np.array([rng.randrange(1, 101) for _ in range(rng.randrange(1, 60))])
        sequence, _ = packing.best_fit_decreasing(lengths, 100)
        assert packing.fewest_sequences(lengths, 100) <= sequence.max() + 1


def test_round_trip_query_gives_digests_of_ids_and_texts(spark, data_dir, codec):
    rows = {r.doc_id: r for r in queries.encoding_round_trip(spark, f"{data_dir}/sf0.001").collect()}
    for doc in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        ids = codec.encode(doc.text)
        assert rows[doc.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc.doc_id].decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()


def test_written_out_classes_cut_every_character_as_the_named_ones_do():
    apart = " ".join("".join(part) for part in packing.BASIC_PLANE)
    mixed = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD800)])) for _ in range(20_000))
    for text in (apart, " ".join(apart), mixed, "don't we'll 'tis '' they've'd"):
        assert packing.in_basic_plane(text)
        assert packing.basic_split().findall(text) == packing.WORD_SPLIT.findall(text)
        plain = text.encode("ascii", "ignore").decode().lower().translate(dict.fromkeys(range(0x1c, 0x20)))
        assert packing.ASCII_SPLIT.findall(plain) == packing.WORD_SPLIT.findall(plain)
    assert not packing.in_basic_plane("a\U0001f389")


def test_garbage_collection_waits_until_a_batch_is_done(documents):
    def start():
        return lambda batch: {"id": batch.column("doc_id"), "collecting": [gc.isenabled()] * batch.num_rows}

    rows = map_batches(documents(["a", "b"]), start, "id long, collecting boolean").collect()
    assert [row["collecting"] for row in rows] == [False, False]
