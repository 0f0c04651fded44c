"""Token alignment against the two libraries' tokens of whole texts."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm.alignment import align_corpus
from riskloom.llm.tokens import byte_alphabet, tokenizer_file

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "don't  stop", " leading and trailing ", "tabs\tand\n\nlines \nmix\n  deep",
    "日本語のテキスト と ひらがな", "a▁b is changed by one side", "<|endoftext|> <s> <0x0A> are plain text", "naïve café 🙂🙂", "x\x00y", "", None, " ",
    "　wide", "The quick brown fox jumps over the lazy dog.", "antidisestablishmentarianism " * 3000, "无" * 5000,
]


def cut(ids, tokens):
    return ids, list(accumulate(map(len, tokens))), b"".join(tokens)


def test_groups_and_counts_equal_those_of_whole_texts(spark):
    path_a, path_b = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    byte = {char: value for value, char in byte_alphabet().items()}
    linked, rows = {}, {}
    for doc, text in enumerate(TEXTS):
        whole = f" {text or ''}".encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        ids_a, ends_a, bytes_a = cut(ids_a, [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a])
        ids_b, ends_b, bytes_b = cut(ids_b, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                                             else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b])
        if not text or not bytes_a == bytes_b == whole:
            linked[doc], rows[doc] = [], (0, 0, "")
            continue
        groups, from_a, from_b, linked[doc] = [], 0, 0, []
        at_a, at_b = {e: i for i, e in enumerate(ends_a)}, {e: i for i, e in enumerate(ends_b)}
        for end in sorted(at_a.keys() & at_b.keys()):
            to_a, to_b = at_a[end] + 1, at_b[end] + 1
            groups.append(",".join(map(str, ids_a[from_a:to_a])) + "|" + ",".join(map(str, ids_b[from_b:to_b])))
            linked[doc].append((ids_a[to_a - 1], ids_b[to_b - 1]))
            from_a, from_b = to_a, to_b
        rows[doc] = (len(ids_a), len(ids_b), sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    highest = {}
    for (_, right), count in counts.items():
        highest[right] = max(count, highest.get(right, 0))

    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc long, text string").selectExpr("*", "'x' as row", "'x' as id", "'x' as pairs")
    found = align_corpus(table, "doc", "text", path_a, path_b).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        pairs = linked[row.id]
        assert (row.n_a, row.n_b, row.groups_sha256) == rows[row.id]
        assert row.n_links == len(pairs) and row.count_sum == sum(counts[p] for p in pairs)
        assert row.n_best == sum(counts[p] == highest[p[1]] for p in pairs)


def test_no_texts_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc long, text string")
    assert align_corpus(empty, "doc", "text", tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).collect() == []
