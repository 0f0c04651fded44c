"""Aligning the tokens of two tokenizers that cut the same bytes differently.

Every token points to the token farthest to the right that it overlaps. Following these
pointers from any token ends at the last token of its group, the smallest run of bytes that
both tokenizers cut out. All pointers of a batch are followed at once, each step doubling how
far they reach.

Both tokenizers start a new token at a single space between words, so groups never cross one.
Each word is therefore aligned once and remembered, and texts are put together from words.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.batches import map_batches
from riskloom.llm.tokens import SPACE_IN_RUN, SPLIT, Memo, byte_alphabet, settled
from riskloom.sources.sinks import cut_lineage, work_folder, write_table

NOT_ALIGNED = ("", 0, 0, b"")
TEXTS_AT_ONCE = 100  # their words are aligned together, which bounds a worker's memory


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the A token that ends its group.

    Tokens are given by their ends, ascending; both sides end at the same byte."""
    if not len(ends_a):
        return ends_a, ends_b
    count = len(ends_a)
    ends = np.concatenate([ends_a, ends_b])
    # The other side's token over a token's last byte reaches farthest to the right.
    across = np.concatenate([count + np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)])
    own = np.arange(len(ends))
    following = np.where((ends[across] > ends) | (own >= count), across, own)
    while True:
        further = following[following]
        if np.array_equal(further, following):
            return following[:count], following[count:]
        following = further


def independent_words(text: str | None) -> list[str]:
    """The strings after each space of " " + ``text`` that both tokenizers cut as if they stood
    alone: its words or, where spaces stand together or by other white space, the whole text."""
    if not text:
        return []
    whole = text[-1] == " " or "  " in f" {text}" or SPACE_IN_RUN.search(f" {text}")
    return [text] if whole else text.split(" ")


class Aligner:
    """Aligns texts under a byte-level BPE tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        back = {char: byte for byte, char in byte_alphabet().items()}
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        tokens = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        self.bytes_a = [token.encode() if token in special else bytes(map(back.__getitem__, token)) for token, _ in tokens]
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.length_a, self.length_b = (np.array(list(map(len, side)), dtype=np.int64) for side in (self.bytes_a, self.bytes_b))
        self.text = list(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))
        self.alphabet = byte_alphabet()
        self.pieces = Memo(self._piece)
        self.new: dict = {}
        self.words = Memo(lambda word: self.new.get(word) or self.align([word])[0], limit=200_000)

    def _piece(self, piece: str) -> list[int]:
        plain = piece.isascii() and piece.isprintable()  # only its spaces are written differently
        written = piece.replace(" ", self.alphabet[0x20]) if plain else piece.encode().decode("latin-1").translate(self.alphabet)
        return [t.id for t in self.a.model.tokenize(written)]

    def _ids(self, word: str) -> list[int]:
        """A's tokens of a space and the word."""
        if word.isascii() and word.isalpha():
            return self.pieces[f" {word}"]
        if not settled(word):
            return self.a.encode(f" {word}", add_special_tokens=False).ids
        return list(chain.from_iterable(map(self.pieces.__getitem__, SPLIT.findall(f" {word}"))))

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """IDs on both sides; none for a word whose tokens don't give back a space and the word."""
        found = list(map(self._ids, words)), self.b.encode(words, num_threads=1)
        for side, known in zip(found, (self.bytes_a, self.bytes_b)):
            if b"".join(map(known.__getitem__, chain.from_iterable(side))) == "".join(f" {word}" for word in words).encode():
                continue  # a tokenizer changes characters where they stand, so no two changes cancel out
            for i, word in enumerate(words):
                if b"".join(map(known.__getitem__, side[i])) != f" {word}".encode():
                    found[0][i] = found[1][i] = []
        return found

    def align(self, words: list[str]) -> list[tuple[str, int, int, bytes]]:
        """Per word: its groups as text, tokens of A and of B, and the linked pairs (A << 32 | B,
        64 bits each). A word that a tokenizer changes is NOT_ALIGNED."""
        found_a, found_b = self._encode(words)
        counts_a, counts_b = list(map(len, found_a)), list(map(len, found_b))
        flat_a, flat_b = (list(chain.from_iterable(found)) for found in (found_a, found_b))
        a, b = np.array(flat_a, dtype=np.int64), np.array(flat_b, dtype=np.int64)
        group_a, group_b = last_tokens(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        stops_a, stops_b = (np.flatnonzero(np.diff(g, append=-1)) + 1 for g in (group_a, group_b))
        pairs = (a[stops_a - 1] << 32 | b[stops_b - 1]).tobytes()
        text_a, text_b = list(map(self.text.__getitem__, flat_a)), list(map(self.text.__getitem__, flat_b))
        # Most groups hold one token of each side, those that end them; the others are written out.
        groups = [f"{text_a[i]}|{text_b[j]}" for i, j in zip((stops_a - 1).tolist(), (stops_b - 1).tolist())]
        starts_a, starts_b = np.append(0, stops_a[:-1]), np.append(0, stops_b[:-1])
        longer = np.flatnonzero((stops_a - starts_a > 1) | (stops_b - starts_b > 1))
        for at, *bounds in zip(longer.tolist(), *(side[longer].tolist() for side in (starts_a, stops_a, starts_b, stops_b))):
            groups[at] = f"{','.join(text_a[bounds[0]:bounds[1]])}|{','.join(text_b[bounds[2]:bounds[3]])}"
        ends = np.searchsorted(stops_a, np.cumsum(counts_a), side="right").tolist()
        result, start = [], 0
        for in_a, in_b, end in zip(counts_a, counts_b, ends):
            result.append((";".join(groups[start:end]), in_a, in_b, pairs[8 * start:8 * end]) if in_a else NOT_ALIGNED)
            start = end
        return result

    def align_texts(self, texts: list[str | None]) -> list[tuple[str, int, int, bytes]]:
        """As ``align``, for whole texts; null and empty ones are NOT_ALIGNED."""
        parts = list(map(independent_words, texts))
        new = [word for word in set(chain.from_iterable(parts)) if word not in self.words and word not in self.words.older]
        self.new = dict(zip(new, self.align(new)))
        result = []
        for words in parts:
            aligned = list(map(self.words.__getitem__, words))
            if not aligned or NOT_ALIGNED in aligned:
                result.append(NOT_ALIGNED)
            else:
                groups, in_a, in_b, pairs = zip(*aligned)
                result.append((";".join(groups), sum(in_a), sum(in_b), b"".join(pairs)))
        return result


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, so that tasks share what it remembers."""
    return Aligner(definition, model)


def align_tokens(df: DataFrame, id_col: str, text_col: str, path_a: str, path_b: str) -> DataFrame:
    """``row, id, n_a, n_b, groups_sha256, pairs, times`` for every row, with a space before its text.

    ``pairs`` are the distinct pairs of IDs (A << 32 | B) whose tokens end together, ``times`` how
    often each does. ``groups_sha256`` is the digest of all groups: ``a1,a2|b1;a3|b2,b3``. A text that
    is null or empty, or that a tokenizer doesn't give back unchanged, has no tokens and no digest."""
    definition, model = Path(path_a).read_text(encoding="utf-8"), Path(path_b).read_bytes()

    def start():
        aligner = _aligner(definition, model)

        def convert(batch: pa.RecordBatch) -> dict:
            rows = []
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for groups, in_a, in_b, pairs in aligner.align_texts(batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist()):
                    digest = sha256(groups.encode()).hexdigest() if in_a else ""
                    rows.append((in_a, in_b, digest, *np.unique(np.frombuffer(pairs, dtype=np.int64), return_counts=True)))
            return {"id": batch.column("id")} | dict(zip(["n_a", "n_b", "groups_sha256", "pairs", "times"], zip(*rows) if rows else [[]] * 5))
        return convert

    aligned = map_batches(df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), start,
                          "id long, n_a long, n_b long, groups_sha256 string, pairs array<long>, times array<long>")
    return cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()))


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair, count, best``: how often each pair is linked in all texts, and whether no other pair
    with the same B token is linked more often."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    # At most one row per token of A meets in a window.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def align_corpus(df: DataFrame, id_col: str, text_col: str, path_a: str, path_b: str) -> DataFrame:
    """``id, n_a, n_b, n_links, n_best, count_sum, groups_sha256`` for every row.

    ``n_best`` counts the row's links whose pair is ``best``, ``count_sum`` adds up the counts of
    all its links' pairs. Each group has one link, that of the two tokens that end it."""
    aligned = align_tokens(df, id_col, text_col, path_a, path_b)
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    # Stored, so that the planner knows its size and broadcasts it only while it is small.
    folder = work_folder(df.sparkSession, "token_pairs")
    write_table(pair_counts(links), folder)
    sums = links.join(df.sparkSession.read.parquet(folder), "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"))
    totals = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return aligned.drop("pairs", "times").join(sums, "row", "left").select("id", "n_a", "n_b", *totals, "groups_sha256")
