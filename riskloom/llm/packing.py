"""Packing documents into token sequences, with certified bin counts.

Documents are cut into pieces no longer than a sequence, and each partition packs its
pieces by best-fit decreasing. Lower bounds from dual-feasible functions tell whether the
partition can do no better. The pieces of sequences that aren't full are exchanged between
partitions and packed again, and with them more of those where the bound leaves a gap.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from array import array
from functools import lru_cache
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import map_batches, map_sorted_groups
from riskloom.llm.tokens import Memo, byte_alphabet, settled
from riskloom.sources.sinks import cut_lineage

# How the lower-casing word vocabulary cuts a text; white space is dropped.
WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The same for lower-case ASCII text, where it is faster. Letters come first, as most words start with one.
ASCII_SPLIT = re.compile(r"[a-z]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^ \t-\ra-z0-9]+")
# All characters of 16 bits, in two runs: those between them only stand in pairs for others.
BASIC_PLANE = ["".join(map(chr, run)) for run in (range(0xD800), range(0xE000, 0x10000))]
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def _listed(kind: str) -> str:
    """All characters of ``kind`` in the basic plane, as ranges for a character class of ``re``."""
    runs = [found for part in BASIC_PLANE for found in regex.findall(f"{kind}+", part)]
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)


@lru_cache(maxsize=1)
def basic_split() -> re.Pattern:
    """The same as WORD_SPLIT for text in the basic plane, in half the time: ``re`` looks characters
    up in a table, but only for classes that are written out."""
    letter, number, space = map(_listed, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"[{letter}]+|[{number}]|'(?:[stmd]|re|ve|ll)|[^{space}{letter}{number}]+")


def in_basic_plane(text: str) -> bool:
    """Whether every character takes a single 16-bit unit."""
    return len(text.encode("utf-16-le")) == 2 * len(text)


class WordIds:
    """Token IDs as bytes (little-endian, 32 bits each), remembered per word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.alphabet = byte_alphabet()
        self.written = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.words = Memo(self._word)

    def _word(self, word: str) -> bytes:
        written = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self.alphabet)
        return b"".join([self.written[t.id] for t in self.model.tokenize(written)])

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text or not settled(text):  # may hold a special token, which isn't cut
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if text.isascii():
            words = ASCII_SPLIT.findall(text.lower())
        else:
            # The vocabulary lower-cases each letter by itself, so a final sigma gets no form of its own.
            written = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            words = (basic_split() if in_basic_plane(written) else WORD_SPLIT).findall(written)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    """One encoder per Python worker, so that tasks share what it remembers."""
    return WordIds(Tokenizer.from_str(definition))


def token_pieces(df: DataFrame, id_col: str, text_col: str, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The pieces of every document: ``id, piece, start, length, ids_crc32``.

    A document is its token IDs followed by ``end_id``; null counts as an empty text. Only
    documents longer than ``capacity`` are cut, into pieces of that length and a last one."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def start():
        encoder = _word_ids(definition)

        def convert(batch: pa.RecordBatch) -> dict:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoder.ids(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            return dict(zip(["id", "piece", "start", "length", "ids_crc32"], zip(*rows) if rows else [[]] * 5))
        return convert

    return map_batches(df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), start, PIECES)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    Each dual-feasible function maps lengths so that what fits one sequence sums to at most
    1; the mapped total is then a bound. One family drops lengths up to a cut and rounds up
    those that leave no more than it; the other counts a length in steps of capacity / (k + 1)."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    total = np.cumsum(count * size)
    many = np.cumsum(count)
    best = ceil(total[-1] / capacity)
    for cut in range(1, capacity // 2 + 1):
        between = total[capacity - cut] - total[cut - 1]
        best = max(best, int(many[-1] - many[capacity - cut]) + ceil(between / capacity))
    for k in range(1, 21):
        steps, rest = np.divmod((k + 1) * size, capacity)
        # In units of 1 / (k * capacity), to stay with whole numbers.
        mapped = np.where(rest == 0, k * size, steps * capacity)
        best = max(best, -int(-(count * mapped).sum() // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, longest first into the fullest sequence with room."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has room for r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, opened
            opened += 1
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            with_room[room - length].append(number)
            rooms |= 1 << (room - length)
    return sequence, offset


def to_exchange(sequence: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Which pieces of a packed partition others may have use for: those of sequences that aren't full.

    A partition that needs more sequences than its bound adds as many full ones, those packed last,
    whose short pieces fit best elsewhere."""
    unfilled = np.bincount(sequence, weights=lengths) < capacity
    if len(unfilled) > fewest_sequences(lengths, capacity):
        unfilled[np.flatnonzero(~unfilled)[-unfilled.sum():]] = True
    return unfilled[sequence]


def pack(pieces: DataFrame, capacity: int, partition_rows: int = 20_000, rounds: int = 4) -> DataFrame:
    """Every row of ``token_pieces``, of 1 to ``capacity`` tokens, with its place: adds ``sequence_id, offset``.

    Partitions hold about ``partition_rows`` pieces. Each keeps its full sequences and gives what
    :func:`to_exchange` names to the next round, which deals it out anew. A round with a single
    partition, or the last of ``rounds``, keeps all. ``pieces`` must be stored or checkpointed."""
    placed, left, names = None, pieces, pieces.columns
    for number in range(rounds):
        parts = ceil(left.count() / partition_rows)
        if not parts:
            break
        last = number == rounds - 1 or parts == 1

        def convert(table: pa.Table, bounds: np.ndarray, number=number, last=last) -> dict:
            lengths, part = table.column("length").to_numpy(), table.column("part").to_numpy()
            sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
            kept = np.ones(len(lengths), dtype=bool)
            for a, b in zip(bounds[:-1], bounds[1:]):
                own, offset[a:b] = best_fit_decreasing(lengths[a:b], capacity)
                kept[a:b] = last | ~to_exchange(own, lengths[a:b], capacity)
                sequence[a:b] = own + ((number << 56) | (int(part[a]) << 28))
            own_columns = {name: table.column(name).combine_chunks() for name in names}
            return own_columns | {"sequence_id": sequence, "offset": offset, "kept": kept}

        # Dealt by place in the stored table: IDs may be missing or repeated.
        place = F.xxhash64(F.monotonically_increasing_id(), F.lit(number))
        dealt = left.withColumn("part", F.pmod(place, F.lit(parts)).cast("int"))
        packed = cut_lineage(map_sorted_groups(
            dealt, ["part"], ["id", "piece"], convert, f"{PIECES}, sequence_id long, offset long, kept boolean"))
        done = packed.where("kept").drop("kept")
        placed = done if placed is None else placed.unionByName(done)
        left = packed.where("not kept").select(*names)
    if placed is None:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset").limit(0)
    return placed


def pack_documents(df: DataFrame, id_col: str, text_col: str, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place: ``id, piece, start, length, ids_crc32, sequence_id, offset``.

    Repeated rows are documents of their own. An empty table gives no rows."""
    return pack(cut_lineage(token_pieces(df, id_col, text_col, tokenizer_path, capacity)), capacity)
