"""Exact token counts of a byte-level BPE vocabulary, without encoding most of a text.

Words that the vocabulary holds whole need no merging. Which ones those are is proven once
by encoding every vocabulary string with the tokenizer itself; counting then merges only
the words that are left.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import map_batches
from riskloom.llm.tokens import SPLIT, Memo, byte_alphabet, settled, spaced_words


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that encode, standing alone, as exactly one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = [t for t in map(tokenizer.decode, ([i] for i in range(tokenizer.get_vocab_size()))) if t not in special]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens as ``tokenizer`` does; ``whole`` comes from :func:`whole_tokens`."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = byte_alphabet()
        self.merged = Memo(self._merge)
        self.after_space = Memo(lambda word: self._pieces(" " + word))

    def _merge(self, piece: str) -> int:
        if piece.isascii() and piece.isprintable():
            written = piece.replace(" ", self.alphabet[0x20])
        else:
            written = piece.encode().decode("latin-1").translate(self.alphabet)
        return len(self.tokenizer.model.tokenize(written))

    def _pieces(self, text: str) -> int:
        """Whole tokens count directly, the other pieces once they are merged."""
        return sum(1 if piece in self.whole else self.merged[piece] for piece in SPLIT.findall(text))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special) or not settled(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = spaced_words(text)
        if parts is None:
            return self._pieces(text)
        return self._pieces(parts[0]) + sum(map(self.after_space.__getitem__, parts[1]))


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """One counter per Python worker, so that tasks share what it remembers."""
    return TokenCounter(Tokenizer.from_str(definition), whole)


def count_tokens(df: DataFrame, id_col: str, text_col: str, tokenizer_path: str) -> DataFrame:
    """``id, n_bytes, n_tokens`` for every row: UTF-8 bytes and tokens of the whole text.

    No begin, end or padding tokens are added. Null counts as an empty text."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    whole = whole_tokens(Tokenizer.from_str(definition))

    def start():
        counter = _counter(definition, whole)

        def convert(batch: pa.RecordBatch) -> dict:
            return {"id": batch.column("id"), "n_bytes": batch.column("n_bytes"),
                    "n_tokens": [counter.count(t.as_py()) for t in batch.column("text")]}
        return convert

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                     F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return map_batches(rows, start, "id long, n_bytes long, n_tokens long")
