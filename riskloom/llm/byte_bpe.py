"""Byte-level BPE encoding in linear time, and decoding.

Instead of merging pairs by rank, a trie finds the longest vocabulary entry from each
position on, and the encoder steps along these, backing off to a shorter entry when two
neighbours are incompatible. Two tokens are compatible when merging their joined bytes
gives back just these two; a sequence of compatible neighbours is the one that merging the
whole word gives. Compatibility is remembered per pair. Bytes are handled as Latin-1 characters, one for each.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import tiktoken

from riskloom.llm.tokens import SPLIT, Memo, settled, spaced_words


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


NEVER = 1 << 40


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.reach = max(map(len, self.ranks))
        self.shorter = Memo(self._shorter)
        self.edges = Memo(self._edges)
        self.compatible = Memo(self._compatible, limit=1_000_000)
        self.after_space = Memo(lambda word: self._pieces(" " + word))
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def _shorter(self, rank: int) -> int | None:
        """The longest other token that the token starts with."""
        token = self.tokens[rank].decode("latin-1")
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def merge(self, text: str, stop_at: int = 1) -> list[str]:
        """Merge the lowest-ranked pair, the first of equals, until none or ``stop_at`` parts are left."""
        parts = list(text)
        while len(parts) > stop_at:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: str) -> tuple[list, list] | None:
        """What stands at the token's left and right end while it is merged from bytes.

        Each end is a list of parts with the rank of the merge that replaces them, the token
        itself having none. None if merging never gives the token."""
        if len(token) == 1:
            return [(token, NEVER)], [(token, NEVER)]
        parts = self.merge(token, stop_at=2)
        ends = [self.edges[p] for p in parts]
        if len(parts) != 2 or None in ends:
            return None
        rank = self.ranks[token]
        left, right = ends[0][0], ends[1][1]
        return ([*left[:-1], (left[-1][0], rank), (token, NEVER)], [*right[:-1], (right[-1][0], rank), (token, NEVER)])

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether no merge across the border comes before the merges on either side of it."""
        ends = [self.edges[self.tokens[rank].decode("latin-1")] for rank in pair]
        if None in ends:
            return False
        return not any(
            (across := self.ranks.get(a + b, NEVER)) < a_until and across <= b_until and across < NEVER
            for a, a_until in ends[0][1] for b, b_until in ends[1][0])

    def _longest(self, text: str) -> int:
        """The longest entry the text starts with; the trie bounds its length."""
        start = text[:self.trie.longest_prefix(text)]
        while start not in self.ranks:
            start = start[:-1]
        return self.ranks[start]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        text = word.encode().decode("latin-1")
        if text in self.ranks:
            return (self.ranks[text],)
        found: list[int] = []
        at, token, dead, length = 0, self._longest(text[:self.reach]), set(), self.length
        while True:
            end = at + length[token]
            if end not in dead and (not found or self.compatible[found[-1], token]):
                found.append(token)
                if end == len(text):
                    return tuple(found)
                at, token = end, self._longest(text[end:end + self.reach])
                continue
            token = self.shorter[token]
            while token is None:  # nothing fits here: take back the token before and shorten it
                dead.add(at)
                token = found.pop()
                at -= self.length[token]
                token = self.shorter[token]

    def _pieces(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._encode_word, SPLIT.findall(text))))

    def encode(self, text: str | None) -> list[int]:
        """Token IDs of the whole text; null counts as empty."""
        if not text:
            return []
        if not settled(text):
            return self.library.encode_ordinary(text)
        parts = spaced_words(text)
        if parts is None:
            return self._pieces(text)
        return list(chain(self._pieces(parts[0]), chain.from_iterable(map(self.after_space.__getitem__, parts[1]))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBpe:
    """One codec per Python worker for the contents of a rank file."""
    lines = map(bytes.split, filter(None, rank_file.splitlines()))
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})
