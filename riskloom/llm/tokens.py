"""Pieces shared by the operators that work with public tokenizer files."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex

# How byte-level BPE vocabularies cut a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


# A space with white space on both sides belongs to a longer run, which is cut as a whole.
SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")


class Memo(dict):
    """Remembers ``compute(key)`` within bounds that hold for any text.

    Keys are kept in two generations of up to ``limit`` each. When the younger one is full it
    replaces the older, so keys still in use survive. Strings over ``longest`` characters, such as
    paragraphs without spaces, hardly come again and aren't remembered."""

    def __init__(self, compute: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if isinstance(key, str) and len(key) > self.longest:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def spaced_words(text: str) -> tuple[str, list[str]] | None:
    """What comes before the first space, and the strings that follow each space.

    SPLIT cuts " " + string the same way alone as within the text, so results can be
    remembered per string. None if a run of white space rules that out."""
    if SPACE_IN_RUN.search(text):
        return None
    first, *words = text.split(" ")
    return first, words


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1 << 16)
def _assigned(char: str) -> bool:
    return unicodedata.category(char) != "Cn"


def settled(text: str) -> bool:
    """Whether all characters are assigned in this Python's Unicode version.

    Newer characters may count as letters in one library and not in another, so texts
    that hold any are left to the tokenizer's own library as a whole."""
    return text.isascii() or all(map(_assigned, set(text)))


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order."""
    plain = {b for b in range(256) if chr(b).isprintable() and b != 0x20 and b != 0xA0}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
