"""Words of many texts at once, as numpy arrays.

Texts are laid end to end as code points, so that finding, lower-casing and
hashing their words takes a few array operations instead of a Python loop
over words. Work goes in pieces of bounded length: a longer text is cut at
white space, which never cuts a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

PIECE_CHARS = 1 << 18
_SPACE = re.compile(r"\s")
_CODES = 0x33480  # letters and digits end below this code point
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Words:
    """Words of one piece, in text order."""

    codes: np.ndarray  # lower-cased code points, 0 outside words and at both ends
    start: np.ndarray  # where each word starts and ends in ``codes``
    end: np.ndarray
    text: np.ndarray  # index of the text each word comes from
    at: np.ndarray  # position of its first character in that text

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.parts(self.start, self.end)

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of ``codes``."""
        powers, inverse = _powers(max(PIECE_CHARS * 2, 1 << int(len(self.codes)).bit_length()))
        if not hasattr(self, "_sums"):
            self._sums = np.concatenate([[np.uint64(0)], np.cumsum(self.codes * powers[: len(self.codes)], dtype=np.uint64)])
        return mixed((self._sums[end] - self._sums[start]) * inverse[start])


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, b), dtype=np.uint64)]) for b in (_BASE, _BASE_INVERSE))


@cache
def _lowered(digits: bool) -> np.ndarray:
    """Lower-case code point of each letter (and digit, if asked), else 0."""
    table = np.zeros(_CODES + 1, dtype=np.uint64)
    for code in range(_CODES):
        char = chr(code)
        if char.isalnum() if digits else char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def pieces(texts: list[str | None]) -> Iterator[list[tuple[int, int, str]]]:
    """Groups of (index of the text, position in it, part of it)."""
    group, size = [], 0
    for i, text in enumerate(texts):
        at = 0
        while text is not None and at < len(text):
            end = at + PIECE_CHARS
            gap = _SPACE.search(text, end) if end < len(text) else None
            end = gap.start() if gap else len(text)
            group.append((i, at, text[at:end]))
            size += end - at + 1
            at = end
            if size >= PIECE_CHARS:
                yield group
                group, size = [], 0
    if group:
        yield group


def words(texts: list[str | None], digits: bool = True) -> Iterator[Words]:
    """The runs of letters (and digits) in all texts; null texts have none."""
    table = _lowered(digits)
    for group in pieces(texts):
        raw = ("\0" + "\0".join(part for _, _, part in group) + "\0").encode("utf-32-le", "surrogatepass")
        codes = table[np.minimum(np.frombuffer(raw, dtype=np.uint32), _CODES)]
        edge = np.flatnonzero(np.diff(codes != 0)) + 1
        start, end = edge[::2], edge[1::2]
        first = np.cumsum([1] + [len(part) + 1 for _, _, part in group[:-1]])
        piece = np.searchsorted(first, start, side="right") - 1
        text, at = (np.array([p[k] for p in group], dtype=np.int64)[piece] for k in (0, 1))
        yield Words(codes, start, end, text, at + start - first[piece])


def word_hashes(texts: list[str | None], digits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of the text each one comes from."""
    parts = [(w.hashes(), w.text) for w in words(texts, digits)]
    if not parts:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def text_ranges(texts: list[str | None], chars: int = 8 * PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Split a list of texts into ranges of about so many characters; a longer
    text is a range of its own."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text or "") > chars:
            yield begin, i
            begin, size = i, 0
        size += len(text or "")
    if begin < len(texts):
        yield begin, len(texts)
