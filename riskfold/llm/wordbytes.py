"""Words and word windows of UTF-8 text, as NumPy arrays over its bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are 64-bit and depend on nothing but
the bytes, so every process gives the same word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 1 << 20

SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(_BASE_INVERSE, 1 << 12)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << int(n).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in an array of bytes."""
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = IS_SPACE[data]
    at = np.flatnonzero(edge[1:] != edge[:-1])
    return at[::2], at[1::2]


def _pieces(data: bytes) -> Iterator[np.ndarray]:
    """The text in pieces of about a megabyte that end between words."""
    start, n = 0, len(data)
    while start < n:
        end = min(n, start + _STEP)
        while end < n and not IS_SPACE[data[end]]:
            end += 1
        yield np.frombuffer(data, np.uint8, end - start, start)
        start = end


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    out = []
    for piece in _pieces(data):
        starts, ends = word_spans(piece)
        _Powers.reach(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[LOWER[piece] if fold_case else piece] * _Powers.up[: len(piece)], out=total[1:])
        out.append(mix((total[ends] - total[starts]) * _Powers.down[starts]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; empty for fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : j + n]
    return mix(total)


def shingle_set(data: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased runs of ``size`` words (five by default) of a text.

    A text of fewer words has one element, its whole word sequence; a text
    without words (or a null one) has none.
    """
    words = word_hashes(data or b"", fold_case=True)
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, size))
