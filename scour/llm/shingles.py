"""Hashed words and word shingles of many texts at once.

Words are maximal runs of bytes other than those between words, by default space, tab,
line feed, vertical tab, form feed and carriage return. Everything works on arrays over a
whole batch of texts, so that no Python code runs per word."""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# For each byte, whether it stands between words.
BLANK_BYTES = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(0, n - 1), _BASE))]).astype(np.uint64)


def word_hashes(texts: list[bytes], between: np.ndarray = BLANK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A-Z read as a-z, and the number
    of words of each text. ``between`` tells which bytes separate words; a line feed must."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = between[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    counts = np.diff(np.searchsorted(starts, ends_of_texts), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    letters = data[~blank]
    letters = np.where((letters >= 65) & (letters <= 90), letters + np.uint8(32), letters)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[letters] * _powers(int(lengths.max()))[place], first)), counts


def shingle_sets(texts: list[bytes], size: int = 3) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text. A text
    with fewer words has its whole word sequence as one shingle, a text without
    words has none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled + words[k:k + len(rolled)] + np.uint64(k))
    out = []
    for a, b in zip(ends - counts, ends, strict=True):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        else:
            whole = np.array([b - a], np.uint64)
            for w in words[a:b]:
                whole = mix(whole + w)
            out.append(whole[:b - a])
    return out
