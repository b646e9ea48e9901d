"""Word and shingle fingerprints of whole texts, computed on byte arrays.

Words are runs of anything but the ASCII white space 0x20 and 0x09-0x0D; the
letters A-Z are lower-cased first, all others stay as they are.
"""

from __future__ import annotations

import re

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
SLICE = 1 << 20  # bytes hashed at once; keeps memory flat for very long texts


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_codes = np.arange(256, dtype=np.uint64)
_codes[65:91] += np.uint64(32)
BYTE_CODES = _mixed(_codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15  # odd, so its powers never vanish modulo 2^64


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE, np.uint64)]))


POWERS = _powers(4096)


def _slice_words(data: np.ndarray) -> np.ndarray:
    space = IS_SPACE[data]
    inside = np.flatnonzero(~space)
    if not len(inside):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(first, append=len(inside))
    offset = np.arange(len(inside)) - np.repeat(first, lengths)
    powers = POWERS if lengths.max() <= len(POWERS) else _powers(int(lengths.max()))
    sums = np.add.reduceat(BYTE_CODES[data[inside]] * powers[offset], first)
    return _mixed(sums + lengths.astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    data = (text or "").encode("utf-8", "surrogatepass")
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        cut = SPACE.search(data, start + SLICE) if start + SLICE < len(data) else None
        end = cut.start() if cut else len(data)
        parts.append(_slice_words(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return np.concatenate(parts)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct fingerprints of ``words`` consecutive words.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    total = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        total = _mixed(total * np.uint64(31) + h[i:len(h) - size + 1 + i] + np.uint64(i))
    return np.unique(total + np.uint64(size))
