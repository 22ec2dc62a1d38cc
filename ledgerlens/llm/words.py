"""Hashes of all words of a text at once.

Words are runs of bytes other than ASCII white space, and A-Z count as a-z.  The
hash of a word is a polynomial in its bytes, read off running sums over the text.
"""

from __future__ import annotations

import functools

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
SEGMENT = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, and whether it is white space."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return mix((codes + np.uint64(1)) * np.uint64(MULTIPLIER)), space


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    rows = []
    for factor in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        rows.append(np.cumprod(steps, dtype=np.uint64))
    return rows[0], rows[1]


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hash of each word, in order; empty for a null text."""
    data = (text or "").encode("utf-8", "replace")
    if len(data) <= SEGMENT:
        return _segment(data)
    parts, start = [], 0
    while start < len(data):  # cut long texts at white space
        end = start + SEGMENT
        while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        parts.append(_segment(data[start:end]))
        start = end
    return np.concatenate(parts)


def _segment(data: bytes) -> np.ndarray:
    values, space = _tables()
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(space[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(SEGMENT if len(codes) <= SEGMENT else 1 << len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(values[codes] * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(total))
