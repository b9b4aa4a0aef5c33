"""Vectorised 64-bit hashes of bytes, words and windows of them.

A sequence's prefix sums of ``value * BASE**i`` (modulo 2**64) give the hash of
any of its stretches in constant time, so all windows of a text cost a few NumPy
passes. Values are random per symbol and every hash is mixed at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BLANK = re.compile("[ \\n]")
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for ``n`` positions at least."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretches:
    """Hashes of the stretches of one sequence of unsigned 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _tables(n + 1)[0][:n], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` values, by start."""
        sums = self._sums
        return mix((sums[size:] - sums[:-size]) * _powers[1][:len(sums) - size] + np.uint64(size))


def passages(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in passages of about ``size`` characters, cut at blanks so that no word is cut."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + size)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end


def byte_values(data: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(data, np.uint8)]


def stretch_values(data: bytes, starts: np.ndarray, ends: np.ndarray, size: int = 1 << 20) -> np.ndarray:
    """One 64-bit hash for each of the ascending, disjoint stretches of ``data``.

    The bytes are hashed about ``size`` at a time, so that a long text needs little memory.
    """
    values = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, base + size, "right")))
        part = Stretches(byte_values(data[base:int(ends[to - 1])]))
        values[at:to] = part(starts[at:to] - base, ends[at:to] - base)
        at = to
    return values


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the words of UTF-8 text: runs free of ASCII white space."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.diff(space)
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_values(data: bytes) -> np.ndarray:
    """One 64-bit hash per word."""
    return stretch_values(data, *word_bounds(data))


def shingles(data: bytes, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text when it has fewer words."""
    words = word_values(data)
    return Stretches(words).windows(min(size, len(words))) if len(words) else np.zeros(0, np.uint64)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every window of ``size`` values."""
    low, reach = values, 1
    while reach * 2 <= size:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
