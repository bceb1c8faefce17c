"""Vectorised hashes of words and of runs of words.

A run's hash is a polynomial over its elements modulo 2**64, read off a prefix
sum, so all windows of a text cost one pass of numpy whatever their length.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
# Bytes hashed at once; longer texts are cut at white space.
SLICE = 1 << 20
# A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)

_powers = {BASE: np.ones(1, U), INVERSE: np.ones(1, U)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64 (kept between calls)."""
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, 2 * len(table), 4096), base, U)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=U)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each pair of bounds."""
    sums = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(INVERSE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE, len(values) + 1)[starts])


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive values (none if there are fewer)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, U)
    at = np.arange(n)
    return spans(values, at, at + size)


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word, a word being a run of bytes other than space and 0x09 to 0x0D."""
    raw = np.frombuffer(data, np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    out, at = [], 0
    while at < len(raw):
        end = min(at + SLICE, len(raw))
        if end < len(raw):
            rest = blank[end:]
            step = int(rest.argmax())
            end = end + step if rest[step] else len(raw)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], blank[at:end], [True]])))
        if len(edges):
            out.append(spans(BYTE_VALUES[raw[at:end]], edges[::2], edges[1::2]))
        at = end
    return np.concatenate(out) if out else np.empty(0, U)
