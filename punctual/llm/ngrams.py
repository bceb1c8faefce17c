"""Hashed word and character n-grams of texts, as bucket numbers."""

from __future__ import annotations

import numpy as np

from punctual.llm.hashing import BASE, mix, word_hashes

U = np.uint64


def character_ngrams(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bucket of every run of ``size`` characters."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64)
    total = np.full(n, size, U)
    for k in range(size):
        total = total * U(BASE) + codes[k : k + n]
    return ((total * U(BASE) ^ total >> U(29)) * U(BASE) >> U(64 - bits)).astype(np.int64)


def buckets(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """The buckets of all words, word pairs and character n-grams of a lower-cased text, repeats included.

    A space before and after the text lets n-grams show where words begin and
    end.  A pair's hash is the exclusive or of its words', so any word said
    twice in a row falls into one and the same bucket.
    """
    lower = f" {(text or '').lower()} "
    hashes = word_hashes(lower.encode("utf-8", "replace"))
    words = (mix(np.concatenate([hashes, hashes[1:] ^ hashes[:-1]])) >> U(64 - bits)).astype(np.int64)
    codes = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32).astype(U)
    return np.concatenate([words, *[character_ngrams(codes, size, bits) for size in sizes]])
