"""Texts as arrays of word hashes, the common form for comparing them."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list) -> np.ndarray:
    """A 63-bit hash per word. Hashing a word again costs less than looking it
    up, and nothing is kept, however many different words there are."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)) >> np.uint64(1)


def split_words(text: str) -> list[bytes]:
    """Words of the text with A-Z in lower case. Only ASCII white space parts
    words, which is what ``bytes.split`` and ``bytes.lower`` know."""
    return text.encode("utf-8", "replace").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def shingles(words: np.ndarray, width: int, places=None) -> np.ndarray:
    """A hash for every window of ``width`` words, from the words at
    ``places`` of the window (default: all)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    found = np.full(count, width, dtype=np.uint64)
    for k in range(width) if places is None else places:
        found = mix(found + words[k:k + count])
    return found ^ (found >> np.uint64(32))


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed longs."""
    return values.view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the short arrays of a text several times as
    fast as ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a text with fewer than
    ``width`` words is one shingle, a text without words has none."""
    words = hash_words(split_words(text or ""))
    return distinct(shingles(words, min(width, max(len(words), 1))))
