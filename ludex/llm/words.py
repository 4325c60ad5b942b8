"""Words and word shingles of text columns, as hash arrays, inside Arrow batches.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased. Working on UTF-8 bytes makes both rules exactly those of
``bytes.lower`` and ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class BoundedCache(dict):
    """A per-task memo of ``fn(key)`` that starts afresh after ``limit`` entries, so memory stays bounded."""

    def __init__(self, fn, limit: int = 300_000):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.fn(key)
        return value


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text of each piece stays near ``max_bytes`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's UTF-8 bytes; NULL becomes the empty text."""
    return [t or b"" for t in batch[column].cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hash_cache() -> BoundedCache:
    return BoundedCache(xxhash.xxh3_64_intdigest)


def shingle_set(text: bytes, hashes: BoundedCache) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    A text with fewer words is one shingle of all its words; a text without
    words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(w))
    n = len(w) - width + 1
    h = np.full(n, width, np.uint64)
    for i in range(width):
        h = (h + w[i : i + n]) * _STEP
        h ^= h >> np.uint64(29)
    return np.unique(mix(h))
