"""Fingerprints of word sequences, computed for a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
# Texts fingerprinted together: their number takes the bits that the fingerprints leave free.
MAX_TEXTS = 4096
FINGERPRINT_BITS = 52

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every bit of ``x`` changes about half of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins, with the end; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingles(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``words`` words, and the number of them in each text.

    A text with fewer words has one, made of all its words; one without words has none.
    """
    data, starts = text_bytes(column)
    texts = len(starts) - 1
    solid = data > 32
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = starts[:-1][np.diff(starts) > 0]
    begins[inner] = solid[inner]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    # The hash of a word is a polynomial of its bytes: the part of a running sum between its ends, shifted to start at
    # power 0. Blanks count nothing.
    base = np.append(first, len(data))
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(base))
    letters = (data[first[0] :].astype(np.uint64) + np.uint64(1)) * solid[first[0] :]
    hashes = mixed(np.add.reduceat(letters * _powers(int(place.max()) + 1)[place], first - first[0]))
    counts = np.diff(np.searchsorted(first, starts))

    runs = np.maximum(counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(texts), runs)
    ends = np.cumsum(counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + (ends - counts)[text]
    padded = np.append(hashes, np.zeros(words, np.uint64))
    total = np.zeros(len(text), np.uint64)
    for i in range(words):
        total = total * _BASE + np.where(at + i < ends[text], padded[at + i], np.uint64(0))
    return mixed(total), runs


def weighted_shingles(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints of each text with their number of occurrences.

    Returns the text's index, the fingerprint and the count, by text and
    fingerprint, for at most ``MAX_TEXTS`` texts.
    """
    found, runs = shingles(column, words)
    text = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    keys = np.sort(text << np.uint64(FINGERPRINT_BITS) | found >> np.uint64(64 - FINGERPRINT_BITS))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> np.uint64(FINGERPRINT_BITS)).astype(np.int64), keys & np.uint64((1 << FINGERPRINT_BITS) - 1), counts
