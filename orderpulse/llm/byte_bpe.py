"""Byte-level byte-pair encoding and decoding with a file of ranks.

Texts are cut by a pattern and each distinct piece is merged once. Pieces of
about one length form a padded matrix of symbols; in every round each row merges
its leftmost pair of the lowest rank, found in a hash table of pairs, and closes
the gap. All rows so lose one column a round and stay a matrix.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shingles import mixed
from orderpulse.llm.tables import arrow_batches, corpus_table, tokenizer_file

# How texts are cut before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for ASCII text, written for the faster engine.
ASCII_PATTERN = (r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]++| ?[0-9]++| ?[^ \t\n\r\f\vA-Za-z0-9]++"
                 r"|[ \t\n\r\f\v]+(?![^ \t\n\r\f\v])|[ \t\n\r\f\v]+")
CACHED_PIECES = 400_000
ENCODED_ROWS = 500
# Cells of a matrix of symbols, and the length in bytes from which a piece is merged on its own.
MATRIX_CELLS = 1 << 17
LONG_PIECE = 1024


class PairTable:
    """The rank of every pair of tokens that together make a token, in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.none = max(ranks.values(), default=0) + 1
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        self._mask = (1 << (8 * len(pairs) + 1).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._values = np.full(self._mask + 1, self.none, np.int64)
        slot = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[slot] < 0)
            self._keys[slot[free]] = keys[free]  # of several keys for one slot the last stays
            placed = self._keys[slot] == keys
            self._values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys.view(np.uint64)) & np.uint64(self._mask)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``none`` if it makes no token or has a symbol below 0."""
        keys = np.where((left < 0) | (right < 0), 0, left << 32 | right)
        slot = self._slots(keys.reshape(-1)).reshape(keys.shape)
        found = np.where(self._keys[slot] == keys, self._values[slot], self.none)
        search = np.nonzero((self._keys[slot] != keys) & (self._keys[slot] >= 0))
        while len(search[0]):
            slot[search] = (slot[search] + 1) & self._mask
            stored, wanted = self._keys[slot[search]], keys[search]
            hit = stored == wanted
            found[tuple(s[hit] for s in search)] = self._values[slot[search]][hit]
            search = tuple(s[~hit & (stored >= 0)] for s in search)
        return np.where((left < 0) | (right < 0), self.none, found)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Rows of symbols, padded at the end with -1, after all their merges."""
        result = np.full(symbols.shape, -1, np.int64)
        row = np.arange(len(symbols))
        ranks = self.ranks(symbols[:, :-1], symbols[:, 1:])
        while True:
            width = symbols.shape[1]
            best = ranks.min(axis=1, initial=self.none)
            going = best < self.none
            if not going.all():
                result[row[~going], :width] = symbols[~going]
                row, symbols, ranks, best = row[going], symbols[going], ranks[going], best[going]
            if not len(row):
                return result
            at = ranks.argmin(axis=1)
            each = np.arange(len(row))
            symbols[each, at] = best
            symbols = symbols[np.arange(width) != at[:, None] + 1].reshape(-1, width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(-1, width - 2)
            # The new symbol is in two pairs, unless it is the first or last one.
            row_of, start = np.tile(each, 2), np.concatenate([at - 1, at])
            inside = (start >= 0) & (start < width - 2)
            row_of, start = row_of[inside], start[inside]
            ranks[row_of, start] = self.ranks(symbols[row_of, start], symbols[row_of, start + 1])

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """One row after all its merges, for very long rows.

        All occurrences of the lowest pair are merged in one round, from left to
        right, unless that makes a pair of a still lower rank; then only the first is.
        """
        while len(symbols) > 1:
            ranks = self.ranks(symbols[:-1], symbols[1:])
            best = ranks.min()
            if best == self.none:
                break
            at = np.flatnonzero(ranks == best)
            # Pairs that overlap follow each other directly; every second one of such a run is merged.
            heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            run = np.repeat(heads, np.diff(np.append(heads, len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            around = np.concatenate([[-1], symbols, [-1]])
            token = np.full(len(at), best)
            made = [self.ranks(around[at], token), self.ranks(token, around[at + 3]), self.ranks(token[:1], token[:1])]
            if np.concatenate(made).min() <= best:
                at = at[:1]
            symbols[at] = best
            symbols = np.delete(symbols, at + 1)
        return symbols


def gathered(store: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``store`` that ``codes`` name, one after another, and where each ends; part i begins at ``starts[i]``."""
    sizes = starts[codes + 1] - starts[codes]
    ends = np.cumsum(sizes)
    at = np.repeat(starts[codes] - ends + sizes, sizes)
    at += np.arange(len(at))
    return store[at], ends


class ByteEncoder:
    """Encodes texts with a file of ranks, each distinct piece once."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pattern, self.ascii_pattern = regex.compile(PATTERN), re.compile(ASCII_PATTERN)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = [by_rank.get(rank, b"") for rank in range(self.pairs.none)]
        self._token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._token_starts = np.cumsum([0, *map(len, self.tokens)])
        self._forget()

    def _forget(self) -> None:
        # The number of each piece, and the ids of all pieces one after another. A piece that is a token stays one.
        self._known = {token.decode("utf-8", "replace"): rank for rank, token in enumerate(self.tokens)}
        self._known = {piece: rank for piece, rank in self._known.items() if self.ranks.get(piece.encode()) == rank}
        self._ids, self._starts = np.arange(len(self.tokens), dtype=np.int32), np.arange(len(self.tokens) + 1)

    def _store(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self._known.update(zip(pieces, count(len(self._starts) - 1)))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])

    def _learn(self, pieces: list[str]) -> None:
        """Merge pieces that are no tokens themselves, those of about one length together."""
        data = list(map(str.encode, pieces))
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(sizes, kind="stable")
        sizes = sizes[order]
        symbols = self.of_byte[np.frombuffer(b"".join([data[i] for i in order]), np.uint8)]
        pieces = [pieces[i] for i in order]
        starts = np.append(0, np.cumsum(sizes))
        start = 0
        while start < len(pieces) and sizes[start] < LONG_PIECE:
            # Widths grow by about a quarter, so little of a matrix is padding.
            step = 1 << max(0, int(sizes[start]).bit_length() - 3)
            width = -(-int(sizes[start]) // step) * step
            stop = min(int(np.searchsorted(sizes, width, "right")), start + MATRIX_CELLS // width)
            rows = np.full((stop - start, width), -1, np.int64)
            rows[np.arange(width) < sizes[start:stop, None]] = symbols[starts[start] : starts[stop]]
            merged = self.pairs.merge(rows)
            left = merged >= 0
            self._store(pieces[start:stop], merged[left], left.sum(axis=1))
            start = stop
        for i in range(start, len(pieces)):
            merged = self.pairs.merge_long(symbols[starts[i] : starts[i + 1]])
            self._store([pieces[i]], merged, np.array([len(merged)]))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and where each text ends among them.

        Strings of special tokens count as ordinary text.
        """
        split = [(self.ascii_pattern if t.isascii() else self.pattern).findall(t) if t else [] for t in texts]
        if len(self._known) >= CACHED_PIECES:
            self._forget()
        new = set(chain.from_iterable(split)).difference(self._known)
        if new:
            self._learn(list(new))
        pieces = np.cumsum([0, *map(len, split)])
        codes = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64, pieces[-1])
        ids, ends = gathered(self._ids, self._starts, codes)
        return ids, np.append(0, ends)[pieces[1:]]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of the tokens, for texts as `encode` returns them."""
        data, token_ends = gathered(self._token_bytes, self._token_starts, ids)
        offsets = np.append(0, token_ends)[np.append(0, ends)]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """``key``, the token ``ids`` of the whole text and the bytes ``decoded`` from them, for every row.

    ``ranks`` is the path of a rank file. Null and empty texts give no ids and no
    bytes. Repeated rows are encoded each. Other columns are not read.
    """
    path = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for part in arrow_batches(batch, ENCODED_ROWS):
                ids, ends = encoder.encode(part.column(1).to_pylist())
                listed = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), listed, encoder.decode(ids, ends)], names=[key, "ids", "decoded"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded binary"
    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Counts and digests of what `encode_texts` returns."""
    key = encoded.columns[0]
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded in bytes and decoded again."""
    return token_digests(encode_texts(corpus_table(spark, base, "documents")))
