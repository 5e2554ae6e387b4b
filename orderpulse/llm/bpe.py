"""Byte-pair encoding and decoding with a word-end vocabulary.

Each word keeps a segment tree over the ranks of its adjacent pairs. The root
is the leftmost pair of the lowest rank; merging it changes two neighbouring
pairs, each updated in logarithmic time, until no pair can be merged.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import arrow_batches, corpus_table, tokenizer_file

WORD_END = "</w>"
# What the vocabulary's own word pattern finds in lower-case ASCII text, written for the faster engine.
ASCII_WORDS = re.compile(r"[a-z]++|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^ \t\n\r\f\va-z0-9]++")
# Encoded words are kept until there are this many.
CACHED_WORDS = 150_000
ENCODED_ROWS = 200
# Words merged together; few enough for their trees to stay in the processor's cache.
MERGED_WORDS = 2048
LOW_IDS = 512


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """The pairs that can be merged, by rank."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self._order = np.argsort(keys)
        self._keys = np.append(keys[self._order], np.iinfo(np.int64).max)
        self._ranks = np.append(self._order, len(pairs))
        self.merged = np.array(merged, np.int64)
        # Single letters mostly have low ids; their pairs are looked up in a table, with a row for "none".
        low = np.arange(LOW_IDS)
        self._low = self.ranks(np.repeat(low, LOW_IDS), np.tile(low, LOW_IDS)).reshape(LOW_IDS, LOW_IDS)
        self._low = np.pad(self._low, ((0, 1), (0, 1)), constant_values=len(merged))

    def first_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """The ranks of all adjacent pairs in rows of symbols."""
        left, right = symbols[:, :-1], symbols[:, 1:]
        return self._low[left, right] if symbols.max() < LOW_IDS else self.ranks(left, right)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or the number of ranks if it can't be merged."""
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where((self._keys[at] == keys) & (left >= 0), self._ranks[at], len(self.merged))

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge within each row, always the leftmost pair of the lowest rank, until none is left.

        Rows are padded at the end with -1, to a power of two. Merged symbols
        leave a -1 behind. All rows advance by one merge at a time.
        """
        rows, width = symbols.shape
        bits = width.bit_length() - 1
        none = len(self.merged) << bits
        # One tree for each row: node 1 is the root, leaf width + i the pair that starts at i. A leaf holds
        # rank and place in one number, so the least one is also the leftmost.
        tree = np.full((rows, 2 * width), none, np.int64)
        places = np.arange(width)
        tree[:, width:-1] = self.first_ranks(symbols) << bits | places[:-1]
        for depth in range(bits, 0, -1):
            level = tree[:, 1 << depth : 2 << depth]
            tree[:, 1 << depth - 1 : 1 << depth] = np.minimum(level[:, ::2], level[:, 1::2])

        # The last column stands for "no neighbour" on either side.
        symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1)
        following = np.tile(np.arange(1, width + 2), (rows, 1))
        previous = np.tile(np.arange(-1, width), (rows, 1))
        previous[:, 0] = width
        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            root = tree[row, 1]
            i = root & (width - 1)
            j = following[row, i]
            symbol = self.merged[root >> bits]
            after, before = following[row, j], previous[row, i]
            symbols[row, i], symbols[row, j] = symbol, -1
            following[row, i], previous[row, after] = after, i
            tree[row, width + j] = none
            tree[row, width + i] = self.ranks(symbol, symbols[row, after]) << bits | i
            # Without a left neighbour the leaf of j is written again.
            first = before == width
            changed = np.where(first, j, before)
            tree[row, width + changed] = np.where(
                first, none, self.ranks(symbols[row, before], symbol) << bits | before)
            for place in (i, j, changed):
                node = width + place
                for _ in range(bits):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < none]
        return symbols[:, :-1]


class WordEncoder:
    """Encodes texts with a vocabulary, each distinct word once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        self.merges = Merges([(vocab[a], vocab[b]) for a, b in merges], [vocab[a + b] for a, b in merges])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.names = {i: token for token, i in (vocab | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        letters = byte_letters()
        self.inner = np.array([vocab[letter] for letter in letters], np.int64)
        self.last = np.array([vocab[letter + WORD_END] for letter in letters], np.int64)
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen yet, those of about one length together."""
        data = [word.encode("utf-8") for word in words]
        by_width: dict[int, list[int]] = {}
        for at, word in enumerate(data):
            by_width.setdefault(max(1, len(word) - 1).bit_length(), []).append(at)
        groups = [
            (1 << bits, places[start : start + MERGED_WORDS])
            for bits, places in by_width.items() for start in range(0, len(places), MERGED_WORDS)
        ]
        for width, group in groups:
            raw = np.frombuffer(b"".join(data[at].ljust(width, b"\0") for at in group), np.uint8).reshape(-1, width)
            sizes = np.fromiter((len(data[at]) for at in group), np.int64, len(group))
            symbols = np.where(np.arange(width) < sizes[:, None], self.inner[raw], -1)
            symbols[np.arange(len(group)), sizes - 1] = self.last[raw[np.arange(len(group)), sizes - 1]]
            for at, row in zip(group, self.merges.apply(symbols).tolist()):
                self.known[words[at]] = tuple(s for s in row if s >= 0)

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        text = unicodedata.normalize("NFC", text)
        # Letter by letter where lower() would look at the letter's place in the word.
        return self.words.findall("".join(map(str.lower, text)) if "Σ" in text else text.lower())

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each whole text; special tokens written in a text count as such."""
        # A special token is kept as one word; the pattern never finds such a word, as it mixes signs and letters.
        split = []
        for text in texts:
            if text and "<|" in text:
                parts = self.split_special.split(text)
                split.append([w for p in parts for w in ((p,) if p in self.special else self._split(p))])
            else:
                split.append(self._split(text) if text else [])
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known.update((token, (i,)) for token, i in self.special.items())
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self._learn(list(new))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by blanks, special ones included."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                 carried: Sequence[str] = ()) -> DataFrame:
    """``key``, the token ``ids`` of the whole text and the text ``decoded`` from them, for every row.

    Null and empty texts give no ids and an empty decoded text. Repeated rows
    are encoded each, in the order they have. The columns ``carried`` are
    returned as they are; others are not read.
    """
    path = vocabulary or tokenizer_file("word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for part in arrow_batches(batch, ENCODED_ROWS):
                encoded = encoder.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(encoded), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(map(encoder.decode, encoded), pa.string()), *part.columns[2:]],
                    names=[key, "ids", "decoded", *carried])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded string" + "".join(
        f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select(docs[key], docs[text].cast("string"), *(docs[c] for c in carried)).mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Counts and digests of what `encode_texts` returns."""
    key = encoded.columns[0]
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(encode_texts(corpus_table(spark, base, "documents")))
