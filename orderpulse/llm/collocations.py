"""Phrases whose words stand together more often than by chance, mined set by set (SETM).

An occurrence relation lists, for one length of phrases, where each occurrence
starts: one row per document with the places in ascending order and the phrases
beside them. Two occurrences at adjacent places of a piece make one that is a
word longer. So each length takes one merge join of the stored relation with
itself, a count of the groups it gives, and a semi-join that keeps the frequent
groups before the next length. Only counts are shuffled, never occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.filters import BitFilter, bits_for
from orderpulse.llm.shingles import mixed, text_bytes
from orderpulse.llm.tables import corpus_table, release, staged

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
# A phrase goes if a longer one that holds it has at least this share, in percent, of its occurrences.
ABSORBED_PERCENT = 100
UNKNOWN_LANGUAGE = "und"
# Text bytes, or occurrences, that a task handles at a time.
PART_BYTES = 4_000_000
PART_OCCURRENCES = 500_000
RANKED_APART = 20_000

# A place is stored as its distance from the one before in the document.
RELATION = "lang string, steps array<int>, phrases array<string>"
# Counts are shuffled as packed rows: many phrases of one bucket and language, to be counted so many times each.
PACKED = "bucket int, lang string, occurrences bigint, phrases string"
LEAST_BUCKETS, DOCUMENTS_PER_BUCKET = 1024, 20_000

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))


def _parts(batch: pa.RecordBatch, ends: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of consecutive rows that have at most ``size`` together, or a single row; ``ends`` are running totals."""
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def word_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, the place of each, and the number of words in each text.

    Adjacent words of a piece have adjacent places; the end of a piece skips one.
    """
    data, starts = text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][np.diff(starts) > 0]
    begins[heads] = inside[heads]
    first = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(first, starts))
    places = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[first] + np.arange(len(first), dtype=np.int32)
    sizes = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words, places, counts


def _listed(languages: pa.Array, counts: np.ndarray, places: np.ndarray, phrases: pa.Array) -> pa.RecordBatch:
    """Rows of a relation from all places and phrases in order; documents without an occurrence have no row."""
    some = np.flatnonzero(counts)
    ends = pa.array(np.concatenate([[0], np.cumsum(counts[some])]).astype(np.int32))
    steps = np.diff(places, prepend=0).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [languages.take(pa.array(some)), pa.ListArray.from_arrays(ends, pa.array(steps)),
         pa.ListArray.from_arrays(ends, phrases.cast(pa.string()))], names=["lang", "steps", "phrases"])


class Groups:
    """Distinct phrases of each language among occurrences, and the group that every occurrence belongs to."""

    def __init__(self, languages: pa.Array, counts: np.ndarray, *codes: np.ndarray):
        named = languages.dictionary_encode()
        key = np.repeat(named.indices.to_numpy().astype(np.int64), counts)
        self._widths = [int(c.max()) + 1 if len(c) else 1 for c in codes]
        for code, width in zip(codes, self._widths):
            key = key * width + code
        distinct, self.group, self.occurrences = np.unique(key, return_inverse=True, return_counts=True)
        self.codes = []
        for width in reversed(self._widths):
            self.codes.insert(0, pa.array(distinct % width))
            distinct = distinct // width
        self.languages = named.dictionary.take(pa.array(distinct))
        self._language = distinct

    def packed(self, phrases: pa.Array, buckets: int) -> pa.RecordBatch:
        """The phrase of each group and its occurrences, packed by bucket and language.

        A count is a sum of powers of two, and the phrase is listed once for each, so there are few kinds of rows.
        """
        powers = [np.flatnonzero(self.occurrences >> bit & 1) for bit in range(int(self.occurrences.max(initial=0)).bit_length())]
        listed = np.concatenate([*powers, np.zeros(0, np.int64)]).astype(np.int64)
        times = np.repeat(1 << np.arange(len(powers)), [len(p) for p in powers])
        bucket = (_hashes(phrases) % np.uint64(buckets)).astype(np.int64)[listed]
        order = np.lexsort((bucket, times, self._language[listed]))
        keys = np.stack([bucket, times, self._language[listed]])[:, order]
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: len(order)])
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(order)).astype(np.int32)), phrases.take(pa.array(listed[order])).cast(pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[0, first].astype(np.int32)), self.languages.take(pa.array(listed[order[first]])),
             pa.array(keys[1, first]), pc.binary_join(lists, "\n")], names=["bucket", "lang", "occurrences", "phrases"])


def joined(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Groups, pa.Array]:
    """Merge join of a relation with itself at adjacent places.

    Returns where the longer occurrences start, how many each document has, and
    their groups with the phrase of each.
    """
    languages, steps, phrases = part.column("lang"), part.column("steps"), part.column("phrases")
    counts = np.diff(steps.offsets.to_numpy())
    place = np.cumsum(steps.flatten().to_numpy(), dtype=np.int64)
    document = np.repeat(np.arange(len(counts)), counts)
    left = np.flatnonzero((place[1:] == place[:-1] + 1) & (document[1:] == document[:-1]))
    counts = np.bincount(document[left], minlength=len(counts))
    named = phrases.flatten().dictionary_encode()
    code = named.indices.to_numpy()
    groups = Groups(languages, counts, code[left], code[left + 1])
    # The phrase at the next place adds its last word.
    cut = pc.split_pattern(named.dictionary, " ", max_splits=1, reverse=True)
    last = cut.flatten().take(pa.array(cut.offsets.to_numpy()[1:] - 1))
    longer = pc.binary_join_element_wise(named.dictionary.take(groups.codes[0]), last.take(groups.codes[1]), " ")
    return place[left], counts, groups, longer


def _hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text; none may be empty."""
    data, starts = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts)
    powers = np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    at = np.arange(len(data)) - np.repeat(starts[:-1], sizes)
    letters = (data.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers)[at]
    return mixed(np.add.reduceat(letters, starts[:-1]))


def _filter_bits(languages: pa.Array, phrases: pa.Array, bits: int) -> np.ndarray:
    """Two bit numbers for each phrase of a language."""
    named = languages.dictionary_encode()
    salted = _hashes(pc.binary_join_element_wise(named.dictionary, "", " ")) if len(named.dictionary) else np.zeros(0, np.uint64)
    hashed = mixed(_hashes(phrases) ^ salted[named.indices.to_numpy()])
    return np.stack([hashed & np.uint64(bits - 1), (hashed >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


class FrequentFilter:
    """Tells the phrases of the table ``frequent`` from nearly all others; those that pass wrongly fail by their count later."""

    def __init__(self, frequent: DataFrame):
        bits = self._bits = bits_for(frequent.count())

        def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _filter_bits(batch.column("lang"), batch.column("phrase"), bits)
                yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1))], names=["bit"])

        self._filter = BitFilter(frequent.select("lang", "phrase").mapInArrow(numbers, "bit bigint"), bits)

    def passes(self, languages: pa.Array, phrases: pa.Array) -> np.ndarray:
        return self._filter.holds(*_filter_bits(languages, phrases, self._bits))


def _buckets(table: DataFrame) -> int:
    """Enough buckets for one to be counted in a task."""
    return max(LEAST_BUCKETS, table.count() // DOCUMENTS_PER_BUCKET)


def _summed(packed: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``occurrences`` over all packed counts, after one shuffle by bucket."""
    phrase = F.explode(F.split("phrases", "\n")).alias("phrase")
    counts = packed.repartition("bucket").select("bucket", "lang", "occurrences", phrase)
    return counts.groupBy("bucket", "lang", "phrase").agg(F.sum("occurrences").alias("occurrences")).drop("bucket")


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``occurrences`` of every word of ``texts`` (``lang``, ``text``)."""
    buckets = _buckets(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, text_bytes(batch.column("text"))[1][1:], PART_BYTES):
                words, _, counts = word_occurrences(part.column("text"))
                named = words.dictionary_encode()
                groups = Groups(part.column("lang"), counts, named.indices.to_numpy())
                yield groups.packed(named.dictionary.take(groups.codes[0]), buckets)

    return _summed(texts.mapInArrow(count, PACKED))


def word_relation(texts: DataFrame, frequent: FrequentFilter) -> DataFrame:
    """The occurrences of frequent words in ``texts`` that stand beside another one."""

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, text_bytes(batch.column("text"))[1][1:], PART_BYTES):
                words, places, counts = word_occurrences(part.column("text"))
                named = words.dictionary_encode()
                groups = Groups(part.column("lang"), counts, named.indices.to_numpy())
                phrases = named.dictionary.take(groups.codes[0])
                kept = np.flatnonzero(frequent.passes(groups.languages, phrases)[groups.group])
                document = np.repeat(np.arange(len(counts)), counts)
                next_to = (np.diff(places[kept]) == 1) & (np.diff(document[kept]) == 0)
                kept = kept[np.append(False, next_to)[: len(kept)] | np.append(next_to, False)[: len(kept)]]
                yield _listed(part.column("lang"), np.bincount(document[kept], minlength=len(counts)), places[kept],
                              phrases.take(pa.array(groups.group[kept])))

    return texts.mapInArrow(relate, RELATION)


def count_longer(relation: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``occurrences`` of the phrases one word longer than those of ``relation``."""
    buckets = _buckets(relation)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, np.cumsum(pc.list_value_length(batch.column("steps"))), PART_OCCURRENCES):
                _, _, groups, longer = joined(part)
                yield groups.packed(longer, buckets)

    return _summed(relation.mapInArrow(count, PACKED))


def longer_relation(relation: DataFrame, frequent: FrequentFilter) -> DataFrame:
    """The occurrences of frequent phrases one word longer than those of ``relation``."""

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, np.cumsum(pc.list_value_length(batch.column("steps"))), PART_OCCURRENCES):
                places, counts, groups, longer = joined(part)
                kept = np.flatnonzero(frequent.passes(groups.languages, longer)[groups.group])
                document = np.repeat(np.arange(len(counts)), counts)[kept]
                yield _listed(part.column("lang"), np.bincount(document, minlength=len(counts)), places[kept],
                              longer.take(pa.array(groups.group[kept])))

    return relation.mapInArrow(relate, RELATION)


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``max_words`` words with at least ``min_count`` occurrences, and the words of each language.

    The first table has ``lang``, ``phrase``, ``occurrences`` and ``words``, the
    second ``lang`` and ``total``. ``texts`` has ``lang`` and ``text``.
    """
    enough = F.col("occurrences") >= min_count
    words = staged(count_words(texts), "words")
    totals = staged(words.groupBy("lang").agg(F.sum("occurrences").alias("total")), "word-totals")
    level = staged(words.filter(enough), "frequent-1")
    release(words)
    found, relation = level.withColumn("words", F.lit(1)), None
    for length in range(2, max_words + 1):
        if level.isEmpty():
            break
        frequent = FrequentFilter(level)
        shorter = relation
        relation = staged(
            word_relation(texts, frequent) if shorter is None else longer_relation(shorter, frequent), "occurrences")
        if shorter is not None:
            release(shorter)
        level = staged(count_longer(relation).filter(enough), f"frequent-{length}")
        found = found.union(level.withColumn("words", F.lit(length)))
    if relation is not None:
        release(relation)
    return found, totals


def _absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang`` and ``phrase`` of those that lie within a longer one with ``percent`` of their occurrences."""
    word = F.split("phrase", " ", -1)
    lengths = F.sequence(F.lit(2), F.col("words") - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: F.array_join(F.slice(word, i, n), " "))))
    parts = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("occurrences").alias("longer"))
    most = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["lang", "phrase"]).filter(F.col("longer") * 100 >= F.col("occurrences") * percent).select(
        "lang", "phrase")


def scored_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``a``, ``l``, ``r``, ``n`` and ``score`` of their weakest cut.

    A cut in a first part (``l`` occurrences) and the rest (``r``) scores
    ``floor(1000 * a * n / (l * r))``, in whole numbers. Of equal cuts the one
    with the shorter first part counts.
    """
    word = F.split("phrase", " ", -1)
    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cut = phrases.filter("words > 1").select("lang", "phrase", F.col("occurrences").alias("a"), "words", cuts).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(word, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(word, F.col("cut") + 1, F.col("words")), " ").alias("rest"))
    known = phrases.select("lang", "phrase", "occurrences")
    sided = cut.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    sided = sided.join(totals.select("lang", F.col("total").alias("n")), "lang")
    # Up to 38 digits: products of counts may pass 64 bits.
    score = F.expr("cast((1000 * cast(a as decimal(16))) * cast(n as decimal(17)) "
                   "div (cast(l as decimal(18)) * cast(r as decimal(18))) as bigint)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return sided.groupBy("lang", "phrase", "a", "n").agg(weakest).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    top: int = TOP_PHRASES, absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased in A to Z, cut into pieces at ``. , ; : ! ?`` and line
    ends, and these into words at blanks and tabs. Phrases have 2 to
    ``max_words`` words and at least ``min_count`` occurrences (``a``), overlaps
    included; see `scored_phrases` for the score. Those nearly always within
    the same longer phrase are left out. Ties go to more occurrences, then to
    the phrase that comes first in byte order.

    Null and empty texts have no words; a null language is ``und``; repeated
    rows count each; other columns are not read. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(docs[language].cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        docs[text].cast("string").alias("text"))
    phrases, totals = frequent_phrases(texts, min_count, max_words)
    kept = phrases.join(_absorbed(phrases, absorbed_percent), ["lang", "phrase"], "left_anti")
    scored = staged(scored_phrases(phrases, totals).join(kept, ["lang", "phrase"], "left_semi"), "scored-phrases")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language with many phrases is first ranked in parts.
    parts = scored.count() // RANKED_APART + 1
    near = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = scored.withColumn("near", F.row_number().over(near)).filter(F.col("near") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of every language among all documents."""
    return collocations(corpus_table(spark, base, "documents"))
