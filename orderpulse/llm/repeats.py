"""Passages that an earlier document has already, removed byte by byte.

Every string of 50 bytes is looked up in all documents at once, with the suffix
order of a text collection. The work is dealt out by content: in each string the
16 bytes with the least hash are its anchor, and equal strings have equal
anchors at the same place. Strings whose anchor occurs once in the corpus can't
repeat. The others are gathered by anchor as short passages, aligned at it, and
ordered column by column from the right: each round puts one more symbol in front
of every passage and updates the order and the common prefixes of neighbours, as
the transform of a growing collection does. Neighbours that share 50 symbols are
equal strings, and the smallest document among them keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shingles import mixed, text_bytes
from orderpulse.llm.tables import arrow_batches, corpus_table, release, staged

LENGTH = 50
ANCHOR = 16
# Places that the anchor can have in a string.
PLACES = LENGTH - ANCHOR + 1
CHUNK_BYTES = 1 << 20
# Anchors, and passages, handled by one task at a time.
GROUP_ANCHORS = 2_000_000
GROUP_PASSAGES = 100_000
# Hashes carry their place in the low bits while the least one is looked for.
PLACE_BITS = 16
NO_ID = np.iinfo(np.int64).max


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one, as they hold much data each."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind, count: int) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), kind) if count else np.zeros(0, kind)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hashes(eights: np.ndarray, at) -> np.ndarray:
    """Hashes of the anchors that begin at ``at``."""
    second = slice(at.start + 8, at.stop + 8) if isinstance(at, slice) else at + 8
    return mixed(eights[at] + np.uint64(0x9E3779B97F4A7C15) * mixed(eights[second]))


def _names(data: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Evenly spread names of anchors; their hashes are not, as each is the least of many."""
    return mixed(_hashes(_eights(data), anchor))


def anchor_runs(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first string, number of strings, place of the anchor.

    ``data`` holds texts of ``lengths`` bytes one after another and at least 64
    bytes more. Strings lie within one text.
    """
    strings = int(lengths.sum()) - LENGTH + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 3
    eights = _eights(data)
    anchors = np.empty(strings, np.int64)
    step = (1 << PLACE_BITS) - PLACES
    index = np.arange(1 << PLACE_BITS, dtype=np.uint64)
    for start in range(0, strings, step):
        count = min(step, strings - start)
        least = _hashes(eights, slice(start, start + count + PLACES - 1))
        least = least >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | index[: len(least)]
        width = 1
        while 2 * width <= PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = PLACES - width
        least = np.minimum(least[:count], least[rest : rest + count])
        anchors[start : start + count] = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) + start
    ends = np.cumsum(lengths)
    inside = np.ones(strings + LENGTH, np.int8)
    # The last bytes of a text begin no string.
    over = np.zeros(len(inside) + 1, np.int64)
    np.add.at(over, np.minimum(np.maximum(ends - LENGTH + 1, ends - lengths), strings), 1)
    np.add.at(over, np.minimum(ends, strings), -1)
    inside = np.cumsum(over)[:strings] == 0
    changes = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])))
    counts = np.diff(np.append(changes, strings))
    real = inside[changes]
    first, counts = changes[real], counts[real]
    return first, counts, anchors[first]


def aligned_repeats(
    text: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray, owner: np.ndarray
) -> np.ndarray:
    """For every string of every passage, the smallest owner of an equal string.

    Passage ``i`` has the ``count[i]`` strings that begin at ``first[i]`` and the
    next places of ``text``, all with the anchor at ``anchor[i]``. The answers
    follow one another, by passage and place.
    """
    passages = len(first)
    before = (anchor - first).astype(np.int64)
    after = before - count + 1  # place of the anchor in the last string
    smallest = np.full((passages, PLACES), NO_ID)
    order = np.arange(passages)
    common = np.zeros(passages, np.uint8)  # symbols shared with the passage before in the order
    for column in range(LENGTH - 1, -PLACES, -1):
        # Put the symbol of this column in front: a stable sort keeps the order of what follows it.
        place = anchor[order] + column
        has = (column >= -before[order]) & (column < LENGTH - after[order])
        symbols = np.where(has, text[np.where(has, place, 0)], 0).astype(np.uint8)
        moved = np.argsort(symbols, kind="stable")
        ahead = symbols[moved]
        # Two neighbours with the same symbol share one more than the least shared between their old places.
        levels = [common]
        while 2 << (len(levels) - 1) <= passages:
            half = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        left, right = moved[:-1] + 1, moved[1:] + 1
        same = np.flatnonzero(ahead[1:] == ahead[:-1])
        left, right = left[same], right[same]
        least = common[right - 1].copy()
        far = np.flatnonzero(right - left > 1)
        depth = np.frexp((right - left)[far].astype(float))[1] - 1
        for level in np.unique(depth):
            at = far[depth == level]
            least[at] = np.minimum(levels[level][left[at]], levels[level][right[at] - (1 << level)])
        common = np.zeros(passages, np.uint8)
        common[same + 1] = least + 1
        order = order[moved]
        offset = -column
        if offset >= 0:
            # All strings with the anchor at this offset are in order now.
            begins = (before[order] >= offset) & (after[order] <= offset)
            groups = np.flatnonzero(common < LENGTH)
            least_owner = np.minimum.reduceat(np.where(begins, owner[order], NO_ID), groups)
            smallest[order, offset] = np.repeat(least_owner, np.diff(np.append(groups, passages)))
    passage = np.repeat(np.arange(passages), count)
    nth = np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count)
    return smallest[passage, before[passage] - nth]


class Chunk:
    """Some texts with their anchors, and the passages of them that may repeat."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.size = int(self.lengths.sum())
        self.data = np.append(_unpacked(row["text"], np.uint8, self.size), np.zeros(64, np.uint8))
        runs = row["runs"]
        first = np.cumsum(_unpacked(row["firsts"], np.int32, runs), dtype=np.int64)
        count = _unpacked(row["counts"], np.uint8, runs).astype(np.int64)
        anchor = first + _unpacked(row["places"], np.uint8, runs)
        hashes = _names(self.data, anchor)
        repeated = np.isin(hashes, self._repeated(hashes, row["flags"] or []))
        self.first, self.count, self.anchor, self.hashes = (x[repeated] for x in (first, count, anchor, hashes))
        self.owner = self.ids[np.searchsorted(np.cumsum(self.lengths), self.first, side="right")]

    @staticmethod
    def _repeated(hashes: np.ndarray, flags: list[dict]) -> np.ndarray:
        """Hashes that occur again here or, as ``flags`` say, in other chunks."""
        known, times = np.unique(hashes, return_counts=True)
        again = times > 1
        for flag in flags:
            bits = np.unpackbits(np.frombuffer(flag["bits"], np.uint8), count=flag["count"]).astype(bool)
            again[flag["start"] : flag["start"] + flag["count"]] |= bits
        return known[again]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct passages: an example of each, its smallest owner, and the passage of every run."""
        eights = _eights(self.data)
        key = mixed(self.hashes + (self.count * 64 + self.anchor - self.first).astype(np.uint64))
        end = self.first + self.count + LENGTH - 1
        # From both ends, 88 bytes are covered; a passage has at most LENGTH + PLACES - 1.
        for i in range(0, 48, 8):
            key = mixed(key + eights[self.first + i])
        for i in range(8, 48, 8):
            key = mixed(key + eights[end - i])
        _, example, inverse = np.unique(key, return_index=True, return_inverse=True)
        smallest = np.full(len(example), NO_ID)
        np.minimum.at(smallest, inverse, self.owner)
        return example, smallest, inverse


def _group_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """The group of each hash; groups follow the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


CHUNK_SCHEMA = ("chunk bigint, ids binary, lengths binary, text binary, runs bigint, firsts binary, counts binary, "
                "places binary, anchors bigint, hashes binary")


def _chunks(rows: DataFrame) -> DataFrame:
    """Texts (``id``, ``text``) packed in chunks with their anchors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
        for batch in batches:
            _, starts = text_bytes(batch.column("text"))
            # Cut where the texts pass a multiple of the chunk size.
            cuts = np.flatnonzero(np.diff(starts[:-1] // CHUNK_BYTES, prepend=-1))
            for begin, end in zip(cuts, np.append(cuts[1:], batch.num_rows)):
                part = batch.slice(begin, end - begin)
                data, starts = text_bytes(part.column("text"))
                lengths = np.diff(starts)
                data = np.append(data, np.zeros(64, np.uint8))
                first, count, anchor = anchor_runs(data, lengths)
                hashes = np.unique(_names(data, anchor))
                ids = part.column("id").fill_null(NO_ID).to_numpy()
                row = [chunk, ids.tobytes(), lengths.astype(np.int64).tobytes(), _packed(data[:-64]), len(first),
                       _packed(np.diff(first, prepend=0).astype(np.int32)), _packed(count.astype(np.uint8)),
                       _packed((anchor - first).astype(np.uint8)), len(hashes), hashes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=names)
                chunk += 1

    return rows.mapInArrow(pack, CHUNK_SCHEMA)


def _repeated_anchors(chunks: DataFrame) -> DataFrame:
    """For each ``chunk``, ``flags`` for those of its anchors that other chunks have too."""
    groups = (chunks.agg(F.sum("anchors")).first()[0] or 0) // GROUP_ANCHORS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = np.frombuffer(data.as_buffer(), np.uint64)
                cuts = np.searchsorted(_group_of(hashes, groups), np.arange(groups + 1))
                filled = np.flatnonzero(np.diff(cuts))
                parts = [hashes[cuts[g] : cuts[g + 1]].tobytes() for g in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.array([chunk] * len(filled), pa.int64()), pa.array(cuts[filled]),
                     pa.array(parts, pa.binary())], names=["group", "chunk", "start", "hashes"])

    def find(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(data.as_buffer(), np.uint64) for data in table["hashes"]]
        every = np.sort(np.concatenate(parts))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        bits = []
        for part in parts:
            at = np.searchsorted(repeated, part)
            found = np.zeros(len(part), bool)
            inside = at < len(repeated)
            found[inside] = repeated[at[inside]] == part[inside]
            bits.append(np.packbits(found).tobytes())
        return pa.table({"chunk": table["chunk"], "start": table["start"], "count": pa.array(map(len, parts), pa.int64()),
                         "bits": pa.array(bits, pa.binary())})

    dealt = chunks.select("chunk", "hashes").mapInArrow(deal, "group bigint, chunk bigint, start bigint, hashes binary")
    # The number of partitions is given, as work and not bytes counts here.
    found = dealt.repartition(groups, "group").groupBy("group").applyInArrow(find, "chunk bigint, start bigint, count bigint, bits binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("start", "count", "bits")).alias("flags"))


def _smallest_owners(flagged: DataFrame, groups: int) -> DataFrame:
    """For each ``chunk``, the smallest document that has each string of its passages, as ``answers``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                chunk = Chunk(row)
                example, smallest, _ = chunk.distinct()
                group = _group_of(chunk.hashes[example], groups)
                for g in np.unique(group):
                    own = np.flatnonzero(group == g)
                    at = example[own]
                    first, count = chunk.first[at], chunk.count[at]
                    size = count + LENGTH - 1
                    begins = np.cumsum(size) - size
                    text = chunk.data[np.arange(size.sum()) + np.repeat(first - begins, size)]
                    parts = [_packed(text), count.astype(np.uint8).tobytes(),
                             (chunk.anchor[at] - first).astype(np.uint8).tobytes(), _packed(smallest[own])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v]) for v in (int(g), row["chunk"], *parts)],
                        names=["group", "chunk", "text", "counts", "places", "owners"])

    def compare(table: pa.Table) -> pa.Table:
        texts, counts, places, owners = [], [], [], []
        for row in table.to_pylist():
            counts.append(np.frombuffer(row["counts"], np.uint8).astype(np.int64))
            places.append(np.frombuffer(row["places"], np.uint8).astype(np.int64))
            owners.append(_unpacked(row["owners"], np.int64, len(counts[-1])))
            texts.append(_unpacked(row["text"], np.uint8, int((counts[-1] + LENGTH - 1).sum())))
        count = np.concatenate(counts)
        size = count + LENGTH - 1
        first = np.cumsum(size) - size
        answers = aligned_repeats(np.concatenate(texts), first, count, first + np.concatenate(places), np.concatenate(owners))
        cuts = np.cumsum([0, *(c.sum() for c in counts)])
        packed = []
        for a, b in zip(cuts, cuts[1:]):
            # Neighbouring strings mostly have the same answer.
            begins = np.flatnonzero(np.append(True, answers[a:b][1:] != answers[a:b][:-1]))
            packed.append((len(begins), _packed(answers[a:b][begins]), _packed(np.diff(np.append(begins, b - a)).astype(np.int32))))
        runs, values, lengths = zip(*packed)
        return pa.table({"chunk": table["chunk"], "group": table["group"], "runs": pa.array(runs, pa.int64()),
                         "values": pa.array(values, pa.binary()), "lengths": pa.array(lengths, pa.binary())})

    passages = flagged.drop("hashes").mapInArrow(
        gather, "group bigint, chunk bigint, text binary, counts binary, places binary, owners binary")
    found = passages.repartition(groups, "group").groupBy("group").applyInArrow(
        compare, "chunk bigint, group bigint, runs bigint, values binary, lengths binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("group", "runs", "values", "lengths")).alias("answers"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if it lies in a string of 50 bytes that also begins in a row with
    a smaller key. Strings are those of the whole input, and never cross rows.
    ``n_spans`` counts the unbroken runs of removed bytes. A null text is empty.
    Rows with equal keys leave each other alone; a row with a null key comes after
    all others. Keys are whole numbers; other columns are not read.
    """
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    chunks = staged(_chunks(rows), "chunks")
    flags = staged(_repeated_anchors(chunks), "repeated-anchors")
    flagged = staged(chunks.drop("hashes").join(flags, "chunk", "left"), "flagged")
    groups = (chunks.agg(F.sum("runs")).first()[0] or 0) // 4 // GROUP_PASSAGES + 1
    release(chunks)
    answers = staged(_smallest_owners(flagged, groups), "answers")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                yield _cleaned(row, groups, key)

    schema = f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return flagged.join(answers, "chunk", "left").mapInArrow(clean, schema)


def _cleaned(row: dict, groups: int, key: str) -> pa.RecordBatch:
    """The texts of a chunk without the strings that a smaller document has."""
    chunk = Chunk(row)
    example, _, passage = chunk.distinct()
    begins = np.zeros(chunk.size + 1, np.int32)
    if len(example):
        group, count = _group_of(chunk.hashes[example], groups), chunk.count[example]
        # Answers come by group and, in it, in the order of the distinct passages.
        order = np.argsort(group, kind="stable")
        values = np.concatenate([
            np.repeat(_unpacked(a["values"], np.int64, a["runs"]), _unpacked(a["lengths"], np.int32, a["runs"]))
            for a in sorted(row["answers"], key=lambda a: a["group"])])
        start = np.empty(len(example), np.int64)
        start[order] = np.cumsum(count[order]) - count[order]
        nth = np.arange(chunk.count.sum()) - np.repeat(np.cumsum(chunk.count) - chunk.count, chunk.count)
        repeats = values[np.repeat(start[passage], chunk.count) + nth] < np.repeat(chunk.owner, chunk.count)
        begins[(np.repeat(chunk.first, chunk.count) + nth)[repeats]] = 1
    total = np.concatenate([np.zeros(LENGTH, np.int32), np.cumsum(begins[:-1], dtype=np.int32)])
    removed = total[LENGTH:] > total[:-LENGTH]
    ends = np.cumsum(chunk.lengths)
    starts = ends - chunk.lengths
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    opens[starts[chunk.lengths > 0]] = removed[starts[chunk.lengths > 0]]
    sums = lambda flags: np.diff(np.append(0, np.cumsum(flags))[np.append(starts, chunk.size)])
    n_removed = sums(removed)
    kept = chunk.data[: chunk.size][~removed]
    offsets = np.append(0, np.cumsum(chunk.lengths - n_removed)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(chunk.ids, mask=chunk.ids == NO_ID), pa.array(chunk.lengths), pa.array(n_removed), pa.array(sums(opens)),
         pa.Array.from_buffers(pa.binary(), len(chunk.ids), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])],
        names=[key, "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of the rest."""
    found = remove_repeats(corpus_table(spark, base, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
