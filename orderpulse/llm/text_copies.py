"""Near copies among texts by weighted MinHash.

A text is the bag of its five-word shingles. Every shingle carries a random
process of points over time and weight; a text sees the points up to the
shingle's number of occurrences, and each register of its signature keeps the
earliest point dealt to it (BagMinHash). Two signatures agree in a register with
the probability of their bags' weighted Jaccard similarity. Signatures are cut
in bands; texts that agree in a band are candidates, and only pairs whose bags
really overlap enough are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.components import components
from orderpulse.llm.filters import maybe_listed
from orderpulse.llm.shingles import FINGERPRINT_BITS, MAX_TEXTS, mixed, weighted_shingles
from orderpulse.llm.tables import arrow_batches, corpus_table, staged
from orderpulse.llm.vector_copies import linked_groups

SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 21, 6
SIGNED_TEXTS = 250
# Texts compared in one task; larger groups of candidates are cut in parts.
COMPARED_TEXTS = 500
# Texts of a large group that are in each of its parts.
SHARED_TEXTS = 16


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row of registers per text, for shingles and counts as `weighted_shingles` returns them.

    Weight is cut in layers (0, 1], (1, 2], (2, 4], (4, 8] and so on, each with
    a Poisson process of its own whose rate is the layer's height. A point has a
    weight within its layer, and counts for a text only if the shingle occurs
    that often. A process stops when its next point is later than all registers.
    """
    earliest = np.full(texts * registers, np.inf)
    layers = np.ceil(np.log2(count)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(text)), layers)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(layers) - layers, layers)
    text, count = text[at], count[at]
    height = np.where(layer == 0, 1, 1 << np.maximum(layer - 1, 0))
    floor = np.where(layer == 0, 0, height)
    seed = mixed(shingle[at] + mixed(layer.astype(np.uint64) + np.uint64(1)))
    time = np.zeros(len(at))
    drawn_points, step = 0, 1
    while len(seed):
        # The next points of every process still going; ever more, as short texts need many from each.
        turns = np.arange(drawn_points, drawn_points + step, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        drawn = mixed(seed[:, None] + turns)
        gaps = -np.log(((drawn >> np.uint64(12)).astype(float) + 0.5) / 2.0**52) / height[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        drawn = mixed(drawn)
        place = ((drawn >> np.uint64(32)) % np.uint64(registers)).astype(np.int64) + text[:, None] * registers
        weight = floor[:, None] + 1 + ((drawn & np.uint64(0xFFFFFFFF)) % height[:, None].astype(np.uint64)).astype(np.int64)
        seen = weight <= count[:, None]
        np.minimum.at(earliest, place[seen], times[seen])
        latest = earliest.reshape(texts, registers).max(axis=1)
        time = times[:, -1]
        going = time < latest[text]
        text, count, height, floor, seed, time = (x[going] for x in (text, count, height, floor, seed, time))
        drawn_points, step = drawn_points + step, min(2 * step, registers)
    return earliest.reshape(texts, registers)


def _band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of each signature."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, -1)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        total = mixed(total + parts[:, :, i])
    return total.view(np.int64)


def linked_texts(column: pa.Array, similarity: float) -> np.ndarray:
    """0/1 matrix of the texts whose bags of shingles have at least this weighted Jaccard similarity.

    Takes fewer than ``MAX_TEXTS`` texts, as their number shares a word with the fingerprint.
    """
    if len(column) >= MAX_TEXTS:
        raise ValueError(f"{len(column)} texts to compare at once; at most {MAX_TEXTS - 1} can be")
    text, shingle, count = weighted_shingles(column)
    texts = len(column)
    sizes = np.bincount(text, count, texts)
    # The n-th occurrence of a shingle is an element of its own, so bags overlap like sets.
    at = np.repeat(np.arange(len(text)), count)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    elements = mixed(shingle[at] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FINGERPRINT_BITS)
    keys = np.sort(elements << np.uint64(12) | text[at].astype(np.uint64))
    elements, owner = keys >> np.uint64(12), (keys & np.uint64(4095)).astype(np.int64)
    first = np.flatnonzero(np.append(True, elements[1:] != elements[:-1])) if len(keys) else np.zeros(0, np.int64)
    shared = np.diff(np.append(first, len(keys)))
    # Elements of just two texts are counted as pairs, the others by matrix products.
    two = first[shared == 2]
    overlap = np.bincount(owner[two] * texts + owner[two + 1], minlength=texts * texts).reshape(texts, texts).astype(float)
    overlap += overlap.T
    many = np.flatnonzero(shared > 2)
    for start in range(0, len(many), 8192):
        part = many[start : start + 8192]
        column_of = np.repeat(np.arange(len(part)), shared[part])
        inside = np.arange(len(column_of)) - np.repeat(np.cumsum(shared[part]) - shared[part], shared[part])
        has = np.zeros((texts, len(part)), np.float32)
        has[owner[first[part][column_of] + inside], column_of] = 1
        overlap += has @ has.T
    linked = overlap * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-9
    linked &= overlap > 0
    np.fill_diagonal(linked, False)
    return linked


def _shared_tasks(sized: DataFrame) -> DataFrame:
    """The first comparisons of candidates (``id``, ``component``, ``count``), as ``id``, ``task`` and ``group``.

    Small groups share a task. Large ones are cut in parts that have a few texts
    in common, so the parts of a group of real copies are linked through these.
    """
    packs = sized.count() // COMPARED_TEXTS + 1
    parts = F.ceil(F.col("count") / COMPARED_TEXTS)
    shared = F.pmod(F.xxhash64("id", F.lit("shared")), F.col("count")) < SHARED_TEXTS
    own = F.pmod(F.xxhash64("id"), parts)
    part = F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own)))
    large = sized.filter(F.col("count") > COMPARED_TEXTS).withColumn("part", part).select(
        "id", F.concat_ws(":", "component", "part").alias("task"), F.col("component").alias("group"))
    small = sized.filter(F.col("count") <= COMPARED_TEXTS).select(
        "id", F.concat(F.lit("pack:"), F.pmod(F.xxhash64("component"), F.lit(packs))).alias("task"),
        F.col("component").alias("group"))
    return large.union(small)


def _unjoined_tasks(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """The comparisons left in large groups: those between texts of different ``classes``, as ``id``, ``task`` and ``group``.

    Each large class has blocks of its own, which never meet each other; small
    classes share blocks. The largest class of a group only meets the others, so
    the work grows with what is not linked yet, not with the square of a group.
    """
    half = COMPARED_TEXTS // 2
    large = sized.filter(F.col("count") > COMPARED_TEXTS).select("id", F.col("component").alias("group"))
    known = classes.select("node", F.col("component").alias("class"))
    members = staged(large.join(known, F.col("id") == F.col("node"), "left").select(
        "id", "group", F.coalesce("class", "id").alias("class")), "members")
    by_class = members.groupBy("group", "class").agg(F.count("*").alias("n"))
    by_group = by_class.groupBy("group").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes"),
        F.sum(F.when(F.col("n") <= half, F.col("n")).otherwise(0)).alias("pooled")).filter("classes > 1")
    # A block's owner is the large class that it belongs to, null if small classes share it.
    owner = F.when(F.col("n") > half, F.col("class"))
    turn = F.pmod(F.xxhash64("id"), F.ceil(F.when(F.col("n") > half, F.col("n")).otherwise(F.col("pooled")) / half))
    dealt = staged(members.join(by_class, ["group", "class"]).join(by_group, "group").select(
        "id", "group", "main", owner.alias("owner"), F.concat_ws(":", owner, F.lit("block"), turn).alias("block")), "dealt")
    blocks = dealt.select("group", "main", "owner", "block").distinct()
    others = blocks.filter(~F.col("owner").eqNullSafe(F.col("main"))).select(
        "group", F.col("owner").alias("other_owner"), F.col("block").alias("other"))
    once = (F.col("owner").eqNullSafe(F.col("main"))) | (F.col("other") <= F.col("block"))
    same = F.coalesce(F.col("owner") == F.col("other_owner"), F.lit(False))
    meetings = blocks.join(others, "group").filter(once & ~same).select(
        "group", F.concat_ws(":", "group", "other", "block").alias("task"),
        F.explode(F.array_distinct(F.array("other", "block"))).alias("block"))
    return staged(dealt.select("id", "group", "block").join(meetings, ["group", "block"]).select("id", "task", "group"), "unjoined")


def whole_groups(groups: np.ndarray, most: int) -> list[np.ndarray]:
    """Rows with equal ``groups`` together, in parts of whole groups with up to ``most`` rows where groups allow it."""
    order = np.argsort(groups, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(groups[order])) + 1, len(order))
    parts, start = [], 0
    while start < len(order):
        stop = ends[max(np.searchsorted(ends, start + most, "right") - 1, np.searchsorted(ends, start, "right"))]
        parts.append(order[start:stop])
        start = stop
    return parts


def _links(rows: DataFrame, tasks: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``root`` of the texts that are linked within a task; together they connect what the links connect."""

    def compare(table: pa.Table) -> pa.Table:
        ids, roots = [], []
        for part in whole_groups(table["group"].to_numpy(), COMPARED_TEXTS):
            own_ids = table["id"].to_numpy()[part]
            linked = linked_texts(table["text"].take(pa.array(part)), similarity)
            some = linked.any(axis=1)
            ids.append(own_ids[some])
            roots.append(linked_groups(linked, own_ids, own_ids)[0][some])
        return pa.table({"id": np.concatenate(ids), "root": np.concatenate(roots)})

    # Enough partitions for the comparing, which takes longer than the few bytes suggest.
    partitions = tasks.count() // COMPARED_TEXTS + 1
    # Most texts have no candidate; they are left out before the shuffle.
    compared = rows.filter(maybe_listed(tasks.select("id"))(F.col("id")))
    texts = compared.join(tasks, "id").select("id", "text", "task", "group")
    return texts.repartition(partitions, "task").groupBy("task").applyInArrow(compare, "id bigint, root bigint")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, its ``class_id`` and whether it is ``kept``.

    A class is what links of at least ``similarity`` and equal texts connect,
    named by its smallest key, which is the row to keep. Null texts and texts
    without a word are in a class of their own each. Rows that repeat a key are
    returned once. Rows with a null key have a null class and are kept. Keys are
    whole numbers; other columns are not read.
    """
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    registers = BANDS * BAND_REGISTERS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_batches(batch, SIGNED_TEXTS):
                owner, shingle, count = weighted_shingles(part.column("text"))
                bands = _band_hashes(signatures(owner, shingle, count, part.num_rows, registers), BANDS)
                filled = np.bincount(owner, minlength=part.num_rows) > 0
                flat = pa.array(np.ascontiguousarray(bands[filled]).reshape(-1))
                ends = pa.array(np.arange(0, BANDS * (filled.sum() + 1), BANDS, dtype=np.int32))
                part = part.filter(pa.array(filled))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("digest"), pa.ListArray.from_arrays(ends, flat)],
                    names=["id", "digest", "bands"])

    signed = staged(rows.filter("id is not null").withColumn("digest", F.md5("text")).mapInArrow(
        sign, "id bigint, digest string, bands array<bigint>"), "signed")
    # Equal texts are one from here on, named by their smallest id.
    firsts = signed.groupBy("digest").agg(F.min("id").alias("first"))
    equal = staged(signed.select("id", "digest").join(firsts, "digest").select("id", "first").distinct(), "equal")
    distinct = signed.join(equal.filter("id = first").select("id"), "id").select("id", F.explode("bands").alias("band"))

    # What shares a band is a candidate group, linked through the smallest id of each band.
    leads = distinct.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead < last")
    candidates = staged(components(distinct.join(leads, "band").select("id", "lead")), "candidates")

    sizes = candidates.groupBy("component").count()
    sized = staged(candidates.join(sizes, "component").select(F.col("node").alias("id"), "component", "count"), "sized")
    links = staged(_links(rows, _shared_tasks(sized), similarity), "links")
    classes = components(links)
    apart = _unjoined_tasks(sized, classes)
    if not apart.isEmpty():
        classes = components(links.union(_links(rows, apart, similarity)))
    classed = equal.join(classes, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias("member"), F.coalesce("component", "first").alias("class"))
    every = rows.select("id").distinct().join(classed, F.col("id") == F.col("member"), "left")
    class_id = F.coalesce("class", "id")
    return every.select(F.col("id").alias(key), class_id.alias("class_id"), (~(class_id < F.col("id")) | F.col("id").isNull()).alias("kept"))


def without_copies(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of near copies in ``docs``, all columns unchanged.

    Rows are compared as such, also if they repeat a key or have none. The one
    with the smallest key stays. Null texts and texts without a word all stay.
    """
    # Written once, as the numbers may differ each time they are drawn.
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")), "rows")
    fields = rows.select("row", F.col("doc")[key].alias("key"), F.col("doc")[text].alias("text"))
    classes = staged(near_copies(fields, similarity, "row", "text").select(F.col("row").alias("member"), "class_id"), "classes")
    shared = classes.groupBy("class_id").count().filter("count > 1").select("class_id")
    members = classes.join(shared, "class_id").join(fields.select("row", "key"), F.col("member") == F.col("row"))
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("key").isNull(), "key", "row"))["row"].alias("first"))
    copies = staged(members.join(first, "class_id").filter("row <> first").select(F.col("row").alias("copy")), "copies")
    # Only rows that may be copies are shuffled to be told apart.
    suspect = maybe_listed(copies)(F.col("row"))
    others = rows.filter(suspect).join(copies, F.col("row") == F.col("copy"), "left_anti")
    return rows.filter(~suspect).union(others).select("doc.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies(corpus_table(spark, base, "documents"))
