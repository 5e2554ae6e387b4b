"""Hard negatives for contrastive training, found through one-bit codes.

Every vector is rotated and stored as the signs of its components, with its
alignment to that code and the length of what the code leaves over. For an
anchor, popcounts give its product with a code. Times the alignment this
estimates the inner product, and by Cauchy-Schwarz the error is at most the
product of both remainders. Only rows whose interval can still win are scored,
in whole numbers.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import arrow_batches, staged
from orderpulse.llm.vectors import matrix, one_per_id

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these percentages of its positive.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
# Rows and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4_096
# An anchor's components are rounded to this many bits for the popcounts.
ANCHOR_BITS = 4
FIRST_SCORED = 64

CODED = "id bigint, label string, vector array<bigint>, code binary, aligned double, remainder double"


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of the rotated vectors packed in 64-bit words, their alignment with these signs, and the remainder's length."""
    rotated = vectors @ rotation(vectors.shape[1])
    aligned = np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])
    remainder = np.sqrt(np.maximum((rotated**2).sum(axis=1) - aligned**2, 0))
    return _packed(rotated > 0), aligned, remainder


def _packed(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


class Block:
    """Coded vectors that anchors are compared with."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        named = table["label"].combine_chunks().dictionary_encode()
        self._labels = {label: code for code, label in enumerate(named.dictionary.to_pylist())}
        self._label = named.indices.to_numpy()
        self._vectors = matrix(table["vector"])
        self._codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self._set_bits = np.bitwise_count(self._codes).sum(axis=1, dtype=np.int64)
        self._aligned, self._remainder = table["aligned"].to_numpy(), table["remainder"].to_numpy()

    def with_label(self, label: str, own: int) -> np.ndarray:
        """The rows of this label but that of id ``own``."""
        return np.flatnonzero((self._label == self._labels.get(label, -1)) & (self.ids != own))

    def without_label(self, label: str) -> np.ndarray:
        return np.flatnonzero(self._label != self._labels.get(label, -1))

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers that the inner product of ``anchor`` with each row is not below and not above."""
        dimensions = len(anchor)
        rotated = anchor @ rotation(dimensions)
        floor = rotated.min()
        step = (rotated.max() - floor) / (2**ANCHOR_BITS - 1) or 1.0
        levels = np.rint((rotated - floor) / step).astype(np.int64)
        rounded = floor + step * levels
        off = np.sqrt(((rotated - rounded) ** 2).sum())
        counted = np.zeros(len(self.ids), np.int64)
        for bit in range(ANCHOR_BITS):
            plane = _packed((levels >> bit & 1).astype(bool)[None])
            counted += np.bitwise_count(self._codes & plane).sum(axis=1, dtype=np.int64) << bit
        # The code's components are +-1 / sqrt(dimensions).
        product = (2 * (floor * self._set_bits + step * counted) - rounded.sum()) / np.sqrt(dimensions)
        square = anchor @ anchor
        across = np.sqrt(np.maximum(square - np.maximum(np.abs(product) - off, 0) ** 2, 0))
        estimate = self._aligned * product
        error = self._aligned * off + self._remainder * across
        error += 1e-9 * np.sqrt(square) * (self._aligned + self._remainder) + 1e-6  # for rounding
        return estimate - error, estimate + error

    def first(self, anchor: np.ndarray, among: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int,
              low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest scores from ``low`` to ``high`` in the rows ``among``, ties to smaller ids."""
        open_rows = among[(upper[among] >= low) & (lower[among] <= high)]
        # A few promising rows show what the others have to reach.
        if len(open_rows) > FIRST_SCORED:
            middle = np.minimum(lower[open_rows] + upper[open_rows], 2 * high)
            split = np.argpartition(-middle, FIRST_SCORED)
            rows, rest = open_rows[split[:FIRST_SCORED]], open_rows[split[FIRST_SCORED:]]
        else:
            rows, rest = open_rows, open_rows[:0]
        scores = self._vectors[rows] @ anchor
        reached = np.sort(scores[(scores >= low) & (scores <= high)])[::-1]
        if len(reached) >= k:
            rest = rest[upper[rest] >= reached[k - 1]]
        rows = np.concatenate([rows, rest])
        scores = np.concatenate([scores, self._vectors[rest] @ anchor])
        within = np.flatnonzero((scores >= low) & (scores <= high))
        best = within[np.lexsort((self.ids[rows[within]], -scores[within]))[:k]]
        return self.ids[rows[best]], scores[best]


def coded_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` (``id``, ``label``, ``vector`` of whole numbers) with their one-bit codes."""

    def encode(batches):
        for batch in batches:
            for part in arrow_batches(batch, 4_096):
                sizes = np.diff(part.column("vector").offsets.to_numpy())
                for size in np.unique(sizes):
                    same = part.take(pa.array(np.flatnonzero(sizes == size)))
                    codes, aligned, remainder = one_bit_codes(matrix(same.column("vector")).astype(float))
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(aligned), pa.array(remainder)],
                        names=["id", "label", "vector", "code", "aligned", "remainder"])

    return rows.select("id", "label", "vector").mapInArrow(encode, CODED)


def _met(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, search, found: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every block of rows, each pair in a task of its own."""
    row_blocks, anchor_blocks = n_rows // BLOCK_ROWS + 1, n_anchors // BLOCK_ANCHORS + 1

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return table.select("*", F.size("vector").alias("dimensions"), F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>")).alias(other))

    by = ["dimensions", "row_block", "anchor_block"]
    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    right = right.toDF(*right.columns)  # columns of its own, to tell the two sides apart
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(search, found)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """A table of whole numbers from groups of (fixed values, column, column)."""
    columns = [np.concatenate([np.broadcast_to(r[i], len(r[-1])) for r in rows]) if rows else np.zeros(0, np.int64)
               for i in range(len(schema))]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)


def _schema(*names: str) -> tuple[pa.Schema, str]:
    return pa.schema([(n, pa.int64()) for n in names]), ", ".join(f"{n} bigint" for n in names)


def _first_in(found: DataFrame, k: int, score: str, *keys: str) -> DataFrame:
    """``found`` with the ``rank`` of each row within the leading keys, up to ``k``; the last key breaks ties."""
    best = Window.partitionBy(*keys[:-1]).orderBy(F.desc(score), keys[-1])
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LOWEST_PERCENT, HIGHEST_PERCENT), scale: int = SCALE,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Components are turned into ``floor(scale * x)``; a score is the whole inner
    product with the anchor. Anchors are the rows with ``is_anchor``, a
    condition on the column ``id``. The positives of an anchor are its highest
    rows of the same label. For each, the highest rows of other labels that
    score within ``percent`` of it are returned: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Ties
    go to the smaller id.

    Rows with a null id, a null label or a vector that is null, empty or holds
    null or non-finite components take no part. Of rows that repeat an id, one
    counts. Only vectors of the same number of dimensions are compared. Scores
    must stay below 2**63. An anchor alone in its label gives no rows, as does
    an empty table.
    """
    labelled = rows.select(rows[key].alias("id"), rows[vector].alias("vector"), rows[label].cast("string").alias("label"))
    valid = one_per_id(labelled.filter("label is not null"), "id", "vector", "label")
    whole = valid.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("bigint")))
    coded = staged(coded_vectors(whole), "coded-vectors")
    anchors = coded.filter(is_anchor).select("id", "label", "vector")
    sizes = anchors.count(), coded.count()

    schema, ddl = _schema("anchor_id", "positive_id", "positive_score")

    def find_positives(asked: pa.Table, table: pa.Table) -> pa.Table:
        found, block = [], Block(table) if table.num_rows and asked.num_rows else None
        for own, name, anchor in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"])) if block else ():
            lower, upper = block.intervals(anchor)
            found.append((own, *block.first(anchor, block.with_label(name, own), lower, upper, positives)))
        return _table(found, schema)

    near = _met(anchors, coded, *sizes, find_positives, ddl)
    near = staged(_first_in(near, positives, "positive_score", "anchor_id", "positive_id").drop("rank"), "positives")
    goals = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("goals"))
    asking = anchors.join(goals, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.col("goals.positive_id").alias("positive"), F.col("goals.positive_score").alias("score"))

    schema2, ddl2 = _schema("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    def find_negatives(asked: pa.Table, table: pa.Table) -> pa.Table:
        found, block = [], Block(table) if table.num_rows and asked.num_rows else None
        columns = (asked[c].to_pylist() for c in ("id", "label", "positive", "score"))
        for own, name, ids, scores, anchor in zip(*columns, matrix(asked["vector"])) if block else ():
            lower, upper = block.intervals(anchor)
            others = block.without_label(name)
            for positive, score in zip(ids, scores):
                # Whole numbers n with percent[0] * score <= 100 * n <= percent[1] * score.
                low, high = -(-percent[0] * score // 100), percent[1] * score // 100
                if low <= high:
                    found.append((own, positive, score, *block.first(anchor, others, lower, upper, negatives, low, high)))
        return _table(found, schema2)

    hard = _met(asking, coded, *sizes, find_negatives, ddl2)
    return _first_in(hard, negatives, "negative_score", "anchor_id", "positive_id", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
