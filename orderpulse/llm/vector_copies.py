"""Near copies among vectors of one label: an exact range join in a metric space.

Unit vectors with a cosine of at least ``c`` are no further apart than
``sqrt(2 - 2c)``. Pivots cut each label into cells of the vectors nearest to
them. By the triangle inequality a vector can only have a partner in another
cell if it is about as near to that cell's pivot as to its own, so it meets the
vectors of such cells only.

Where vectors have no clusters, most cells have to meet. Cells are therefore as
large as a task can hold, and their pairs are compared in rounds, each of which
moves every vector about once: disk use grows with the vectors, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.components import components
from orderpulse.llm.tables import arrow_batches, corpus_table, release, staged
from orderpulse.llm.vectors import matrix, one_per_id

SIMILARITY = 0.93
CELL_ROWS = 20_000
MAX_PIVOTS = 4_096
# A cell with more vector components than this is split into blocks.
BLOCK_VALUES = 2_500_000
CHUNK_ROWS = 2_000


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of length 1."""
    vectors = matrix(column).astype(np.float64)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _pivots(rows: DataFrame, n_rows: int) -> dict[str, np.ndarray]:
    """Unit vectors of each group around which its cells lie; small groups may have none."""
    # The rows with the smallest hashed ids are taken, so groups get pivots by their size.
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(min(MAX_PIVOTS, n_rows // CELL_ROWS)).toArrow()
    groups = np.array(picked["group"].to_pylist(), dtype=object)
    return {g: _units(picked["vector"].take(pa.array(np.flatnonzero(groups == g)))) for g in set(groups)}


def _cells(
    batch: pa.RecordBatch, pivots: dict[str, np.ndarray], reach: float
) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each group in ``batch``: its rows, the cell of each, and a 0/1 matrix of the cells each may have partners in."""
    groups = batch.column("group").to_numpy(zero_copy_only=False)
    for group in np.unique(groups):
        own = np.flatnonzero(groups == group)
        pivot = pivots.get(group)
        if pivot is None:
            yield group, own, np.zeros(len(own), np.int64), np.ones((len(own), 1), bool)
            continue
        near = _units(batch.column("vector").take(pa.array(own))) @ pivot.T
        cell = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * pivot @ pivot.T, 0))[cell]
        # A partner x in the cell of p is at least as near to p as to this row's pivot q. As x and the
        # row are within reach, the row's products with q and p differ by at most reach * |p - q|.
        meets = near[np.arange(len(own)), cell][:, None] - near <= reach * apart + 1e-9
        meets[np.arange(len(own)), cell] = True
        yield group, own, cell, meets


def linked_groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a 0/1 matrix, the smallest id it is connected to through the matrix."""
    rows, columns = np.nonzero(linked)
    if not len(rows):
        return left, right
    by_column = np.argsort(columns, kind="stable")
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    column_starts = np.flatnonzero(np.diff(columns[by_column], prepend=-1))
    left, right = left.copy(), right.copy()
    while True:
        least = np.minimum.reduceat(right[columns], row_starts)
        left[rows[row_starts]] = np.minimum(left[rows[row_starts]], least)
        least = np.minimum.reduceat(left[rows[by_column]], column_starts)
        own = columns[by_column][column_starts]
        if (right[own] <= least).all():
            return left, right
        right[own] = np.minimum(right[own], least)


def _linked(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray | None:
    """Which unit vectors have a product of at least ``similarity``, or None if none do."""
    near = left.astype(np.float32) @ right.astype(np.float32).T
    # Single precision decides all but the products that its rounding could carry over the limit.
    doubt = (left.shape[1] + 2) * 2.0**-22
    if near.max() < similarity - doubt:
        return None
    linked = near >= similarity + doubt
    if np.count_nonzero(linked) < np.count_nonzero(near >= similarity - doubt):
        linked = left @ right.T >= similarity
    return linked


def _block_links(ids: np.ndarray, units: np.ndarray, first: np.ndarray | None, similarity: float) -> pa.Table:
    """`vector_links` between the rows marked in ``first`` and the others, or among all rows without it."""
    def chunks(of: np.ndarray) -> list[np.ndarray]:
        return [of[i:i + CHUNK_ROWS] for i in range(0, len(of), CHUNK_ROWS)]

    links, roots = np.zeros(len(ids), np.int64), ids.copy()
    joined = [np.empty((0, 2), np.int64)]
    if first is None:
        pairs = combinations_with_replacement(chunks(np.arange(len(ids))), 2)
    else:
        pairs = product(chunks(np.flatnonzero(first)), chunks(np.flatnonzero(~first)))
    for a, b in pairs:
        linked = _linked(units[a], units[b], similarity)
        if linked is None:
            continue
        if a is b:
            np.fill_diagonal(linked, True)
            links[a] += linked.sum(axis=1) - 1
        else:
            links[a] += linked.sum(axis=1)
            links[b] += linked.sum(axis=0)
        for at, root in zip((a, b), linked_groups(linked, roots[a], roots[b])):
            # A root that gives way to a smaller one stays connected to it.
            left = (roots[at] != root) & (roots[at] != ids[at])
            if left.any():
                joined.append(np.unique(np.stack([roots[at][left], root[left]], axis=1), axis=0))
            roots[at] = root
    some, joined = links > 0, np.concatenate(joined)
    return pa.table({
        "id": np.concatenate([ids[some], joined[:, 0]]),
        "links": np.concatenate([links[some], np.zeros(len(joined), np.int64)]),
        "root": np.concatenate([roots[some], joined[:, 1]]),
    })


def vector_links(rows: DataFrame, similarity: float) -> DataFrame:
    """``id``, ``links`` and ``root`` of vectors (``id``, ``group``, ``vector``, none of length 0) that have partners.

    An id may come several times: its links add up, and together the pairs of
    ``id`` and ``root`` connect what the links connect. Pairs are never listed:
    a group of many copies gives about as many rows as it has members.
    """
    reach = float(np.sqrt(2 - 2 * similarity))
    n_rows = rows.count()
    context = rows.sparkSession.sparkContext
    pivots = context.broadcast(_pivots(rows, n_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_batches(batch, 1_000):
                for group, own, cell, meets in _cells(part, pivots.value, reach):
                    n_cells = meets.shape[1]
                    values = np.bincount(cell, minlength=n_cells) * len(part.column("vector")[int(own[0])])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([group] * n_cells), pa.array(np.arange(n_cells)), pa.array(values), pa.array(meets.sum(axis=0))],
                        names=["group", "cell", "n_values", "n_met"])

    sizes = rows.mapInArrow(count, "group string, cell bigint, n_values bigint, n_met bigint").groupBy("group", "cell").agg(
        F.greatest(F.ceil(F.sum("n_values") / BLOCK_VALUES), F.lit(1)).alias("blocks"), F.sum("n_met").alias("n_met"))
    sizes = staged(sizes, "cells")
    split = context.broadcast({(r["group"], r["cell"]): r["blocks"] for r in sizes.where("blocks > 1").collect()})
    moved = sizes.agg(F.sum(F.col("n_met") * F.col("blocks"))).first()[0] or 0
    rounds = max(1, -(-moved // max(1, n_rows)))

    def meetings(turn: int) -> DataFrame:
        """Each row once for each pair of blocks it takes part in this turn."""
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in arrow_batches(batch, 1_000):
                    ids = part.column("id").to_numpy()
                    for group, own, cell, meets in _cells(part, pivots.value, reach):
                        blocks = np.array([split.value.get((group, c), 1) for c in range(meets.shape[1])])
                        mixed = (ids[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                        home = (np.cumsum(blocks) - blocks)[cell] + mixed % blocks[cell]
                        row, other = np.nonzero(np.repeat(meets, blocks, axis=1))
                        low, high = np.minimum(home[row], other), np.maximum(home[row], other)
                        now = (low + high) % rounds == turn
                        taken = part.take(pa.array(own[row[now]]))
                        yield pa.RecordBatch.from_arrays(
                            [*taken.columns, pa.array(low[now]), pa.array(high[now]), pa.array((home[row] == low)[now])],
                            names=[*taken.schema.names, "low", "high", "first"])

        vector = rows.schema["vector"].dataType.simpleString()
        return rows.select("id", "group", "vector").mapInArrow(
            send, f"id bigint, group string, vector {vector}, low bigint, high bigint, first boolean")

    def join(block: pa.Table) -> pa.Table:
        first = None if block["low"][0] == block["high"][0] else block["first"].to_numpy()
        return _block_links(block["id"].to_numpy(), _units(block["vector"]), first, similarity)

    found = [staged(meetings(turn).groupBy("group", "low", "high").applyInArrow(join, "id bigint, links bigint, root bigint"), "links")
             for turn in range(rounds)]
    return reduce(DataFrame.unionAll, found)


def near_copies(
    rows: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``similarity``. ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the vector that has it. Vectors without a label, of
    length zero, null, empty or with null or non-finite components have no
    links. Vectors of different dimensions are never compared. Rows that repeat
    an id count once; rows without an id are returned as unlinked.
    """
    valid = one_per_id(rows.filter(rows[label].isNotNull()), key, vector, label)
    # Vectors that came in single precision are moved and kept in it.
    kind = "array<float>" if rows.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    units = staged(valid.filter(F.exists("vector", lambda x: x * x > 0)).select(
        "id", F.concat_ws(":", F.size("vector"), F.col(label).cast("string")).alias("group"),
        F.col("vector").cast(kind).alias("vector")), "vectors")
    links = vector_links(units, similarity)
    release(units)
    found = links.groupBy("id").agg(F.sum("links").alias("links")).join(
        components(links.select("id", "root")), F.col("id") == F.col("node"), "left")
    ids = rows.select(rows[key].alias("vec_id")).distinct()
    component = F.coalesce("component", "vec_id")
    return ids.join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_copies(corpus_table(spark, base, "embeddings"))
