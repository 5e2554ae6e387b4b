"""Exact nearest neighbours by pivot distances.

Distances from every vector to a set of pivots are computed once. For a query,
the largest difference between its and a candidate's distance to a pivot is a
lower bound of their own distance, and so gives the highest inner product the
two can have. Candidates are evaluated from the highest such bound on, until no
bound reaches the worst score kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table
from orderpulse.llm.vectors import matrix, one_per_id

SCALE = 1024
PIVOTS = 32
BLOCK_CANDIDATES = 16_384
BLOCK_QUERIES = 4_096
FIRST_EVALUATED = 256


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, pivots: int = PIVOTS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of the ``k`` highest inner products of each query, ties to the smaller id.

    All numbers are whole, held as doubles. A query never matches its own id.
    """
    chosen = rows[:: max(1, len(rows) // pivots)][:pivots]
    to_rows, to_queries = _distances(rows, chosen).T.copy(), _distances(queries, chosen)
    squares = (rows**2).sum(axis=1)
    found = []
    for query, own, to_pivots in zip(queries, query_ids, to_queries):
        nearest = np.abs(to_rows - to_pivots[:, None]).max(axis=0)
        # |q - x| >= nearest gives q.x <= (|q|^2 + |x|^2 - nearest^2) / 2; the slack covers rounding.
        square = query @ query
        bounds = (square + squares - nearest**2) / 2 + 1e-9 * (square + squares) + 1e-6
        bounds[ids == own] = -np.inf
        order = np.argsort(-bounds)
        order = order[: np.count_nonzero(bounds > -np.inf)]
        kept_ids, kept = ids[:0], rows[:0, 0]
        start, size = 0, FIRST_EVALUATED
        while start < len(order) and (len(kept) < k or bounds[order[start]] >= kept[-1]):
            next_ones = order[start : start + size]
            kept_ids = np.concatenate([kept_ids, ids[next_ones]])
            kept = np.concatenate([kept, rows[next_ones] @ query])
            best = np.lexsort((kept_ids, -kept))[:k]
            kept_ids, kept = kept_ids[best], kept[best]
            start, size = start + size, size * 2
        found.append((np.full(len(kept), own), kept_ids, kept))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_matches(
    rows: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best candidates of each query.

    Components are turned into ``floor(scale * x)`` and the score is their whole
    inner product. Queries are the rows with ``is_query``, a condition on the
    column ``id``; candidates are all rows of the same number of dimensions but
    the query itself. Rows with a null id, or a vector that is null, empty or
    holds null or non-finite components take no part.

    Blocks of queries meet blocks of candidates, each pair in a task of its own.
    """
    valid = one_per_id(rows, key, vector).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    count, asked = rows.count(), rows.select(rows[key].alias("id")).filter(is_query).count()
    row_blocks, query_blocks = count // BLOCK_CANDIDATES + 1, asked // BLOCK_QUERIES + 1

    def blocks(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows dealt to ``n`` blocks by their id and repeated for each of the other side's ``m`` blocks."""
        return table.select("id", "vector", F.size("vector").alias("dimensions"),
                            F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>")).alias(other))

    candidates = blocks(valid, "rows", row_blocks, "queries", query_blocks)
    queries = blocks(valid.filter(is_query), "queries", query_blocks, "rows", row_blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_arrays([pa.array([], pa.int64())] * 3, names=["query_id", key_out, "score"])
        asked_by, ids, scores = best_matches(
            matrix(left["vector"]), left["id"].to_numpy(), matrix(right["vector"]), right["id"].to_numpy(), k)
        return pa.table({"query_id": asked_by, key_out: ids, "score": scores.astype(np.int64)})

    key_out = "vec_id"
    by = ["dimensions", "rows", "queries"]
    found = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return top_matches(corpus_table(spark, base, "embeddings"), F.col("id") % 100 == 0)
