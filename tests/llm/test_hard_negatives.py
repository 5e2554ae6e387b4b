"""Hard negatives against scoring all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import hard_negatives as H

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def plain_negatives(rows, is_anchor):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for own in filter(is_anchor, whole):
        label, anchor = whole[own]
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, other) for i, (other, v) in whole.items()
                        if i != own and len(v) == len(anchor))
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found |= {(own, positive_id, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fitting[:10], 1)}
    return found


@pytest.fixture
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 24))
    rows = [(i, int(i % 3 if i % 2 else 0), (centres[i % 6] + rng.standard_normal(24)).tolist()) for i in range(900)]
    # Ties and copies, a vector of zeros, other dimensions and rows that take no part.
    rows += [(1000 + i, i % 2, [0.5] * 24) for i in range(40)] + [(2000, 1, [0.0] * 24)]
    rows += [(3000 + i, i % 2, [1.0, i / 10]) for i in range(30)] + [(4000, 9, [1.0] * 24)]
    return rows + [(5000, None, [1.0] * 24), (5010, 1, None), (5020, 1, [math.nan] * 24), (5030, 1, [None] + [1.0] * 23),
                   (5040, 1, []), (None, 1, [1.0] * 24), (5050, 0, [math.inf] + [1.0] * 23)]


def test_equals_scoring_all_rows(spark, vectors, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 300)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 40)
    rows = spark.createDataFrame(vectors, SCHEMA).withColumn("id", F.lit("x")).withColumn("code", F.lit(1))
    got = {tuple(r) for r in H.hard_negatives(rows, F.col("id") % 10 == 0).collect()}
    assert got == plain_negatives(vectors, lambda i: i % 10 == 0)


def test_repeated_rows_count_once(spark, vectors):
    rows = spark.createDataFrame(vectors[:200] * 2, SCHEMA)
    got = [tuple(r) for r in H.hard_negatives(rows, F.col("id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(vectors[:200], lambda i: i % 50 == 0)


def test_intervals_hold_every_score(vectors):
    import pyarrow as pa
    whole = np.floor(256 * np.array([v for _, _, v in vectors[:900]])).astype(np.int64)
    codes, aligned, remainder = H.one_bit_codes(whole.astype(float))
    block = H.Block(pa.table({
        "id": np.arange(900), "label": ["a"] * 900, "vector": list(whole), "code": [c.tobytes() for c in codes],
        "aligned": aligned, "remainder": remainder}))
    for anchor in whole[:50]:
        lower, upper = block.intervals(anchor)
        assert (lower <= whole @ anchor).all() and (whole @ anchor <= upper).all()
        assert (upper - lower).mean() < 2 * np.linalg.norm(anchor) * np.linalg.norm(whole, axis=1).mean()


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
