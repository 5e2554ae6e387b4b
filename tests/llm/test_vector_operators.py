"""Vector operators and archives against plain versions of what they compute."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import vector_copies, vector_search, web_archives
from orderpulse.llm.components import components

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank int"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors of few dimensions, so that many are near, with repeated ones."""
    drawn = np.random.default_rng(5).normal(size=(300, 4)).astype(np.float32)
    drawn[50:60] = drawn[40]
    return drawn


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, 1, 0), (901, [1.0, None, 0.0, 0.0], 1, 0), (902, [float("nan")] * 4, 1, 0), (903, [], 1, 0), (904, [1.0] * 4, None, 0)]
    return spark.createDataFrame([*((i, v.tolist(), i % 2, 1) for i, v in enumerate(vectors)), *odd], SCHEMA)


def test_search_matches_all_pairs(table, vectors):
    whole = np.floor(np.vstack([vectors, np.ones((1, 4))]).astype(float) * 1024)
    ids = np.array([*range(300), 904])
    expected = []
    for q in range(0, 300, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        expected += [(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, vector_search.top_matches(table, F.col("id") % 100 == 0).collect())) == expected


@pytest.mark.parametrize("cell_rows", [4000, 20])
def test_vector_links_match_all_pairs(table, vectors, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_copies, "CELL_ROWS", cell_rows)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(300) % 2
    linked = (units @ units.T >= 0.93) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(linked, component, 999).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies.near_copies(table).collect()}
    assert found == {i: (linked[i].sum(), component[i]) for i in range(300)} | {i: (0, i) for i in range(900, 905)}


def test_unclustered_vectors_are_kept_once(spark, monkeypatch):
    """Without clusters every cell meets every other; copies of the vectors for each of them must not pile up."""
    drawn = np.random.default_rng(6).normal(size=(400, 32)).astype(np.float32)
    drawn[200:] = drawn[:200] + 0.01
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(drawn)], "vec_id bigint, embedding array<float>, label int")
    written = []

    def counted(df, job, staged=vector_copies.staged):
        written.append(staged(df, job))
        return written[-1]

    monkeypatch.setattr(vector_copies, "staged", counted)
    monkeypatch.setattr(vector_copies, "release", lambda table: None, raising=False)
    monkeypatch.setattr(vector_copies, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_copies, "BLOCK_VALUES", 500, raising=False)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies.near_copies(rows).collect()}
    assert found == {i: (1, i % 200) for i in range(400)}
    assert max(table.count() for table in written) <= 400


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert {r.component for r in components(links).collect()} == {0}
    assert components(links.limit(0)).count() == 0


def test_arc_versions_and_lengths(spark):
    # A made-up archive; the body holds what looks like the end of a record.
    body = b"HTTP/1.1 200 OK\r\n\r\nHello\n\r\n\r\nWARC/1.0\r\n"
    about = b"2 0 Archive\n\n"
    arc = (b"filedesc://a 0.0.0.0 2024 text/plain 200 - - 0 - %d\n" % len(about) + about
           + b"http://a/b c 1.2.3.4 20240102 text/html 200 - - 0 - %d\n" % len(body) + body + b"\n")
    (record,) = web_archives.arc_records("a", arc)
    assert (record["url"], record["captured"], record["payload"]) == ("http://a/b c", "2024-01-02T00:00:00Z", body[19:])
    with pytest.raises(ValueError, match="ends early"):
        list(web_archives.arc_records("a", arc[:-20]))
