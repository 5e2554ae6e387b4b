"""Listings collected page by page: short pages, failures, restarts and pages read once."""

from __future__ import annotations

import os
import tempfile

from builders import FETCH_LOG_SCHEMA, Area, order_row, request, site, ts
from conftest import data_root
from oracle import compare
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming import collection_stream as C

T = [ts(f"2026-02-10 {h:02}:00") for h in range(8, 14)]


def page(fetch_id, snapshot, rows):
    return [order_row(fetch_id, n, 1, snapshot, {"entrega": str(fetch_id * 10 + n)}) for n in range(1, rows + 1)]


def test_hand_worked_listings_in_two_batches(spark):
    area = Area(spark)
    area.sites([site(1)])

    def ask(fetch_id, snapshot, start, status=200):
        return request(fetch_id, 1, "PEDIDOS", snapshot, start_row=start, page_size=2, http_status=status)

    # Made-up requests: two pages and a short one; a full page before an empty one; a failure, tried again later; no first page.
    first = [ask(1, T[0], 1), ask(2, T[0], 3), ask(4, T[1], 1), ask(5, T[1], 3), ask(6, T[2], 1), ask(7, T[2], 3, 500), ask(9, T[3], 3)]
    second = [ask(3, T[0], 5), ask(8, T[2], 3), ask(10, T[4], 1)]
    area.order_feed([r for f, t, n in ((1, 0, 2), (2, 0, 2), (3, 0, 1), (4, 1, 2), (6, 2, 2), (8, 2, 1), (9, 3, 1)) for r in page(f, T[t], n)] * 2)
    out, landing = tempfile.mkdtemp(prefix="run-out-", dir="/tmp"), LandingArea(spark, area.base)

    def run(rows, number):
        C.apply_batch(spark, spark.createDataFrame(rows, FETCH_LOG_SCHEMA), number, landing, out)
        return [tuple(r)[3:] for r in C.collected_listings(spark, out).orderBy("snapshot_ts").collect()]

    assert run(first, 0) == [(2, 4, False, 5), (1, 2, True, None), (1, 2, False, 3), (0, 0, False, 1)]
    done = [(3, 5, True, None), (1, 2, True, None), (2, 3, True, None), (0, 0, False, 1), (0, 0, False, 1)]
    assert run(second, 1) == done
    assert run(second, 1) == done  # a batch that runs again
    landed = spark.read.parquet(f"{out}/order_rows")
    assert landed.count() == landed.select("fetch_id", "row_no").distinct().count() == 10
    # The second batch read only pages that the first had not.
    assert {r.fetch_id for r in landed.where("batch_id = 1").collect()} == {3, 8}


def test_equals_reference_sql(spark):
    for name in ("sf0.001", "odd"):
        base = os.path.join(data_root(), name)
        _, _, problems = compare(C.stream_feed_collection(spark, base), C.FEED_COLLECTION_SQL, base)
        assert not problems, problems
