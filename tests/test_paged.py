"""The paged reader requests every page in parallel and lists all rows in order."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from orderpulse.sources import paged


def test_every_page_is_read(spark):
    folder = tempfile.mkdtemp(prefix="run-pages-", dir="/tmp")
    # Made-up answers of three pages of two rows; the fourth page is missing.
    for start in (1, 3, 5):
        rows = [{"ENTREGA": str(start + i), "QT_PECAS": i + 1, "STATUS": "FIM DE PICKING"} for i in range(2)]
        with open(os.path.join(folder, f"{start}.json"), "w", encoding="utf-8") as f:
            json.dump(rows, f)
    fetcher = "orderpulse.sources.paged:fetch_from_folder"
    listing = paged.paged_order_listing(spark, fetcher, pages=4, page_size=2, folder=folder)
    got = [(r.position, r.entrega, r.qt_pecas) for r in listing.orderBy("position").collect()]
    assert got == [(1, "1", "1"), (2, "2", "2"), (3, "3", "1"), (4, "4", "2"), (5, "5", "1"), (6, "6", "2")]
    assert [tuple(r) for r in paged.invalid_pages(spark, fetcher, 4, 2, folder=folder).collect()] == [(7, "no_body")]
    with pytest.raises(Exception, match="the last of 3 pages is full"):
        paged.paged_order_listing(spark, fetcher, pages=3, page_size=2, folder=folder).collect()
    assert paged.read_pages(spark, fetcher, 4, 2, folder=folder).rdd.getNumPartitions() == 4
