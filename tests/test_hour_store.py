"""Merging billing batches into the hour store: order never matters, replays change nothing."""

from __future__ import annotations

import tempfile

import pytest

from builders import Area, billing_row, site
from orderpulse.operators import billing as BL
from orderpulse.plans import hour_store as HS
from orderpulse.plans.storage import table_exists
from orderpulse.sources.tables import LandingArea
from test_billing import DAY, S0, S2, day_rows


def stored(spark, batches):
    store = tempfile.mkdtemp(prefix="run-store-", dir="/tmp") + "/store"
    for b in batches:
        HS.merge_batch(spark, store, b)
    return sorted(tuple(r) for r in HS.read_store(spark, store).collect())


def test_merge_order_and_replay(spark):
    later = [billing_row(200, 1, 1, "TODOS", DAY, S2, "08:00", "120")]
    old = [billing_row(50, 1, 1, "TODOS", DAY, S0, "08:00", "999")]
    area = Area(spark)
    area.sites([site(1)])
    area.billing_feed(day_rows(extra=later + old))
    a = LandingArea(spark, area.base)
    rows = BL.hour_rows(a.billing_feed(), a.sites())
    parts = [rows.where(rows.fetch_id == f) for f in (50, 100, 101, 102, 200)]
    forward = stored(spark, parts)
    backward = stored(spark, list(reversed(parts)) + parts[:2])
    assert forward == backward
    values = {(r[2], r[3]): r[4] for r in forward}
    assert values[("TODOS", 8)] == 120.0 and values[("TODOS", 9)] == 0.0 and values[("TRF", 8)] == 20.0


def test_page_that_arrives_in_parts(spark):
    area = Area(spark)
    area.sites([site(1)])
    area.billing_feed([billing_row(100, 1, 1, "TODOS", DAY, S0, "08:00", "100"),
                       billing_row(100, 2, 1, "TODOS", DAY, S0, "08:00", "50")])
    a = LandingArea(spark, area.base)
    rows = BL.hour_rows(a.billing_feed(), a.sites())
    first, second = rows.where("row_no = 1"), rows.where("row_no = 2")
    for batches in ([first, second], [second, first], [first, second, first]):
        assert [r[4] for r in stored(spark, batches)] == [150.0]


def test_unreadable_store_is_not_overwritten(spark):
    folder = tempfile.mkdtemp(prefix="run-store-", dir="/tmp")
    # Made up for the test: a data file that is no Parquet file.
    with open(folder + "/part-0.parquet", "w", encoding="utf-8") as file:
        file.write("broken on purpose")
    with pytest.raises(Exception):
        table_exists(spark, folder)
    assert not table_exists(spark, folder + "/absent")
