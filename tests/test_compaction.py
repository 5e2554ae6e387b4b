"""Compacted feed tables: nothing lost, no copies, one folder a day and feed, stops without harm."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import data_root
from oracle import compare
from orderpulse.plans import compaction as C
from orderpulse.sources.tables import LandingArea


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_summary_and_a_second_run(spark, name):
    base, out = os.path.join(data_root(), name), tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    _, _, problems = compare(C.landed_feed_compaction(spark, base, out), C.LANDED_FEED_COMPACTION_SQL, base)
    assert not problems, problems
    first = C.read_summary(spark, out)
    before = sorted(map(tuple, first.drop("n_copies").collect()))
    again = C.compact(spark, {s: C.read_compacted(spark, out, s) for s in C.SOURCES}, LandingArea(spark, base).sites(), out)
    assert sorted(map(tuple, again.drop("n_copies").collect())) == before
    assert again.where("n_copies > 0").count() == 0


def test_rows_are_unchanged_and_a_day_is_read_alone(spark, tiny_base):
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    C.landed_feed_compaction(spark, tiny_base, out)
    landed = LandingArea(spark, tiny_base).billing_feed()
    stored = C.read_compacted(spark, out, "billing_feed")
    assert stored.select(landed.columns).exceptAll(landed.distinct()).isEmpty()
    assert landed.distinct().exceptAll(stored.select(landed.columns)).isEmpty()
    day = stored.where("business_date = date'2026-02-10' and feed = 'TRF'")
    assert 0 < len(day.inputFiles()) and day.count() == landed.distinct().where("business_date = date'2026-02-10' and feed = 'TRF'").count()
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan and "Exchange" not in plan


def test_a_stop_leaves_the_previous_version(spark, tiny_base, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    C.landed_feed_compaction(spark, tiny_base, out)
    version, rows = C.version_in_use(spark, out), C.read_compacted(spark, out, "order_feed").count()

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(C, "summary", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        C.landed_feed_compaction(spark, tiny_base, out)
    assert C.version_in_use(spark, out) == version and C.read_compacted(spark, out, "order_feed").count() == rows
