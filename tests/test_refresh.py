"""Refresh jobs: a rerun into the same folder rewrites the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from builders import FETCH_LOG_SCHEMA, ORDER_FEED_SCHEMA, order_row, request, ts
from orderpulse.plans import refresh as RF
from orderpulse.plans.backlog_reports import backlog_kpis, deadline_bucket_summary
from orderpulse.plans.billing_reports import intraday_hourly
from test_backlog import build_area

BACKLOG_TABLES = ("snapshots", "current_backlog", "open_orders", "backlog_cube", "kpis", "deadline_summary",
                  "order_crosstab", "piece_crosstab", "orders_by_item_type", "pieces_by_item_type",
                  "top_status_by_orders", "top_status_by_mean_pieces")


def snapshot(spark, out, names):
    return {n: sorted((tuple(r) for r in spark.read.parquet(os.path.join(out, n)).collect()), key=repr) for n in names}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backlog_refresh_is_idempotent(spark, tiny_base):
    out = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    kpis = rows(RF.order_backlog_refresh(spark, tiny_base, out=out))
    first = {name: rows(RF.published(spark, out, name)) for name in BACKLOG_TABLES}
    RF.order_backlog_refresh(spark, tiny_base, out=out)
    assert {name: rows(RF.published(spark, out, name)) for name in BACKLOG_TABLES} == first
    assert kpis == rows(backlog_kpis(spark, tiny_base))
    assert first["deadline_summary"] == rows(deadline_bucket_summary(spark, tiny_base))


def dispatch_everything(spark, area, site_id):
    """Land a newer snapshot of a site in which no order is open any more."""
    later = ts("2026-02-02 14:00")
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(area.base + "/fetch_log.parquet").collect()
    feed = spark.read.schema(ORDER_FEED_SCHEMA).parquet(area.base + "/order_feed.parquet").collect()
    area.fetch_log([*map(tuple, log), request(90, site_id, "PEDIDOS", later)])
    area.order_feed([*map(tuple, feed), order_row(90, 1, site_id, later, {"entrega": "1", "status": "CONFERENCIA OK"})])


def test_site_without_open_orders_loses_its_reports(spark):
    area = build_area(spark)
    out = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    RF.order_backlog_refresh(spark, area.base, out=out)
    sites = lambda: {r.site_id for r in RF.published(spark, out, "deadline_summary").collect()}
    assert sites() == {1, 2}
    dispatch_everything(spark, area, 2)
    kpis = {r.site_id: r for r in RF.order_backlog_refresh(spark, area.base, out=out).collect()}
    assert (kpis[2].open_orders, kpis[2].open_pieces, kpis[1].open_orders) == (0, 0, 2)
    assert sites() == {1}


def test_reports_stay_whole_when_a_run_stops(spark, monkeypatch):
    area = build_area(spark)
    out = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    RF.order_backlog_refresh(spark, area.base, out=out)
    before = {name: rows(RF.published(spark, out, name)) for name in ("kpis", "open_orders", "deadline_summary")}
    dispatch_everything(spark, area, 2)

    def stop(tables):
        raise RuntimeError("stopped")

    monkeypatch.setattr(RF, "write_all", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        RF.order_backlog_refresh(spark, area.base, out=out)
    assert {name: rows(RF.published(spark, out, name)) for name in before} == before


def test_billing_refresh_is_idempotent(spark, tiny_base):
    out = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    hourly = rows(RF.intraday_billing_refresh(spark, tiny_base, out=out))
    names = ("hourly", "day_totals", "coverage", "feed_audit")
    first = snapshot(spark, out, names)
    RF.intraday_billing_refresh(spark, tiny_base, out=out)
    assert snapshot(spark, out, names) == first
    assert hourly == rows(intraday_hourly(spark, tiny_base))


def test_billing_refresh_of_one_date_keeps_the_others(spark, tiny_base):
    import datetime as dt

    out = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    full = rows(RF.intraday_billing_refresh(spark, tiny_base, out=out))
    day = sorted({r[1] for r in full})[len({r[1] for r in full}) // 2]
    RF.intraday_billing_refresh(spark, tiny_base, out=out, start_date=day, end_date=day)
    assert rows(spark.read.parquet(os.path.join(out, "hourly")).select(*intraday_hourly(spark, tiny_base).columns)) == full
    only = rows(intraday_hourly(spark, tiny_base, start_date=day, end_date=day))
    assert only == [r for r in full if r[1] == day] and isinstance(day, dt.date)
