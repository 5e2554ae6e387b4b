"""Outages, pace, outlook, scorecard and change log on hand-worked snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from builders import FEED_PAGES_SCHEMA, Area, billing_row, order_row, request, site, ts
from pyspark.sql import functions as F
from orderpulse.plans import audit_reports as AR
from orderpulse.plans import capacity as CA
from orderpulse.plans import scorecard as SC
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming import landing_stream as LS
from test_deliveries import OPEN, SHIPPED, TIMES, landed

NAIVE = [t.replace(tzinfo=None) for t in TIMES]
DAY = dt.date(2026, 2, 10)


def test_outages_are_runs_of_failed_rounds(spark):
    area = Area(spark)
    ok, bad = {"http_status": 200}, {"http_status": 503}
    area.fetch_log([
        # Orders: the second page fails twice in a row, works, and then the feed stays down.
        request(1, 1, "PEDIDOS", TIMES[0], **ok), request(2, 1, "PEDIDOS", TIMES[0], start_row=5001, http_status=None),
        request(3, 1, "PEDIDOS", TIMES[1], **bad), request(4, 1, "PEDIDOS", TIMES[2], **ok), request(5, 1, "PEDIDOS", TIMES[3], **bad),
        # A successful answer without rows is a failure; another feed has outages of its own.
        request(6, 1, "TRF", TIMES[0], **ok), request(7, 1, "TRF", TIMES[4], **ok), request(8, 2, "TRF", TIMES[1], **ok),
    ])
    area.order_feed([order_row(i, 1, 1, t, {}) for i, t in ((1, TIMES[0]), (4, TIMES[2]))])
    area.billing_feed([billing_row(7, 1, 1, "TRF", DAY, TIMES[4], "10:00", "1"), billing_row(8, 1, 2, "TRF", DAY, TIMES[1], "10:00", "1")])
    assert {tuple(r) for r in AR.feed_outages(spark, area.base).collect()} == {
        (1, "PEDIDOS", NAIVE[0], NAIVE[2], 2, "timeout"), (1, "PEDIDOS", NAIVE[3], None, 1, "http_503"), (1, "TRF", NAIVE[0], NAIVE[4], 1, "empty")}


def test_a_stored_answer_without_a_body_delivered_nothing(spark):
    area = Area(spark)
    area.fetch_log([request(1, 1, "PEDIDOS", TIMES[0])])
    area.order_feed([order_row(1, 1, 1, TIMES[0], {})])
    area.feed_pages([(1, TIMES[0], None)])
    assert tuple(AR.feed_audit(spark, area.base).first())[-3:] == (False, 0, "empty")


def test_pace_counts_every_leaving(spark):
    a, b = ("A", OPEN, None), ("B", OPEN, None)
    # A leaves, comes back and leaves again; B is shipped, which is no longer open.
    base = landed(spark, [[a, b], [b], [a, ("B", SHIPPED, None)], []])
    assert {tuple(r) for r in CA.backlog_throughput(spark, base).collect()} == {
        (1, h, 1, 1, 2.0, 0.5) for h in (12, 14, 16)}


def test_outlook_compares_what_is_due_with_the_pace(spark):
    due = [("late", "09/02/2026 10:00"), ("today", "10/02/2026 10:00"), ("x", "10/02/2026 23:00"), ("x", "11/02/2026 08:00"), ("none", None)]
    now = [(name, OPEN, text) for name, text in due]
    rows = {r.due_date: r for r in CA.deadline_capacity_outlook(spark, landed(spark, [[("gone", OPEN, None)], now])).collect()}
    # One delivery left in the two hours until 12:00, so twelve more hours clear six.
    assert [tuple(r)[3:] for _, r in sorted(rows.items())] == [(1, 1, 0.0, 0.5, 0.0, 1.0), (2, 3, 12.0, 0.5, 6.0, 0.0)]
    alone = CA.deadline_capacity_outlook(spark, landed(spark, [now])).where("n_due = 2").first()
    assert tuple(alone)[3:] == (2, 3, 14.0, None, None, None)


def test_scorecard_has_days_on_which_only_one_feed_worked(spark):
    area = Area(spark)
    days = [ts("2026-02-10 12:00"), ts("2026-02-11 12:00"), ts("2026-02-12 12:00")]
    area.sites([site(1, "UTC")])
    area.fetch_log([request(1, 1, "PEDIDOS", days[0]), request(2, 1, "TODOS", days[1]), request(3, 1, "TRF", days[1], http_status=500),
                    request(4, 1, "PEDIDOS", days[2], http_status=None)])
    area.order_feed([order_row(1, n, 1, days[0], {"entrega": str(n), "status": OPEN, "qt_pecas": "3"}) for n in (1, 2)])
    area.billing_feed([billing_row(2, 1, 1, "TODOS", DAY + dt.timedelta(1), days[1], "09:00", "70")])
    rows = sorted(map(tuple, SC.site_daily_scorecard(spark, area.base).collect()))
    assert rows == [
        (1, DAY, 2, 6.0, 2, 0, None, None, 1, 0),
        (1, DAY + dt.timedelta(1), None, None, None, None, 70.0, 70.0, 2, 1),
        (1, DAY + dt.timedelta(2), None, None, None, None, None, None, 1, 1)]


def test_full_last_pages_are_reported(spark):
    area = Area(spark)
    area.fetch_log([request(1, 1, "TRF", TIMES[0], page_size=2), request(2, 1, "TRF", TIMES[0], start_row=3, page_size=2),
                    request(3, 1, "DIST", TIMES[0], page_size=2)])
    area.billing_feed([billing_row(i, n, 1, feed, DAY, TIMES[0], f"0{n}:00", "1")
                       for i, n, feed in ((1, 1, "TRF"), (1, 2, "TRF"), (2, 1, "TRF"), (2, 1, "TRF"), (3, 1, "DIST"), (3, 2, "DIST"))])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = AR.paged_billing_scan(spark, area.base, out).collect()
    assert sorted((r.feed, r.position) for r in rows) == [("DIST", 1), ("DIST", 2), ("TRF", 1), ("TRF", 2), ("TRF", 3)]
    assert [(r.feed, r.n_rows) for r in spark.read.parquet(out + "/unfinished_listings").collect()] == [("DIST", 2)]


def test_billing_answers_land_once_over_days_and_restarts(spark):
    area = Area(spark)
    times = [ts("2026-02-05 23:30"), ts("2026-02-06 00:30"), ts("2026-02-06 12:00")]
    area.fetch_log([request(i, 1, feed, t) for i, (feed, t) in enumerate(zip(("TODOS", "TRF", "DIST"), times))] + [request(3, 1, "PEDIDOS", times[0])])
    fetch_log, sites = LandingArea(spark, area.base).fetch_log(), LandingArea(spark, area.base).sites()
    # Made-up answers, one of them broken; the first arrives again in later files.
    bodies = ['[{"PERIODO":"20:00","FATURADOS":7},{"PERIODO":"19:00"}]', '[{"PERIODO":"21:00","FATURADOS":"1.234"}]', '[{"PERIODO"', '[{"ENTREGA":"1"}]']
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(*ids):
        rows = [(i, times[0], bodies[i]) for i in ids]
        spark.createDataFrame(rows, FEED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(FEED_PAGES_SCHEMA).parquet(folder)
        LS.start_billing_landing_stream(spark, stream, fetch_log, sites, out, out + "/_ck", {"availableNow": True}).awaitTermination()
        rows = spark.read.parquet(out + "/rows").select("fetch_id", "row_no", "business_date", "periodo", "faturados")
        return sorted(map(tuple, rows.collect())), spark.read.parquet(out + "/quarantine").count()

    # The site is three hours behind UTC, so all rows belong to one business date.
    day = dt.date(2026, 2, 5)
    first = [(0, 1, day, "20:00", "7"), (0, 2, day, "19:00", None)]
    assert land(0, 0, 2, 3) == (first, 1)
    assert land(1, 2, 0) == land(0, 2) == ([*first, (1, 1, day, "21:00", "1.234")], 1)
