"""Which billing feeds of a round can be used, and the net sales that follow."""

from __future__ import annotations

import json
import tempfile

from builders import Area, request, site, ts

from orderpulse.plans.answer_report import billing_answer_report

ROUND = ts("2026-02-10 12:30")  # 09:30 in Sao Paulo


def hours(**values):
    return json.dumps([{"PERIODO": f"{h[1:]}:00", "FATURADOS": v} for h, v in values.items()])


def report(spark, answers):
    """The report and the unusable feeds of one round; ``answers`` are (feed, status, body) as made up for the test."""
    area, out = Area(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    area.sites([site(1)])
    area.fetch_log([request(i, 1, feed, ROUND, start_row=1 + 1000 * i, http_status=status) for i, (feed, status, _) in enumerate(answers)])
    area.feed_pages([(i, ROUND, body) for i, (_, _, body) in enumerate(answers) if body is not False])
    rows = billing_answer_report(spark, area.base, out).orderBy("hr").collect()
    return [tuple(r)[2:] for r in rows], {r.feed: r.reason for r in spark.read.parquet(f"{out}/unusable_feeds").collect()}


def test_all_feeds_fine(spark):
    total = json.dumps([{"PERIODO": "08:00", "FATURADOS": 5}, {"PERIODO": "08:30", "FATURADOS": "7"},
                        {"PERIODO": "09:00", "FATURADOS": "x"}, {"PERIODO": "10:00", "FATURADOS": 99}, {"PERIODO": "Total"}])
    rows, unusable = report(spark, [("TODOS", 200, total), ("TRF", 200, hours(h08=2, h07=1)), ("DIST", 200, hours(h09=4))])
    assert rows == [(8, 12, 2, 0, 10, 12, 2, 0, 10, True, True), (9, 0, 0, 4, -4, 12, 2, 4, 6, True, True)]
    assert unusable == {}


def test_a_failed_channel_counts_nothing_and_is_flagged(spark):
    rows, unusable = report(spark, [("TODOS", 200, hours(h08=5)), ("TRF", 200, hours(h08=2)), ("TRF", 500, False)])
    assert rows == [(8, 5, 0, 0, 5, 5, 0, 0, 5, False, False)]
    assert unusable == {"TRF": "http_500", "DIST": "not_requested"}


def test_a_failed_total_gives_no_rows(spark):
    rows, unusable = report(spark, [("TODOS", None, False), ("TRF", 200, hours(h08=2)), ("DIST", 200, "<html>")])
    assert rows == [] and unusable == {"TODOS": "timeout", "DIST": "not_json"}


def test_an_answer_without_the_period_key(spark):
    rows, unusable = report(spark, [("TODOS", 200, '[{"FATURADOS": 3}]'), ("TRF", 200, '[]'), ("DIST", 200, False)])
    assert rows == [] and unusable == {"TODOS": "missing_PERIODO", "TRF": "missing_PERIODO", "DIST": "no_answer"}


def test_a_null_period_is_a_key(spark):
    rows, unusable = report(spark, [("TODOS", 200, hours(h08=3)), ("TRF", 200, '[{"PERIODO": null}]'), ("DIST", 200, hours(h08=1))])
    assert rows == [(8, 3, 0, 1, 2, 3, 0, 1, 2, True, True)] and unusable == {}
