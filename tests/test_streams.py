"""Streams over files landing in several parts, with a stop and restart in between."""

from __future__ import annotations

import os
import tempfile

from builders import BILLING_FEED_SCHEMA, FETCH_LOG_SCHEMA, ORDER_FEED_SCHEMA, billing_row, ts
from orderpulse.plans import backlog_reports as BR
from orderpulse.plans import billing_reports as BI
from orderpulse.plans.refresh import published
from orderpulse.streaming import audit_stream as AS
from orderpulse.streaming import backlog_stream as BS
from orderpulse.streaming import billing_stream as BIS
from test_backlog import build_area
from test_billing import DAY, S0, S2, area_with, day_rows
from test_refresh import dispatch_everything


def land_in_parts(spark, df, folder, key, groups):
    """Write ``df`` as one file per group of ``key`` values, in the given order."""
    os.makedirs(folder, exist_ok=True)
    for values in groups:
        part = df.where(df[key].isin(values))
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_backlog_stream_matches_batch_after_restart(spark):
    area = build_area(spark)
    feed = spark.read.schema(ORDER_FEED_SCHEMA).parquet(area.base + "/order_feed.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/order_feed"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    land_in_parts(spark, feed, src, "fetch_id", [[20], [10], [30]])
    fetch_log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(area.base + "/fetch_log.parquet")
    stages = spark.read.parquet(area.base + "/status_stages.parquet")

    def run():
        stream = spark.readStream.schema(ORDER_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        q = BS.start_backlog_stream(spark, stream, fetch_log, stages, out, out + "/_ck", {"availableNow": True})
        q.awaitTermination()

    run()
    land_in_parts(spark, feed, src, "fetch_id", [[11], [5, 40], [30]])
    run()
    got = sorted(tuple(r) for r in published(spark, out, "kpis").select(*BR.KPI_COLUMNS).collect())
    want = sorted(tuple(r) for r in BR.backlog_kpis(spark, area.base).collect())
    assert got == want


def test_billing_stream_handles_restatement_and_late_pages(spark):
    later = [billing_row(200, 1, 1, "TODOS", DAY, S2, "08:00", "120")]
    old = [billing_row(50, 1, 1, "TODOS", DAY, S0, "08:00", "999", landed=ts("2026-02-03 09:00"))]
    area = area_with(spark, day_rows(extra=later + old))
    feed = spark.read.schema(BILLING_FEED_SCHEMA).parquet(area.base + "/billing_feed.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/billing_feed"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    sites = spark.read.parquet(area.base + "/sites.parquet")

    def run():
        stream = spark.readStream.schema(BILLING_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        BIS.start_billing_stream(spark, stream, sites, out, out + "/_ck", {"availableNow": True}).awaitTermination()

    land_in_parts(spark, feed, src, "fetch_id", [[100], [101]])
    run()
    partial = {r.hr: r.cum_net for r in spark.read.parquet(out + "/hourly").collect()}
    assert partial == {8: 80.0, 9: 65.0, 10: 115.0}
    land_in_parts(spark, feed, src, "fetch_id", [[102], [200], [50], [100]])
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out + "/hourly").select(*BI.REFRESH_COLUMNS).collect())
    want = sorted(tuple(r) for r in BI.intraday_hourly(spark, area.base).collect())
    assert got == want


def test_audit_stream_counts_every_request(spark, small_base):
    log = spark.read.parquet(small_base + "/fetch_log.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/fetch_log"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    feeds = [r.feed for r in log.select("feed").distinct().collect()]
    land_in_parts(spark, log, src, "feed", [[f] for f in feeds])
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(src)
    AS.start_audit_stream(spark, stream, out, out + "/_ck", {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out + "/feed_hours")
    assert got.groupBy().sum("n_requests").first()[0] == log.count()
    want = sorted(tuple(r) for r in AS.hourly_request_counts(log).collect())
    assert sorted(tuple(r) for r in got.select(*AS.AUDIT_COLUMNS).collect()) == want


def replay_last_batch(checkpoint: str) -> int:
    """Forget that the last micro-batch committed, as after a crash before its commit.

    The checkpoint folder was made by this test; on restart Spark runs that
    batch again from its recorded offsets.
    """
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_change_nothing(spark):
    later = [billing_row(200, 1, 1, "TODOS", DAY, S2, "08:00", "120")]
    area = area_with(spark, day_rows(extra=later))
    feed = spark.read.schema(BILLING_FEED_SCHEMA).parquet(area.base + "/billing_feed.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/billing_feed"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    sites = spark.read.parquet(area.base + "/sites.parquet")
    land_in_parts(spark, feed, src, "fetch_id", [[100], [101], [102], [200]])

    def run():
        stream = spark.readStream.schema(BILLING_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        BIS.start_billing_stream(spark, stream, sites, out, out + "/_ck", {"availableNow": True}).awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(out + "/hourly").select(*BI.REFRESH_COLUMNS).collect())

    first = run()
    assert replay_last_batch(out + "/_ck") == 3
    assert run() == first == sorted(tuple(r) for r in BI.intraday_hourly(spark, area.base).collect())


def test_backlog_stream_forgets_orders_that_are_no_longer_open(spark):
    area = build_area(spark)
    dispatch_everything(spark, area, 2)
    feed = spark.read.schema(ORDER_FEED_SCHEMA).parquet(area.base + "/order_feed.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/order_feed"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    land_in_parts(spark, feed, src, "fetch_id", [[30], [90]])
    stream = spark.readStream.schema(ORDER_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    fetch_log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(area.base + "/fetch_log.parquet")
    stages = spark.read.parquet(area.base + "/status_stages.parquet")
    BS.start_backlog_stream(spark, stream, fetch_log, stages, out, out + "/_ck", {"availableNow": True}).awaitTermination()
    (kpis,) = published(spark, out, "kpis").collect()
    assert (kpis.site_id, kpis.open_orders, kpis.open_pieces) == (2, 0, 0)
    assert published(spark, out, "open_orders").count() == 0


def test_backlog_stream_replay_changes_nothing(spark):
    area = build_area(spark)
    feed = spark.read.schema(ORDER_FEED_SCHEMA).parquet(area.base + "/order_feed.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/order_feed"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    land_in_parts(spark, feed, src, "fetch_id", [[10], [11], [30], [30]])
    fetch_log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(area.base + "/fetch_log.parquet")
    stages = spark.read.parquet(area.base + "/status_stages.parquet")

    def run():
        stream = spark.readStream.schema(ORDER_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        BS.start_backlog_stream(spark, stream, fetch_log, stages, out, out + "/_ck", {"availableNow": True}).awaitTermination()
        return sorted(tuple(r) for r in published(spark, out, "kpis").select(*BR.KPI_COLUMNS).collect())

    first = run()
    replay_last_batch(out + "/_ck")
    assert run() == first
    assert len(first) == 2


def test_landing_stream_lands_each_page_once(spark):
    from builders import FEED_PAGES_SCHEMA
    from orderpulse.streaming import landing_stream as LS
    from test_landing import build

    area = build(spark)
    pages = spark.read.schema(FEED_PAGES_SCHEMA).parquet(area.base + "/feed_pages.parquet")
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/feed_pages"
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    land_in_parts(spark, pages, src, "fetch_id", [[1, 2], [3, 4, 5], [1], [6, 7, 8, 9]])
    fetch_log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(area.base + "/fetch_log.parquet")

    def run():
        stream = spark.readStream.schema(FEED_PAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        LS.start_order_landing_stream(spark, stream, fetch_log, out, out + "/_ck", {"availableNow": True}).awaitTermination()
        landed = spark.read.parquet(out + "/rows")
        return landed.count(), landed.select("fetch_id", "row_no").distinct().count(), spark.read.parquet(out + "/quarantine").count()

    assert run() == (2, 2, 7)
    replay_last_batch(out + "/_ck")
    assert run() == (2, 2, 7)
