"""The incremental cube and the event billing: any order, late parts, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import FETCH_LOG_SCHEMA, ORDER_FEED_SCHEMA
from conftest import data_root
from oracle import compare
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming import cube_stream as C
from orderpulse.streaming import event_stream as E


def shuffled_files(df, seed, files):
    """``df`` dealt over files at random, so that pages arrive in parts and out of order."""
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp") + "/table"
    df.withColumn("_file", (F.rand(seed) * files).cast("int")).repartition(files, "_file").drop("_file").write.parquet(folder)
    return folder


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_cube_equals_the_batch_cube_after_a_restart(spark, tiny_base):
    area = LandingArea(spark, tiny_base)
    feed = area.order_feed().where("site_id in (1001, 1002, 1003)")
    src, out = shuffled_files(feed, 1, 4), tempfile.mkdtemp(prefix="run-out-", dir="/tmp")

    def run():
        stream = spark.readStream.schema(ORDER_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        C.start_cube_stream(spark, stream, area.fetch_log(), area.status_stages(), out, f"{out}/_ck", {"availableNow": True}).awaitTermination()

    run()
    feed.limit(500).write.mode("append").parquet(src)  # pages landed again
    run()
    sql = f"SELECT * FROM ({C.BACKLOG_CUBE_SQL}) WHERE site_id IN (1001, 1002, 1003)"
    _, _, problems = compare(C.stored_cube(spark, out).select(*C.CUBE_COLUMNS), sql, tiny_base)
    assert not problems, problems


def test_only_changed_cells_are_written_and_a_replay_changes_nothing(spark):
    from test_backlog import build_area
    area = build_area(spark)
    feed = spark.read.schema(ORDER_FEED_SCHEMA).parquet(area.base + "/order_feed.parquet")
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(area.base + "/fetch_log.parquet")
    stages, out = spark.read.parquet(area.base + "/status_stages.parquet"), tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    C.apply_batch(spark, feed, 0, log, stages, out)
    cube = rows(C.stored_cube(spark, out))
    _, _, problems = compare(C.stored_cube(spark, out).select(*C.CUBE_COLUMNS), C.BACKLOG_CUBE_SQL, area.base)
    assert cube and not problems, problems
    written = spark.read.parquet(f"{out}/changes").count()
    C.apply_batch(spark, feed, 0, log, stages, out)
    C.apply_batch(spark, feed, 1, log, stages, out)
    assert rows(C.stored_cube(spark, out)) == cube
    assert spark.read.parquet(f"{out}/changes").count() == written


def test_changed_cells(spark):
    schema = "site_id bigint, deadline string, item_type string, status string, orders bigint, pieces double"
    old = spark.createDataFrame([(1, None, "a", "s", 2, 3.0), (1, "", "a", "s", 1, 1.0), (1, "d", "a", "s", 4, 4.0)], schema)
    new = spark.createDataFrame([(1, None, "a", "s", 2, 3.0), (1, "d", "a", "s", 4, 5.0), (1, "d", None, "s", 1, 0.0)], schema)
    assert rows(C.changed_cells(old, new)) == sorted(map(repr, [
        (1, "", "a", "s", 0, 0.0), (1, "d", "a", "s", 4, 5.0), (1, "d", None, "s", 1, 0.0)]))


@pytest.mark.parametrize("lateness", ["2 hours", "0 hours"])
def test_event_hours_equal_the_batch_result(spark, tiny_base, lateness):
    events = spark.read.parquet(tiny_base + "/events.parquet")
    src, out = shuffled_files(events, 2, 3), tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(src)
    E.start_event_stream(spark, stream, out, f"{out}/_ck", lateness, {"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{out}/late").count() > 0
    _, _, problems = compare(spark.read.parquet(f"{out}/hourly").select(*E.HOURLY_COLUMNS), E.EVENT_BILLING_SQL, tiny_base)
    assert not problems, problems


def test_late_events_are_kept_apart_and_replays_count_once(spark):
    def batch(*events):
        return spark.createDataFrame(events, "ts string, event_type string, value double").withColumn("ts", F.col("ts").cast("timestamp"))

    first = batch(("2026-02-10 08:10", "view", 5.9), ("2026-02-10 11:00", "signup", 2.0), (None, "view", 9.0))
    second = batch(("2026-02-10 08:50", "error", 3.0), ("2026-02-10 09:05", "view", float("nan")), ("2026-02-10 10:00", "Error", 4.0))
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    for events, number in ((first, 0), (second, 1), (second, 1)):
        E.apply_batch(spark, events, number, out)
    # The clock stands at 11:00: with two hours of lateness the hour from 08:00 is closed, that from 09:00 is not.
    assert [r.value for r in spark.read.parquet(f"{out}/late").collect()] == [3.0]
    got = [tuple(r)[1:] for r in spark.read.parquet(f"{out}/hourly").select(*E.HOURLY_COLUMNS).orderBy("hr").collect()]
    assert got == [(8, 8, 0, 3, 5, 5), (9, 0, 0, 0, 0, 5), (10, 4, 0, 0, 4, 9), (11, 2, 2, 0, 0, 9)]


def test_streams_over_odd_rows(spark):
    base = os.path.join(data_root(), "odd")
    for df, sql in ((E.stream_event_billing(spark, base), E.EVENT_BILLING_SQL), (C.stream_backlog_cube(spark, base), C.BACKLOG_CUBE_SQL)):
        _, _, problems = compare(df, sql, base)
        assert not problems, problems
