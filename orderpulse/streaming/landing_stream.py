"""Land raw order and billing answers continuously, quarantining invalid ones.

Each micro-batch parses its answers and writes rows and rejects into folders
of its own batch id, so a replayed batch rewrites the same files. Answers
whose page was already landed by an earlier batch are skipped, so a page that
arrives twice is landed once. Folders are laid out by the day of the snapshot that
a page belongs to: a batch looks for earlier copies only among its own days,
however much has been landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.plans.landing import (
    BILLING_ROW_COLUMNS,
    ORDER_ROW_COLUMNS,
    billing_page_rows,
    order_page_rows,
    parsed_billing_pages,
    parsed_order_pages,
)
from orderpulse.plans.storage import new_run_dir, table_exists, write_table
from orderpulse.sources import landing as L
from orderpulse.sources.tables import FEED_SCHEMAS, LandingArea
from orderpulse.streaming.sources import table_stream

FOLDERS = ("snapshot_day", "batch_id")


def snapshot_day() -> Column:
    """Days from 1970 until the snapshot, in UTC: a page's day must not change with the session's time zone."""
    return F.floor(F.unix_seconds("snapshot_ts") / 86400).cast("int").alias("snapshot_day")


def _earlier_pages(spark: SparkSession, path: str, batch_id: int, first_day: int, last_day: int) -> DataFrame:
    landed = spark.read.parquet(path).where(F.col("snapshot_day").between(first_day, last_day))
    return landed.where(F.col("batch_id") != batch_id).select("fetch_id").distinct()


def _start(
    spark: SparkSession, stream: DataFrame, parse: Callable[[DataFrame], DataFrame], to_rows: Callable[[DataFrame], DataFrame],
    out: str, checkpoint: str, trigger: dict | None,
) -> StreamingQuery:
    """Land the answers of ``stream`` under ``out`` as ``parse`` and ``to_rows`` read them."""
    rows_path, quarantine_path = f"{out}/rows", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = parse(batch.select("fetch_id", "landed_at", "body").distinct())
        days = parse(batch).select(snapshot_day()).agg(F.min("snapshot_day"), F.max("snapshot_day")).first()
        for path in (rows_path, quarantine_path):
            if days[0] is not None and table_exists(spark, path):
                pages = pages.join(_earlier_pages(spark, path, batch_id, *days), "fetch_id", "left_anti")
        pages = pages.persist()
        try:
            folders = (snapshot_day(), F.lit(batch_id).alias("batch_id"))
            write_table(to_rows(pages).select("*", *folders), rows_path, partition_by=FOLDERS)
            rejected = L.quarantine(pages, ("fetch_id", "landed_at", "snapshot_ts")).select("*", *folders)
            write_table(rejected.drop("snapshot_ts"), quarantine_path, partition_by=FOLDERS)
        finally:
            pages.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def start_order_landing_stream(
    spark: SparkSession, stream: DataFrame, fetch_log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land order answers as order rows."""
    return _start(spark, stream, lambda pages: parsed_order_pages(pages, fetch_log), order_page_rows, out, checkpoint, trigger)


def start_billing_landing_stream(
    spark: SparkSession, stream: DataFrame, fetch_log: DataFrame, sites: DataFrame, out: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land the answers of all billing feeds as hourly billing rows, dated in their site's time zone."""
    return _start(
        spark, stream, lambda pages: parsed_billing_pages(pages, fetch_log, sites), billing_page_rows, out, checkpoint, trigger)


def stream_order_page_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the order landing stream over all stored answers and return the landed rows."""
    out = out or new_run_dir(spark, "order_landing_stream")
    area = LandingArea(spark, base)
    query = start_order_landing_stream(spark, table_stream(spark, base, "feed_pages"), area.fetch_log(), out,
                                       f"{out}/_checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(FEED_SCHEMAS["order_feed"]).parquet(f"{out}/rows").select(*ORDER_ROW_COLUMNS)


def stream_billing_page_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the billing landing stream over all stored answers and return the landed rows."""
    out = out or new_run_dir(spark, "billing_landing_stream")
    area = LandingArea(spark, base)
    query = start_billing_landing_stream(spark, table_stream(spark, base, "feed_pages"), area.fetch_log(), area.sites(), out,
                                         f"{out}/_checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(FEED_SCHEMAS["billing_feed"]).parquet(f"{out}/rows").select(*BILLING_ROW_COLUMNS)
