"""Hourly request and failure counts per feed, kept current as requests are logged.

A streaming aggregation by feed and one-hour window of ``requested_at``
without a watermark, so every request counts however late it arrives; the
state holds one row per feed and hour. Each micro-batch emits the windows it
changed (update mode), which are upserted into a table partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.plans.storage import new_run_dir, upsert_partitions
from orderpulse.streaming.sources import table_stream

AUDIT_COLUMNS = ("feed", "window_start", "n_requests", "n_failed", "n_timeouts", "max_elapsed_ms")


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Requests, failures, timeouts and slowest answer per feed and UTC hour.

    Every request counts however late it arrives; the state keeps one row per
    feed and hour.
    """
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return requests.groupBy("feed", F.window("requested_at", "1 hour").alias("w")).agg(
        F.count("*").alias("n_requests"),
        F.count(F.when(failed, True)).alias("n_failed"),
        F.count(F.when(F.col("http_status").isNull(), True)).alias("n_timeouts"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    ).select("feed", F.col("w.start").alias("window_start"), *AUDIT_COLUMNS[2:])


def start_audit_stream(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; the hourly counts are upserted into ``out``/feed_hours."""
    table = f"{out}/feed_hours"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The changed windows are read several times; the aggregation should run once.
        rows = batch.withColumn("window_date", F.to_date("window_start")).persist()
        upsert_partitions(spark, table, rows, ("feed", "window_start"), ("window_date",))
        rows.unpersist()

    writer = hourly_request_counts(stream).writeStream.outputMode("update").foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def stream_feed_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the audit stream over the whole request log and return the hourly counts."""
    out = out or new_run_dir(spark, "feed_audit_stream")
    query = start_audit_stream(spark, table_stream(spark, base, "fetch_log"), out, f"{out}/_checkpoint",
                               trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{out}/feed_hours").select(*AUDIT_COLUMNS)


# Reference SQL (DuckDB) for the final result over the whole request log.
STREAM_FEED_AUDIT_SQL = """
SELECT feed, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS n_timeouts,
       max(elapsed_ms) AS max_elapsed_ms
FROM fetch_log GROUP BY 1, 2
"""
