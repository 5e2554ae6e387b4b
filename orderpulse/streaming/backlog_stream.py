"""Keep every site's backlog reports current as order pages land.

Each micro-batch appends its rows to a landed table (partitioned by site and
batch, so a replayed batch rewrites its own files) and then republishes the
backlog of the sites it touched: the newest complete snapshot becomes
current, an older snapshot landing late never displaces a newer one, and a
snapshot counts only once all its pages arrived. Only snapshots not older
than a site's published one are read back, since older ones can never become
current again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_reports import KPI_COLUMNS
from orderpulse.plans.refresh import live_runs, publish_backlog, published
from orderpulse.plans.storage import new_run_dir, table_exists, write_table
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming.sources import table_stream

LANDED_COLUMNS = ("fetch_id", "row_no", "site_id", "snapshot_ts", *S.RAW_ORDER_COLUMNS)


def start_backlog_stream(
    spark: SparkSession,
    stream: DataFrame,
    fetch_log: DataFrame,
    stages: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; landed rows go to ``out``/landed, reports under ``out``."""
    landed = f"{out}/landed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LANDED_COLUMNS).persist()
        try:
            if batch.isEmpty():
                return
            tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            write_table(tagged, landed, partition_by=("site_id", "batch_id"))
            touched = batch.select("site_id").distinct()
            schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
            rows = spark.read.schema(schema).parquet(landed).join(touched, "site_id", "left_semi").drop("batch_id")
            if table_exists(spark, f"{out}/live"):
                newest = live_runs(spark, out).select("site_id", F.col("snapshot_ts").alias("_published"))
                rows = rows.join(newest, "site_id", "left").where(
                    F.col("_published").isNull() | (F.col("snapshot_ts") >= F.col("_published"))
                ).drop("_published")
            requests = fetch_log.join(touched, "site_id", "left_semi")
            publish_backlog(spark, rows, requests, stages, out)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 minutes"})).start()


def stream_backlog_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the backlog stream over all landed order pages and return the KPIs."""
    out = out or new_run_dir(spark, "backlog_stream")
    area = LandingArea(spark, base)
    query = start_backlog_stream(
        spark, table_stream(spark, base, "order_feed"), area.fetch_log(), area.status_stages(), out,
        f"{out}/_checkpoint", trigger={"availableNow": True},
    )
    query.awaitTermination()
    return published(spark, out, "kpis").select(*KPI_COLUMNS)
