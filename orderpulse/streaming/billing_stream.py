"""Keep the hourly billing table current as billing pages land.

Each micro-batch merges its rows into the keyed hour store (newest snapshot
wins, replays change nothing) and then rebuilds the hourly table of the dates
it touched from the store, so a restated hour updates every later running
total of its day. The hour in progress is shown as soon as it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators import billing as BL
from orderpulse.plans.billing_reports import REFRESH_COLUMNS
from orderpulse.plans.hour_store import merge_batch, read_store
from orderpulse.plans.storage import new_run_dir, write_table
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming.sources import table_stream


def hourly_from_store(latest: DataFrame) -> DataFrame:
    """Hourly table with net sales and running totals from merged hour rows."""
    return BL.running_totals(BL.net_sales(BL.align_channels(latest))).select(*REFRESH_COLUMNS)


def start_billing_stream(
    spark: SparkSession, stream: DataFrame, sites: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream; tables go to ``out``/hour_store and ``out``/hourly."""
    store, hourly = f"{out}/hour_store", f"{out}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = BL.hour_rows(batch, sites)
            if rows.isEmpty():
                return
            merge_batch(spark, store, rows)
            dates = rows.select("business_date").distinct()
            latest = read_store(spark, store).join(dates, "business_date", "left_semi")
            write_table(hourly_from_store(latest), hourly, partition_by=("business_date",))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()


def stream_intraday_billing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the billing stream over all landed pages and return the hourly table."""
    out = out or new_run_dir(spark, "billing_stream")
    area = LandingArea(spark, base)
    query = start_billing_stream(
        spark, table_stream(spark, base, "billing_feed"), area.sites(), out, f"{out}/_checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/hourly").select(*REFRESH_COLUMNS)
