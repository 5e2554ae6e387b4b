"""Hourly billing from single invoice events, with late events kept apart.

The clock of the stream is the latest event time seen in earlier batches. An
hour stays open until the clock is ``lateness`` past its end; events that arrive
for a closed hour are stored one by one in a table of their own, and those of
open hours only as sums. The published days are built from both, so an event
counts in full whenever it arrives.

Sums and late events lie in folders of their batch's number. A batch that runs
again after a stop replaces its own folders and counts no event twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators import billing as BL
from orderpulse.plans.storage import new_run_dir, table_exists, write_table
from orderpulse.streaming.sources import table_stream

TRANSFER_EVENT, DISTRIBUTION_EVENT = "signup", "error"
LATENESS = "2 hours"
HOURLY_COLUMNS = ("business_date", "hr", "total", "trf", "dist", "net", "cum_net")
DAY = ("business_date",)
HOUR = ("business_date", "hr")


def event_units(events: DataFrame) -> DataFrame:
    """Events with a time, with their date, hour and ``total``, ``trf`` and ``dist`` units.

    Units are the value rounded down, 0 when it is missing or not finite.
    """
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    units = F.when(finite, F.floor(value)).otherwise(F.lit(0)).cast("double")

    def only(kind: str):
        return F.when(F.col("event_type") == kind, units).otherwise(F.lit(0.0))

    return events.where(F.col("ts").isNotNull()).withColumns({
        "business_date": F.to_date("ts"), "hr": F.hour("ts"), "total": units,
        "trf": only(TRANSFER_EVENT), "dist": only(DISTRIBUTION_EVENT)})


def hour_sums(units: DataFrame) -> DataFrame:
    return units.groupBy(*HOUR).agg(*[F.sum(m).alias(m) for m in BL.MEASURES])


def hourly_billing(sums: DataFrame) -> DataFrame:
    """Hours with net sales and their running total through the day, from partial sums."""
    return BL.running_totals(BL.net_sales(hour_sums(sums)), ("net",), DAY).select(*HOURLY_COLUMNS)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, lateness: str = LATENESS) -> None:
    """Add the events of ``batch`` to the tables under ``out`` and publish the days it touches again."""
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    clock = None
    if table_exists(spark, f"{out}/clock"):
        clock = spark.read.parquet(f"{out}/clock").where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
    units = event_units(batch)
    closes = F.date_trunc("hour", F.col("ts")) + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    is_late = F.lit(False) if clock is None else closes <= F.lit(clock)
    stored = ("business_date", "batch_id")
    write_table(units.where(is_late).select("*", tag), f"{out}/late", partition_by=stored)
    write_table(hour_sums(units.where(~is_late)).select("*", tag), f"{out}/sums", partition_by=stored)
    write_table(units.agg(F.max("ts").alias("latest")).select("*", tag), f"{out}/clock", partition_by=("batch_id",))

    parts = [spark.read.parquet(f"{out}/{name}").where(F.col("batch_id") <= batch_id).select(*stored, "hr", *BL.MEASURES)
             for name in ("late", "sums") if table_exists(spark, f"{out}/{name}")]
    if parts:
        every = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        touched = every.where(F.col("batch_id") == batch_id).select(*DAY).distinct()
        write_table(hourly_billing(every.join(touched, list(DAY), "left_semi")), f"{out}/hourly", partition_by=DAY)


def start_event_stream(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, lateness: str = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream; hours go to ``out``/hourly and late events to ``out``/late."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, out, lateness))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def stream_event_billing(
    spark: SparkSession, base: str, out: str | None = None, lateness: str = LATENESS, files_per_batch: int | None = None
) -> DataFrame:
    """Run the stream over all invoice events and return the hourly table."""
    out = out or new_run_dir(spark, "event_billing")
    query = start_event_stream(spark, table_stream(spark, base, "events", files_per_batch), out, f"{out}/_checkpoint", lateness,
                               {"availableNow": True})
    query.awaitTermination()
    if not table_exists(spark, f"{out}/hourly"):
        return spark.createDataFrame([], "business_date date, hr int, total double, trf double, dist double, net double, cum_net double")
    return spark.read.parquet(f"{out}/hourly").select(*HOURLY_COLUMNS)


# Reference SQL (DuckDB) over the whole events table.
EVENT_BILLING_SQL = """WITH units AS (
  SELECT CAST(ts AS DATE) AS business_date, CAST(hour(ts) AS INTEGER) AS hr, event_type,
         CASE WHEN isfinite(value) THEN floor(value) ELSE 0 END AS units
  FROM events WHERE ts IS NOT NULL),
hours AS (
  SELECT business_date, hr, sum(units) AS total, coalesce(sum(units) FILTER (event_type = 'signup'), 0) AS trf,
         coalesce(sum(units) FILTER (event_type = 'error'), 0) AS dist
  FROM units GROUP BY business_date, hr)
SELECT *, total - trf - dist AS net, sum(total - trf - dist) OVER (PARTITION BY business_date ORDER BY hr) AS cum_net FROM hours
"""
