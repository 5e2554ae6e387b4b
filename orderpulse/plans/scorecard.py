"""One line per site and day, with backlog, flow, billing and failed requests side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions import local_date
from orderpulse.operators.billing import with_site_zone
from orderpulse.plans.audit_reports import FEED_AUDIT_SQL, feed_audit
from orderpulse.plans.backlog_history import BACKLOG_DAILY_CLOSE_SQL, BACKLOG_FLOW_SQL, backlog_daily_close, backlog_flow
from orderpulse.plans.billing_reports import BILLING_TOTALS_SQL, billing_totals
from orderpulse.plans.storage import new_run_dir, write_table
from orderpulse.sources.tables import LandingArea

DAY = ("site_id", "business_date")
MEASURES = ("open_orders", "open_pieces", "entered", "left_deliveries", "total", "net")


def site_daily_scorecard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write and return the scorecard of all sites and days.

    A day has a line if any of the sources knows it. What a source does not know is
    null; only request counts are 0 then.
    """
    sites = LandingArea(spark, base).sites()

    def dated(rows: DataFrame) -> DataFrame:
        return with_site_zone(rows, sites).withColumn("business_date", local_date("snapshot_ts", "zone")).groupBy(*DAY)

    closes = backlog_daily_close(spark, base).select(*DAY, "open_orders", "open_pieces")
    flows = dated(backlog_flow(spark, base)).agg(F.sum("entered").alias("entered"), F.sum("left").alias("left_deliveries"))
    billed = billing_totals(spark, base).select(*DAY, "total", "net")
    requests = dated(feed_audit(spark, base)).agg(F.count("*").alias("n_requests"), F.count_if(~F.col("ok")).alias("n_failed"))
    # Each source has one row a day at most, so stacking them and taking the only value joins them all in one shuffle.
    stacked = closes
    for source in (flows, billed, requests):
        stacked = stacked.unionByName(source, allowMissingColumns=True)
    card = stacked.groupBy(*DAY).agg(
        *[F.max(m).alias(m) for m in MEASURES],
        *[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in ("n_requests", "n_failed")])
    path = f"{out or new_run_dir(spark, 'scorecard')}/site_days"
    write_table(card, path)
    return spark.read.schema(card.schema).parquet(path)


# Reference SQL (DuckDB) over the landed tables registered under their names.

SITE_DAILY_SCORECARD_SQL = f"""WITH closes AS ({BACKLOG_DAILY_CLOSE_SQL}),
zones AS (SELECT site_id, time_zone FROM sites),
flows AS (
  SELECT f.site_id, CAST(timezone(coalesce(z.time_zone, 'America/Sao_Paulo'), f.snapshot_ts) AS DATE) AS business_date,
         CAST(sum(f.entered) AS BIGINT) AS entered, CAST(sum(f."left") AS BIGINT) AS left_deliveries
  FROM ({BACKLOG_FLOW_SQL}) f LEFT JOIN zones z ON z.site_id = f.site_id GROUP BY 1, 2),
billed AS ({BILLING_TOTALS_SQL}),
requests AS (
  SELECT a.site_id, CAST(timezone(coalesce(z.time_zone, 'America/Sao_Paulo'), a.snapshot_ts) AS DATE) AS business_date,
         count(*) AS n_requests, count(*) FILTER (NOT a.ok) AS n_failed
  FROM ({FEED_AUDIT_SQL}) a LEFT JOIN zones z ON z.site_id = a.site_id GROUP BY 1, 2)
SELECT site_id, business_date, c.open_orders, c.open_pieces, f.entered, f.left_deliveries, b.total, b.net,
       coalesce(r.n_requests, 0) AS n_requests, coalesce(r.n_failed, 0) AS n_failed
FROM closes c FULL JOIN flows f USING (site_id, business_date) FULL JOIN billed b USING (site_id, business_date)
FULL JOIN requests r USING (site_id, business_date)
"""
