"""Reports on the pace at which sites clear their backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import deliveries as D
from orderpulse.operators import history as H
from orderpulse.operators import pace as P
from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_history import BACKLOG_FLOW_SQL, backlog_flow
from orderpulse.sources.tables import LandingArea


def backlog_throughput(spark: SparkSession, base: str) -> DataFrame:
    """At which hours of the day each site clears its backlog fastest."""
    return P.throughput(backlog_flow(spark, base), LandingArea(spark, base).sites()).select(
        "site_id", "hr", "n_intervals", "left_deliveries", "elapsed_hours", "left_per_hour")


def deadline_capacity_outlook(spark: SparkSession, base: str) -> DataFrame:
    """For which due dates each site has more open deliveries than it can clear in time."""
    area = LandingArea(spark, base)
    current = S.current_snapshots(S.complete_snapshots(area.fetch_log(), area.order_feed()))
    rows = S.with_scan_bound(area.order_feed(), current).join(current, list(S.SNAPSHOT_KEY), "left_semi")
    due = D.sightings(H.open_delivery_rows(rows, area.status_stages()))
    return P.capacity_outlook(due, backlog_throughput(spark, base), area.sites()).select(
        "site_id", "due_date", "snapshot_ts", F.col("n_due").cast("bigint"), "n_due_so_far", "hours_left", "pace_per_hour",
        "expected_cleared", "shortfall")


# Reference SQL (DuckDB) over the landed tables registered under their names.

BACKLOG_THROUGHPUT_SQL = f"""WITH flow AS ({BACKLOG_FLOW_SQL}),
steps AS (
  SELECT f.site_id, f."left", f.snapshot_ts, coalesce(s.time_zone, 'America/Sao_Paulo') AS zone,
         lag(f.snapshot_ts) OVER (PARTITION BY f.site_id ORDER BY f.snapshot_ts) AS before
  FROM flow f LEFT JOIN sites s ON s.site_id = f.site_id),
hours AS (
  SELECT site_id, CAST(hour(timezone(zone, snapshot_ts)) AS INTEGER) AS hr, count(*) AS n_intervals,
         CAST(sum("left") AS BIGINT) AS left_deliveries,
         sum(epoch_us(snapshot_ts) - epoch_us(before)) / 3600000000.0 AS elapsed_hours
  FROM steps WHERE before IS NOT NULL GROUP BY 1, 2)
SELECT *, left_deliveries / elapsed_hours AS left_per_hour FROM hours
"""

DEADLINE_CAPACITY_OUTLOOK_SQL = f"""WITH throughput AS ({BACKLOG_THROUGHPUT_SQL}),
newest AS (SELECT site_id, max(snapshot_ts) AS snapshot_ts FROM ({BACKLOG_FLOW_SQL}) GROUP BY site_id),
dues AS (
  SELECT o.site_id, o.entrega, n.snapshot_ts,
         min(CASE WHEN regexp_full_match(o.dt_limite, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(o.dt_limite, '%d/%m/%Y %H:%M') END) AS due
  FROM order_feed o JOIN newest n ON n.site_id = o.site_id AND n.snapshot_ts = o.snapshot_ts
  WHERE o.entrega IS NOT NULL AND (o.canal IS NULL OR o.canal NOT IN ('TRF', 'DIST'))
    AND o.status IN (SELECT status FROM status_stages WHERE stage = 'ABERTOS')
  GROUP BY ALL),
dates AS (
  SELECT site_id, CAST(due AS DATE) AS due_date, snapshot_ts, count(*) AS n_due FROM dues WHERE due IS NOT NULL GROUP BY ALL),
pace AS (SELECT site_id, sum(left_deliveries) / sum(elapsed_hours) AS pace_per_hour FROM throughput GROUP BY site_id),
outlook AS (
  SELECT d.*, (SELECT CAST(sum(e.n_due) AS BIGINT) FROM dates e WHERE e.site_id = d.site_id AND e.due_date <= d.due_date) AS n_due_so_far,
         greatest(0.0, (epoch_us(CAST(d.due_date + 1 AS TIMESTAMP))
                        - epoch_us(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), d.snapshot_ts))) / 3600000000.0) AS hours_left,
         p.pace_per_hour
  FROM dates d LEFT JOIN sites s ON s.site_id = d.site_id LEFT JOIN pace p ON p.site_id = d.site_id)
SELECT site_id, due_date, snapshot_ts, n_due, n_due_so_far, hours_left, pace_per_hour,
       pace_per_hour * hours_left AS expected_cleared,
       CASE WHEN pace_per_hour IS NOT NULL THEN greatest(0.0, n_due_so_far - pace_per_hour * hours_left) END AS shortfall
FROM outlook
"""
