"""Reports on single deliveries over time: status history and deadlines kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import deliveries as D
from orderpulse.operators import history as H
from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_reports import COMPLETE_SNAPSHOTS_SQL
from orderpulse.plans.storage import new_run_dir, spread, write_table
from orderpulse.sources.tables import LandingArea

HISTORY_COLUMNS = ("site_id", "delivery", "status", "valid_from", "valid_to", "n_snapshots")


def delivery_status_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write and return from when to when each delivery stood in each status, over all complete snapshots."""
    area = LandingArea(spark, base)
    complete = S.complete_snapshots(area.fetch_log(), area.order_feed())
    history = D.status_history(area.order_feed(), complete).select(*HISTORY_COLUMNS)
    path = f"{out or new_run_dir(spark, 'delivery_history')}/status_history"
    write_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def open_due_rows(area: LandingArea) -> tuple[DataFrame, DataFrame]:
    """The complete snapshots, and their open rows, spread by delivery, with the fields that tell when it is due."""
    complete = S.complete_snapshots(area.fetch_log(), area.order_feed())
    rows = area.order_feed().join(complete, list(S.SNAPSHOT_KEY), "left_semi")
    return complete, spread(H.open_delivery_rows(rows, area.status_stages()), area.order_feed().count(), "site_id", "entrega")


def deadline_compliance(spark: SparkSession, base: str) -> DataFrame:
    """How many deliveries of each site and due date left the open backlog in time, and how many were late."""
    area = LandingArea(spark, base)
    complete, open_rows = open_due_rows(area)
    return D.compliance(D.delivery_outcomes(D.sightings(open_rows), complete, area.sites())).select(
        "site_id", "due_date", "n_deliveries", "n_on_time", "n_late", "n_undecided", "on_time_rate")


# Reference SQL (DuckDB) over the landed tables registered under their names.

SNAPSHOT_CHAIN_SQL = f"""{COMPLETE_SNAPSHOTS_SQL},
chain AS (
  SELECT site_id, snapshot_ts, lead(snapshot_ts) OVER w AS next_ts, row_number() OVER w AS number
  FROM complete WINDOW w AS (PARTITION BY site_id ORDER BY snapshot_ts))"""

DELIVERY_STATUS_HISTORY_SQL = f"""WITH {SNAPSHOT_CHAIN_SQL},
seen AS (
  SELECT DISTINCT o.site_id, o.entrega AS delivery, o.status, c.snapshot_ts, c.next_ts, c.number
  FROM order_feed o JOIN chain c ON c.site_id = o.site_id AND c.snapshot_ts = o.snapshot_ts WHERE o.entrega IS NOT NULL),
starts AS (
  SELECT *, coalesce(lag(number) OVER w <> number - 1, true) AS begins
  FROM seen WINDOW w AS (PARTITION BY site_id, delivery, status ORDER BY number)),
periods AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY site_id, delivery, status ORDER BY number) AS period FROM starts)
SELECT site_id, delivery, status, min(snapshot_ts) AS valid_from,
       CASE WHEN bool_or(next_ts IS NULL) THEN NULL ELSE max(next_ts) END AS valid_to, count(*) AS n_snapshots
FROM periods GROUP BY site_id, delivery, status, period
"""

DELIVERY_OUTCOMES_SQL = f"""WITH {SNAPSHOT_CHAIN_SQL},
open_rows AS (
  SELECT o.site_id, o.entrega AS delivery, o.snapshot_ts, c.next_ts,
         CASE WHEN regexp_full_match(o.dt_limite, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(o.dt_limite, '%d/%m/%Y %H:%M') END AS due
  FROM order_feed o JOIN chain c ON c.site_id = o.site_id AND c.snapshot_ts = o.snapshot_ts
  WHERE o.entrega IS NOT NULL AND (o.canal IS NULL OR o.canal NOT IN ('TRF', 'DIST'))
    AND o.status IN (SELECT status FROM status_stages WHERE stage = 'ABERTOS')),
sighted AS (SELECT *, max(snapshot_ts) OVER (PARTITION BY site_id, delivery) AS last_ts FROM open_rows),
lasts AS (
  SELECT site_id, delivery, last_ts, any_value(next_ts) AS next_ts, min(due) AS due
  FROM sighted WHERE snapshot_ts = last_ts GROUP BY site_id, delivery, last_ts),
outcomes AS (
  SELECT l.site_id, l.delivery, l.due,
         coalesce(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), l.last_ts) > l.due, false) AS late,
         coalesce(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), l.next_ts) <= l.due, false) AS in_time
  FROM lasts l LEFT JOIN sites s ON s.site_id = l.site_id)"""

DEADLINE_COMPLIANCE_SQL = DELIVERY_OUTCOMES_SQL + """
SELECT site_id, CAST(due AS DATE) AS due_date, count(*) AS n_deliveries, count(*) FILTER (in_time AND NOT late) AS n_on_time,
       count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late AND NOT in_time) AS n_undecided,
       count(*) FILTER (in_time AND NOT late) / nullif(count(*) FILTER (in_time OR late), 0) AS on_time_rate
FROM outcomes GROUP BY site_id, due_date
"""
