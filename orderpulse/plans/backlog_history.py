"""Backlog history reports over a landing area: trends, daily closes and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import backlog as B
from orderpulse.operators import history as H
from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_reports import COMPLETE_SNAPSHOTS_SQL, KPI_COLUMNS, number_sql
from orderpulse.plans.storage import spread
from orderpulse.sources.tables import LandingArea

SNAPSHOT_KEYS = ("site_id", "snapshot_ts")


def _snapshot_kpis(area: LandingArea, snapshots: DataFrame) -> DataFrame:
    rows = B.conform_columns(S.snapshot_rows(area.order_feed(), snapshots, S.REPORT_COLUMNS))
    cube = B.backlog_cube(B.open_orders(rows, area.status_stages()), SNAPSHOT_KEYS)
    return B.kpis(cube, SNAPSHOT_KEYS, snapshots)


def backlog_snapshot_trend(spark: SparkSession, base: str) -> DataFrame:
    """Backlog KPIs of every complete snapshot of every site."""
    area = LandingArea(spark, base)
    complete = S.complete_snapshots(area.fetch_log(), area.order_feed())
    return _snapshot_kpis(area, complete).select(*KPI_COLUMNS)


def backlog_daily_close(spark: SparkSession, base: str) -> DataFrame:
    """Backlog KPIs of each site's last complete snapshot of each local day."""
    area = LandingArea(spark, base)
    complete = S.complete_snapshots(area.fetch_log(), area.order_feed())
    closes = H.daily_last_snapshots(complete, area.sites())
    return _snapshot_kpis(area, closes).select("site_id", "business_date", *KPI_COLUMNS[1:])


def stage_mix_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Orders and pieces per stage (all three listed) of every complete snapshot."""
    area = LandingArea(spark, base)
    complete = S.complete_snapshots(area.fetch_log(), area.order_feed())
    rows = B.conform_columns(S.snapshot_rows(area.order_feed(), complete, S.REPORT_COLUMNS))
    mix = B.stage_mix(rows, area.status_stages(), SNAPSHOT_KEYS)
    grid = H.stage_grid(complete)
    out = grid.join(mix, [*SNAPSHOT_KEYS, "stage"], "left")
    return out.select(
        *SNAPSHOT_KEYS,
        "stage",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("pieces", F.lit(0.0)).alias("pieces"),
    )


def _open_snapshot_rows(area: LandingArea) -> tuple[DataFrame, DataFrame]:
    """Open rows of every complete snapshot, copies included.

    The reports built on them (first/last sightings, distinct sets) are not
    changed by repeated rows, so they skip the de-duplication shuffle.
    """
    order_feed = area.order_feed()
    complete = S.complete_snapshots(area.fetch_log(), order_feed)
    rows = order_feed.join(complete, list(SNAPSHOT_KEYS), "left_semi").select(
        "fetch_id", "row_no", *SNAPSHOT_KEYS, "entrega", "status", "canal"
    )
    return complete, H.open_delivery_rows(rows, area.status_stages())


def delivery_dwell(spark: SparkSession, base: str) -> DataFrame:
    """When each delivery was first and last seen open, and in how many snapshots."""
    _, open_rows = _open_snapshot_rows(LandingArea(spark, base))
    return H.delivery_dwell(open_rows).select(
        "site_id", "delivery", "first_open", "last_open", "n_open_snapshots", "open_hours"
    )


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of status changes between consecutive snapshots listing a delivery."""
    area = LandingArea(spark, base)
    order_feed = area.order_feed()
    complete = S.complete_snapshots(area.fetch_log(), order_feed)
    rows = order_feed.join(complete, list(SNAPSHOT_KEYS), "left_semi").select(*S.ROW_KEY, *SNAPSHOT_KEYS, "entrega", "status")
    rows = spread(rows.where(F.col("entrega").isNotNull()), order_feed.count(), "site_id", "entrega")
    return H.status_transitions(rows).select("site_id", "from_status", "to_status", "n")


def backlog_flow(spark: SparkSession, base: str) -> DataFrame:
    """Open deliveries that entered, left or stayed between consecutive snapshots."""
    complete, open_rows = _open_snapshot_rows(LandingArea(spark, base))
    return H.backlog_flow(open_rows, complete)


# Reference SQL (DuckDB) over the landed tables registered under their names.

SNAPSHOT_OPEN_ROWS_SQL = f"""WITH {COMPLETE_SNAPSHOTS_SQL},
snap_rows AS (
  SELECT DISTINCT o.fetch_id, o.row_no, o.site_id, o.snapshot_ts, o.entrega, o.qt_pecas, o.status,
         o.tipo_limite, o.tipo_item, o.canal
  FROM order_feed o JOIN complete c ON o.site_id = c.site_id AND o.snapshot_ts = c.snapshot_ts),
open_rows AS (
  SELECT site_id, snapshot_ts, entrega, {number_sql('qt_pecas', '0.0')} AS pieces, status,
         tipo_limite AS deadline
  FROM snap_rows
  WHERE (canal IS NULL OR canal NOT IN ('TRF', 'DIST'))
    AND status IN (SELECT status FROM status_stages WHERE stage = 'ABERTOS'))
"""

BACKLOG_SNAPSHOT_TREND_SQL = SNAPSHOT_OPEN_ROWS_SQL + """,
k AS (SELECT site_id, snapshot_ts, count(*) AS n, sum(pieces) AS p, count(DISTINCT status) AS s
      FROM open_rows GROUP BY site_id, snapshot_ts)
SELECT c.site_id, c.snapshot_ts, CAST(coalesce(k.n, 0) AS BIGINT) AS open_orders,
       CAST(coalesce(k.p, 0) AS DOUBLE) AS open_pieces,
       CASE WHEN coalesce(k.n, 0) > 0 THEN k.p / k.n ELSE 0.0 END AS pieces_per_order,
       CAST(coalesce(k.s, 0) AS BIGINT) AS distinct_statuses
FROM complete c LEFT JOIN k ON k.site_id = c.site_id AND k.snapshot_ts = c.snapshot_ts
"""

BACKLOG_DAILY_CLOSE_SQL = SNAPSHOT_OPEN_ROWS_SQL + """,
dated AS (
  SELECT c.site_id, c.snapshot_ts,
         CAST(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), c.snapshot_ts) AS DATE) AS business_date
  FROM complete c LEFT JOIN sites s ON s.site_id = c.site_id),
closes AS (SELECT site_id, business_date, max(snapshot_ts) AS snapshot_ts FROM dated GROUP BY site_id, business_date),
k AS (SELECT site_id, snapshot_ts, count(*) AS n, sum(pieces) AS p, count(DISTINCT status) AS s
      FROM open_rows GROUP BY site_id, snapshot_ts)
SELECT c.site_id, c.business_date, c.snapshot_ts, CAST(coalesce(k.n, 0) AS BIGINT) AS open_orders,
       CAST(coalesce(k.p, 0) AS DOUBLE) AS open_pieces,
       CASE WHEN coalesce(k.n, 0) > 0 THEN k.p / k.n ELSE 0.0 END AS pieces_per_order,
       CAST(coalesce(k.s, 0) AS BIGINT) AS distinct_statuses
FROM closes c LEFT JOIN k ON k.site_id = c.site_id AND k.snapshot_ts = c.snapshot_ts
"""

STAGE_MIX_BY_SNAPSHOT_SQL = f"""WITH {COMPLETE_SNAPSHOTS_SQL},
snap_rows AS (
  SELECT DISTINCT o.fetch_id, o.row_no, o.site_id, o.snapshot_ts, o.qt_pecas, o.status, o.canal
  FROM order_feed o JOIN complete c ON o.site_id = c.site_id AND o.snapshot_ts = c.snapshot_ts),
staged AS (
  SELECT r.site_id, r.snapshot_ts, coalesce(s.stage, 'OUTROS') AS stage, {number_sql('r.qt_pecas', '0.0')} AS pieces
  FROM snap_rows r LEFT JOIN status_stages s ON s.status = r.status
  WHERE r.canal IS NULL OR r.canal NOT IN ('TRF', 'DIST')),
m AS (SELECT site_id, snapshot_ts, stage, count(*) AS orders, sum(pieces) AS pieces FROM staged GROUP BY ALL),
grid AS (SELECT c.site_id, c.snapshot_ts, g.stage FROM complete c,
         (VALUES ('ABERTOS'), ('EXPEDIÇÃO'), ('OUTROS')) g(stage))
SELECT g.site_id, g.snapshot_ts, g.stage, CAST(coalesce(m.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(m.pieces, 0) AS DOUBLE) AS pieces
FROM grid g LEFT JOIN m ON m.site_id = g.site_id AND m.snapshot_ts = g.snapshot_ts AND m.stage = g.stage
"""

DELIVERY_DWELL_SQL = SNAPSHOT_OPEN_ROWS_SQL + """
SELECT site_id, entrega AS delivery, min(snapshot_ts) AS first_open, max(snapshot_ts) AS last_open,
       CAST(count(DISTINCT snapshot_ts) AS BIGINT) AS n_open_snapshots,
       (epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) / 3600000000.0 AS open_hours
FROM open_rows WHERE entrega IS NOT NULL GROUP BY site_id, entrega
"""

STATUS_TRANSITIONS_SQL = f"""WITH {COMPLETE_SNAPSHOTS_SQL},
snap_rows AS (
  SELECT DISTINCT o.fetch_id, o.row_no, o.site_id, o.snapshot_ts, o.entrega, o.status
  FROM order_feed o JOIN complete c ON o.site_id = c.site_id AND o.snapshot_ts = c.snapshot_ts),
pairs AS (
  SELECT site_id, entrega, snapshot_ts, any_value(status) AS status FROM snap_rows
  WHERE entrega IS NOT NULL GROUP BY site_id, entrega, snapshot_ts HAVING count(*) = 1),
steps AS (
  SELECT site_id, lag(status) OVER w AS from_status, status AS to_status, lag(snapshot_ts) OVER w AS prev
  FROM pairs WINDOW w AS (PARTITION BY site_id, entrega ORDER BY snapshot_ts))
SELECT site_id, from_status, to_status, CAST(count(*) AS BIGINT) AS n FROM steps WHERE prev IS NOT NULL
GROUP BY site_id, from_status, to_status
"""

BACKLOG_FLOW_SQL = SNAPSHOT_OPEN_ROWS_SQL + """,
sets AS (SELECT DISTINCT site_id, snapshot_ts, entrega FROM open_rows WHERE entrega IS NOT NULL),
chain AS (SELECT site_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY site_id ORDER BY snapshot_ts) AS prev_ts
          FROM complete),
cur AS (SELECT c.site_id, c.snapshot_ts, s.entrega FROM chain c JOIN sets s USING (site_id, snapshot_ts)),
prv AS (SELECT c.site_id, c.snapshot_ts, s.entrega FROM chain c
        JOIN sets s ON s.site_id = c.site_id AND s.snapshot_ts = c.prev_ts),
j AS (SELECT coalesce(a.site_id, b.site_id) AS site_id, coalesce(a.snapshot_ts, b.snapshot_ts) AS snapshot_ts,
             a.entrega IS NOT NULL AS now, b.entrega IS NOT NULL AS before
      FROM cur a FULL JOIN prv b ON a.site_id = b.site_id AND a.snapshot_ts = b.snapshot_ts AND a.entrega = b.entrega),
k AS (SELECT site_id, snapshot_ts, count(*) FILTER (WHERE now AND NOT before) AS entered,
             count(*) FILTER (WHERE before AND NOT now) AS "left", count(*) FILTER (WHERE now AND before) AS stayed,
             count(*) FILTER (WHERE now) AS open_deliveries FROM j GROUP BY site_id, snapshot_ts)
SELECT c.site_id, c.snapshot_ts, CAST(coalesce(k.entered, 0) AS BIGINT) AS entered,
       CAST(coalesce(k."left", 0) AS BIGINT) AS "left", CAST(coalesce(k.stayed, 0) AS BIGINT) AS stayed,
       CAST(coalesce(k.open_deliveries, 0) AS BIGINT) AS open_deliveries
FROM complete c LEFT JOIN k ON k.site_id = c.site_id AND k.snapshot_ts = c.snapshot_ts
"""



# Age buckets of open deliveries, in hours open: label and lower bound.
AGE_BUCKETS = (("<24h", 0.0), ("24-48h", 24.0), ("48-72h", 48.0), (">=72h", 72.0))
UNKNOWN_AGE = "unknown"


def backlog_age_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Current open rows and pieces by how long their delivery has been open.

    A delivery's age is the current snapshot time minus the first complete
    snapshot in which it was open (from the delivery history); rows without a
    delivery text are 'unknown'. The join to the history is keyed by (site,
    delivery text), and adaptive execution splits a text that repeats often.
    """
    area = LandingArea(spark, base)
    order_feed = area.order_feed()
    current = S.current_snapshots(S.complete_snapshots(area.fetch_log(), order_feed))
    rows = S.snapshot_rows(S.with_scan_bound(order_feed, current), current, S.REPORT_COLUMNS)
    rows = rows.withColumn("delivery_text", F.col("entrega"))
    open_rows = B.open_orders(B.conform_columns(rows), area.status_stages())
    _, history = _open_snapshot_rows(area)
    first = H.delivery_dwell(history).select("site_id", F.col("delivery").alias("delivery_text"), "first_open")
    aged = open_rows.join(first, ["site_id", "delivery_text"], "left")
    age = (F.unix_micros("snapshot_ts") - F.unix_micros("first_open")) / F.lit(3_600_000_000.0)
    bucket, rank = F.lit(UNKNOWN_AGE), F.lit(len(AGE_BUCKETS))
    for i, (label, lower) in enumerate(AGE_BUCKETS):
        bucket = F.when(F.col("first_open").isNotNull() & (age >= lower), F.lit(label)).otherwise(bucket)
        rank = F.when(F.col("first_open").isNotNull() & (age >= lower), F.lit(i)).otherwise(rank)
    aged = aged.withColumns({"bucket": bucket, "bucket_rank": rank.cast("int")})
    return aged.groupBy("site_id", "bucket", "bucket_rank").agg(
        F.count("*").alias("orders"), F.sum("pieces").alias("pieces")
    )


BACKLOG_AGE_BUCKETS_SQL = f"""WITH {COMPLETE_SNAPSHOTS_SQL},
cur AS (SELECT site_id, max(snapshot_ts) AS snapshot_ts FROM complete GROUP BY site_id),
open_all AS (
  SELECT DISTINCT o.fetch_id, o.row_no, o.site_id, o.snapshot_ts, o.entrega, o.qt_pecas
  FROM order_feed o JOIN complete c ON o.site_id = c.site_id AND o.snapshot_ts = c.snapshot_ts
  WHERE (o.canal IS NULL OR o.canal NOT IN ('TRF', 'DIST'))
    AND o.status IN (SELECT status FROM status_stages WHERE stage = 'ABERTOS')),
first AS (SELECT site_id, entrega, min(snapshot_ts) AS first_open FROM open_all WHERE entrega IS NOT NULL
          GROUP BY site_id, entrega),
cur_open AS (SELECT a.* FROM open_all a JOIN cur c ON a.site_id = c.site_id AND a.snapshot_ts = c.snapshot_ts),
aged AS (
  SELECT r.site_id, {number_sql("r.qt_pecas", "0.0")} AS pieces,
         (epoch_us(r.snapshot_ts) - epoch_us(f.first_open)) / 3600000000.0 AS age, f.first_open
  FROM cur_open r LEFT JOIN first f ON f.site_id = r.site_id AND f.entrega = r.entrega)
SELECT site_id,
       CASE WHEN first_open IS NULL THEN 'unknown' WHEN age >= 72 THEN '>=72h' WHEN age >= 48 THEN '48-72h'
            WHEN age >= 24 THEN '24-48h' ELSE '<24h' END AS bucket,
       CAST(CASE WHEN first_open IS NULL THEN 4 WHEN age >= 72 THEN 3 WHEN age >= 48 THEN 2
            WHEN age >= 24 THEN 1 ELSE 0 END AS INTEGER) AS bucket_rank,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(pieces) AS DOUBLE) AS pieces
FROM aged GROUP BY 1, 2, 3
"""
