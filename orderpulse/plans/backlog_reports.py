"""Backlog reports over a landing area, one function per report.

Each function takes a session and the landing-area folder and returns a lazy
DataFrame. The current backlog of a site is its newest complete snapshot;
reports cover its open rows (see ``orderpulse.operators.backlog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.config import INTERNAL_CHANNELS, TOP_K
from orderpulse.functions import deadline_rank, local_time
from orderpulse.operators import backlog as B
from orderpulse.operators import snapshots as S
from orderpulse.operators.billing import with_site_zone
from orderpulse.operators.ranking import global_position
from orderpulse.plans.storage import new_run_dir, new_run_name, write_table
from orderpulse.sources.tables import LandingArea

KPI_COLUMNS = ("site_id", "snapshot_ts", "open_orders", "open_pieces", "pieces_per_order", "distinct_statuses")


def current_open_orders(
    area: LandingArea, channels=INTERNAL_CHANNELS, columns: tuple[str, ...] = S.REPORT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """(current snapshot per site, open rows of those snapshots)."""
    order_feed, fetch_log = area.order_feed(), area.fetch_log()
    current = S.current_snapshots(S.complete_snapshots(fetch_log, order_feed))
    rows = B.conform_columns(S.snapshot_rows(S.with_scan_bound(order_feed, current), current, columns))
    return current, B.open_orders(rows, area.status_stages(), channels)


def current_cube(area: LandingArea) -> tuple[DataFrame, DataFrame]:
    """(current snapshot per site, backlog cube of its open rows)."""
    current, open_rows = current_open_orders(area)
    return current, B.backlog_cube(open_rows)


def conform_columns(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order rows with engine field names and unchanged text values.

    The landing time is left out before copies are removed: a page may land again later.
    """
    return B.conform_columns(order_feed_scan(spark, base))


def coerce_order_measures(spark: SparkSession, base: str) -> DataFrame:
    """Delivery and pieces of every distinct order row as numbers."""
    rows = S.distinct_rows(
        LandingArea(spark, base).order_feed().select("fetch_id", "row_no", "entrega", "qt_pecas")
    )
    return B.coerce_order_measures(B.conform_columns(rows)).select("fetch_id", "row_no", "delivery", "pieces")


def exclude_channels(spark: SparkSession, base: str, channels=INTERNAL_CHANNELS) -> DataFrame:
    """Distinct order rows left after dropping internal channels."""
    rows = S.distinct_rows(
        LandingArea(spark, base).order_feed().select("fetch_id", "row_no", "site_id", "snapshot_ts", "canal")
    )
    return B.exclude_channels(rows, channels, column="canal")


def classify_status(spark: SparkSession, base: str) -> DataFrame:
    """Stage of every distinct order row."""
    area = LandingArea(spark, base)
    rows = S.distinct_rows(area.order_feed().select("fetch_id", "row_no", "status"))
    return B.classify_status(rows, area.status_stages()).select("fetch_id", "row_no", "status", "stage")


def current_backlog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish each site's current backlog and return the published table.

    The table is partitioned by site. Every run writes a folder of its own, under
    ``out`` if given, so no rows of earlier backlogs stay in it.
    """
    area = LandingArea(spark, base)
    rows = S.current_backlog(area.order_feed(), area.fetch_log())
    out = f"{out}/{new_run_name()}" if out else new_run_dir(spark, "current_backlog")
    write_table(rows, out, partition_by=("site_id",))
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def open_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the open rows of every current backlog, in a folder of their own, and return the table."""
    _, rows = current_open_orders(LandingArea(spark, base))
    rows = rows.select(*B.OPEN_ORDER_COLUMNS)
    out = f"{out}/{new_run_name()}" if out else new_run_dir(spark, "open_orders")
    write_table(rows, out, partition_by=("site_id",))
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def backlog_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Open orders, pieces, pieces per order and distinct statuses per site."""
    current, cube = current_cube(LandingArea(spark, base))
    return B.kpis(cube, B.SITE_KEYS, current).select(*KPI_COLUMNS)


def deadline_bucket_summary(spark: SparkSession, base: str) -> DataFrame:
    """Open orders and pieces per deadline bucket and site, in business order."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.deadline_summary(cube).select("site_id", "deadline", "rank", "orders", "pieces", "pieces_per_order")


def pieces_per_order_by_deadline(spark: SparkSession, base: str) -> DataFrame:
    """Mean pieces per open order per deadline bucket, one decimal, half to even."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.deadline_summary(cube).select("site_id", "deadline", "rank", F.col("pieces_per_order").alias("ratio"))


def orders_by_deadline(spark: SparkSession, base: str) -> DataFrame:
    """Open orders per observed deadline bucket and site."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.deadline_summary(cube).select("site_id", "deadline", "rank", "orders")


def pieces_by_deadline(spark: SparkSession, base: str) -> DataFrame:
    """Open pieces per observed deadline bucket and site."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.deadline_summary(cube).select("site_id", "deadline", "rank", "pieces")


def order_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Open orders by deadline and item type per site, empty cells 0."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.crosstab(cube, measure="orders").select("site_id", "deadline", "rank", "item_type", "orders")


def piece_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Open pieces by deadline and item type per site, empty cells 0."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.crosstab(cube, measure="pieces").select("site_id", "deadline", "rank", "item_type", "pieces")


def orders_by_item_type(spark: SparkSession, base: str) -> DataFrame:
    """Open orders per item type and site, ranked."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.item_type_totals(cube).select("site_id", "item_type", "orders", F.col("position").cast("int"))


def pieces_by_item_type(spark: SparkSession, base: str) -> DataFrame:
    """Open pieces per item type and site."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.item_type_totals(cube).select("site_id", "item_type", "pieces")


def order_share_by_item_type(spark: SparkSession, base: str) -> DataFrame:
    """Each item type's share of a site's open orders."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.item_type_totals(cube).select("site_id", "item_type", "orders", F.col("order_share").alias("share"))


def piece_share_by_item_type(spark: SparkSession, base: str) -> DataFrame:
    """Each item type's share of a site's open pieces."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.item_type_totals(cube).select("site_id", "item_type", "pieces", F.col("piece_share").alias("share"))


def top_status_by_orders(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent open statuses per site."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.top_statuses(cube, k=k, by="orders").select("site_id", "status", "orders", F.col("position").cast("int"))


def top_status_by_mean_pieces(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The k open statuses per site with the highest mean pieces per order."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.top_statuses(cube, k=k, by="mean_pieces").select(
        "site_id", "status", "mean_pieces", F.col("position").cast("int")
    )


def filter_domains(spark: SparkSession, base: str) -> DataFrame:
    """Values users can filter each site's open orders by, in display order."""
    _, cube = current_cube(LandingArea(spark, base))
    return B.filter_domains(cube).select("site_id", "dimension", "value", F.col("position").cast("int"))


def drilldown(
    spark: SparkSession,
    base: str,
    deadline: str | None = None,
    item_type: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Open rows of every current backlog matching the optional filters."""
    _, rows = current_open_orders(LandingArea(spark, base))
    return B.drilldown(rows, deadline, item_type, status).select(*B.OPEN_ORDER_COLUMNS)


def deadline_order(spark: SparkSession, base: str) -> DataFrame:
    """Every deadline label of the order feed with its rank and display position.

    Positions come from a distributed global ranking of the distinct labels.
    """
    labels = LandingArea(spark, base).order_feed().select(F.col("tipo_limite").alias("deadline")).distinct()
    labels = labels.withColumn("rank", deadline_rank("deadline"))
    return global_position(labels, [F.col("rank"), F.col("deadline").asc_nulls_last()]).select(
        "deadline", "rank", "position"
    )


# Reference SQL (DuckDB) stating what each report returns over the landed
# tables registered as views under their own names. Tests compare the Spark
# reports with these.

NUMBER_PATTERN_SQL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_sql(column: str, default: str) -> str:
    """SQL for a feed text read as a number, ``default`` when it is not one."""
    return (
        f"coalesce(CASE WHEN regexp_matches({column}, '{NUMBER_PATTERN_SQL}') "
        f"THEN try_cast(trim({column}) AS DOUBLE) END, {default})"
    )


DEADLINE_RANK_SQL = (
    "CAST(CASE deadline WHEN 'Data Limite' THEN 0 WHEN 'D+1' THEN 1 WHEN 'D+2' THEN 2 "
    "WHEN 'D+3' THEN 3 WHEN 'D+4+' THEN 4 ELSE 999 END AS INTEGER)"
)

COMPLETE_SNAPSHOTS_SQL = """
landed AS (SELECT DISTINCT fetch_id FROM order_feed),
pages AS (
  SELECT f.site_id, f.snapshot_ts, l.fetch_id IS NOT NULL AS landed
  FROM fetch_log f LEFT JOIN landed l ON l.fetch_id = f.fetch_id
  WHERE f.feed = 'PEDIDOS'),
complete AS (
  SELECT site_id, snapshot_ts FROM pages GROUP BY site_id, snapshot_ts HAVING bool_and(landed))"""

CURRENT_OPEN_ROWS_SQL = f"""WITH {COMPLETE_SNAPSHOTS_SQL},
cur AS (SELECT site_id, max(snapshot_ts) AS snapshot_ts FROM complete GROUP BY site_id),
cur_rows AS (
  SELECT DISTINCT o.fetch_id, o.row_no, o.site_id, o.snapshot_ts, o.entrega, o.qt_pecas, o.status,
         o.tipo_limite, o.tipo_item, o.canal, o.transportadora, o.obs, o.id_pedido, o.dt_limite,
         o.cep_destino, o.peso_kg
  FROM order_feed o JOIN cur c ON o.site_id = c.site_id AND o.snapshot_ts = c.snapshot_ts),
open_rows AS (
  SELECT site_id, snapshot_ts, fetch_id, row_no,
         {number_sql('entrega', '1.0')} AS delivery,
         {number_sql('qt_pecas', '0.0')} AS pieces,
         status, tipo_limite AS deadline, tipo_item AS item_type, canal AS channel,
         transportadora AS carrier, obs AS note, id_pedido AS order_ref, dt_limite AS due_text,
         cep_destino AS postal_code, peso_kg AS weight_text
  FROM cur_rows
  WHERE (canal IS NULL OR canal NOT IN ('TRF', 'DIST'))
    AND status IN (SELECT status FROM status_stages WHERE stage = 'ABERTOS'))
"""

CONFORM_COLUMNS_SQL = """
SELECT DISTINCT fetch_id, row_no, site_id, snapshot_ts, entrega AS delivery, qt_pecas AS pieces, status,
       tipo_limite AS deadline, tipo_item AS item_type, canal AS channel, transportadora AS carrier,
       obs AS note, id_pedido AS order_ref, dt_limite AS due_text, cep_destino AS postal_code,
       peso_kg AS weight_text
FROM order_feed
"""

COERCE_ORDER_MEASURES_SQL = f"""
SELECT fetch_id, row_no, {number_sql('entrega', '1.0')} AS delivery, {number_sql('qt_pecas', '0.0')} AS pieces
FROM (SELECT DISTINCT fetch_id, row_no, entrega, qt_pecas FROM order_feed)
"""

EXCLUDE_CHANNELS_SQL = """
SELECT DISTINCT fetch_id, row_no, site_id, snapshot_ts, canal FROM order_feed
WHERE canal IS NULL OR canal NOT IN ('TRF', 'DIST')
"""

CLASSIFY_STATUS_SQL = """
SELECT o.fetch_id, o.row_no, o.status, coalesce(s.stage, 'OUTROS') AS stage
FROM (SELECT DISTINCT fetch_id, row_no, status FROM order_feed) o
LEFT JOIN status_stages s ON s.status = o.status
"""

CURRENT_BACKLOG_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, snapshot_ts, fetch_id, row_no, entrega, qt_pecas, status, tipo_limite, tipo_item, canal,
       transportadora, obs, id_pedido, dt_limite, cep_destino, peso_kg
FROM cur_rows
"""

OPEN_ORDERS_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, snapshot_ts, fetch_id, row_no, delivery, pieces, status, deadline, item_type, channel
FROM open_rows
"""

BACKLOG_KPIS_SQL = CURRENT_OPEN_ROWS_SQL + """,
k AS (SELECT site_id, count(*) AS n, sum(pieces) AS p, count(DISTINCT status) AS s FROM open_rows GROUP BY site_id)
SELECT c.site_id, c.snapshot_ts, CAST(coalesce(k.n, 0) AS BIGINT) AS open_orders,
       CAST(coalesce(k.p, 0) AS DOUBLE) AS open_pieces,
       CASE WHEN coalesce(k.n, 0) > 0 THEN k.p / k.n ELSE 0.0 END AS pieces_per_order,
       CAST(coalesce(k.s, 0) AS BIGINT) AS distinct_statuses
FROM cur c LEFT JOIN k ON k.site_id = c.site_id
"""

DEADLINE_BUCKET_SUMMARY_SQL = CURRENT_OPEN_ROWS_SQL + f"""
SELECT site_id, deadline, {DEADLINE_RANK_SQL} AS rank, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(pieces) AS DOUBLE) AS pieces, round_even(sum(pieces) / count(*) * 10, 0) / 10 AS pieces_per_order
FROM open_rows GROUP BY site_id, deadline
"""

PIECES_PER_ORDER_BY_DEADLINE_SQL = CURRENT_OPEN_ROWS_SQL + f"""
SELECT site_id, deadline, {DEADLINE_RANK_SQL} AS rank,
       round_even(sum(pieces) / count(*) * 10, 0) / 10 AS ratio
FROM open_rows GROUP BY site_id, deadline
"""

ORDERS_BY_DEADLINE_SQL = CURRENT_OPEN_ROWS_SQL + f"""
SELECT site_id, deadline, {DEADLINE_RANK_SQL} AS rank, CAST(count(*) AS BIGINT) AS orders
FROM open_rows GROUP BY site_id, deadline
"""

PIECES_BY_DEADLINE_SQL = CURRENT_OPEN_ROWS_SQL + f"""
SELECT site_id, deadline, {DEADLINE_RANK_SQL} AS rank, CAST(sum(pieces) AS DOUBLE) AS pieces
FROM open_rows GROUP BY site_id, deadline
"""


def _crosstab_sql(measure_sql: str, measure: str, zero: str) -> str:
    return CURRENT_OPEN_ROWS_SQL + f""",
cells AS (
  SELECT site_id, deadline, item_type, {measure_sql} AS v FROM open_rows
  WHERE deadline IS NOT NULL AND item_type IS NOT NULL GROUP BY site_id, deadline, item_type),
d AS (SELECT DISTINCT site_id, deadline FROM cells),
i AS (SELECT DISTINCT site_id, item_type FROM cells)
SELECT d.site_id, d.deadline, {DEADLINE_RANK_SQL.replace('deadline', 'd.deadline')} AS rank, i.item_type,
       coalesce(c.v, {zero}) AS {measure}
FROM d JOIN i ON i.site_id = d.site_id
LEFT JOIN cells c ON c.site_id = d.site_id AND c.deadline = d.deadline AND c.item_type = i.item_type
"""


ORDER_CROSSTAB_SQL = _crosstab_sql("CAST(count(*) AS BIGINT)", "orders", "CAST(0 AS BIGINT)")
PIECE_CROSSTAB_SQL = _crosstab_sql("CAST(sum(pieces) AS DOUBLE)", "pieces", "0.0")

ITEM_TYPE_TOTALS_SQL = CURRENT_OPEN_ROWS_SQL + """,
t AS (
  SELECT site_id, item_type, CAST(count(*) AS BIGINT) AS orders, CAST(sum(pieces) AS DOUBLE) AS pieces
  FROM open_rows WHERE item_type IS NOT NULL GROUP BY site_id, item_type)
"""

ORDERS_BY_ITEM_TYPE_SQL = ITEM_TYPE_TOTALS_SQL + """
SELECT site_id, item_type, orders,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY orders DESC, item_type) AS INTEGER) AS position
FROM t
"""

PIECES_BY_ITEM_TYPE_SQL = ITEM_TYPE_TOTALS_SQL + "SELECT site_id, item_type, pieces FROM t"

ORDER_SHARE_BY_ITEM_TYPE_SQL = ITEM_TYPE_TOTALS_SQL + """
SELECT site_id, item_type, orders,
       CASE WHEN sum(orders) OVER (PARTITION BY site_id) <> 0
            THEN orders / sum(orders) OVER (PARTITION BY site_id) END AS share
FROM t
"""

PIECE_SHARE_BY_ITEM_TYPE_SQL = ITEM_TYPE_TOTALS_SQL + """
SELECT site_id, item_type, pieces,
       CASE WHEN sum(pieces) OVER (PARTITION BY site_id) <> 0
            THEN pieces / sum(pieces) OVER (PARTITION BY site_id) END AS share
FROM t
"""

TOP_STATUS_BY_ORDERS_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, status, CAST(count(*) AS BIGINT) AS orders,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, status) AS INTEGER) AS position
FROM open_rows GROUP BY site_id, status
QUALIFY position <= 10
"""

TOP_STATUS_BY_MEAN_PIECES_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, status, sum(pieces) / count(*) AS mean_pieces,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY sum(pieces) / count(*) DESC, status) AS INTEGER)
         AS position
FROM open_rows GROUP BY site_id, status
QUALIFY position <= 10
"""

FILTER_DOMAINS_SQL = CURRENT_OPEN_ROWS_SQL + f""",
v AS (
  SELECT DISTINCT site_id, 'deadline' AS dimension, deadline AS value, {DEADLINE_RANK_SQL} AS r
  FROM open_rows WHERE deadline IS NOT NULL
  UNION ALL
  SELECT DISTINCT site_id, 'item_type', item_type, 0 FROM open_rows WHERE item_type IS NOT NULL
  UNION ALL
  SELECT DISTINCT site_id, 'status', status, 0 FROM open_rows WHERE status IS NOT NULL)
SELECT site_id, dimension, value,
       CAST(row_number() OVER (PARTITION BY site_id, dimension ORDER BY r, value) AS INTEGER) AS position
FROM v
"""

DRILLDOWN_SQL = OPEN_ORDERS_SQL

DEADLINE_ORDER_SQL = f"""
SELECT deadline, rank,
       CAST(row_number() OVER (ORDER BY rank, deadline NULLS LAST) AS INTEGER) AS position
FROM (SELECT deadline, {DEADLINE_RANK_SQL} AS rank
      FROM (SELECT DISTINCT tipo_limite AS deadline FROM order_feed))
"""


def carrier_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Open orders and pieces per site and carrier, with each carrier's share of orders.

    A missing carrier is its own group, so the shares of a site add up to 1.
    """
    _, rows = current_open_orders(LandingArea(spark, base), columns=(*S.REPORT_COLUMNS, "transportadora"))
    g = rows.groupBy("site_id", "carrier").agg(F.count("*").alias("orders"), F.sum("pieces").alias("pieces"))
    total = F.sum("orders").over(Window.partitionBy("site_id"))
    return g.select("site_id", "carrier", "orders", "pieces", (F.col("orders") / total).alias("share"))


DUE_FORMAT = "dd/MM/yyyy HH:mm"


def overdue_open_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Open rows of each current backlog whose due time lies before the snapshot.

    The due text (``dd/MM/yyyy HH:mm``) is local wall-clock time at the site,
    compared with the snapshot's local time; unreadable or missing due texts
    are never overdue. ``hours_overdue`` is the difference in hours.
    """
    area = LandingArea(spark, base)
    _, rows = current_open_orders(area, columns=(*S.REPORT_COLUMNS, "dt_limite"))
    rows = with_site_zone(rows, area.sites())
    # Both sides are wall-clock times (TIMESTAMP_NTZ), so the difference is the
    # wall-clock gap whatever the session time zone.
    due = F.try_to_timestamp(F.col("due_text"), F.lit(DUE_FORMAT)).cast("timestamp_ntz")
    now = local_time("snapshot_ts", "zone")
    hours = F.timestamp_diff("MICROSECOND", due, now) / F.lit(3_600_000_000.0)
    return rows.where(due < now).select(
        "site_id", "snapshot_ts", "fetch_id", "row_no", "delivery", "status", "due_text", hours.alias("hours_overdue")
    )


CARRIER_BACKLOG_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, carrier, CAST(count(*) AS BIGINT) AS orders, CAST(sum(pieces) AS DOUBLE) AS pieces,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM open_rows GROUP BY site_id, carrier
"""

OVERDUE_OPEN_DELIVERIES_SQL = CURRENT_OPEN_ROWS_SQL + """,
t AS (
  SELECT o.*, try_strptime(o.due_text, '%d/%m/%Y %H:%M') AS due,
         timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), o.snapshot_ts) AS now
  FROM open_rows o LEFT JOIN sites s ON s.site_id = o.site_id)
SELECT site_id, snapshot_ts, fetch_id, row_no, delivery, status, due_text,
       (epoch_us(now) - epoch_us(due)) / 3600000000.0 AS hours_overdue
FROM t WHERE due < now
"""


def order_feed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed order row with its raw fields, read under the explicit schema."""
    feed = LandingArea(spark, base).order_feed()
    return S.distinct_rows(feed.select("fetch_id", "row_no", "site_id", "snapshot_ts", *S.RAW_ORDER_COLUMNS))


def open_order_count(spark: SparkSession, base: str) -> DataFrame:
    """Open rows of each site's current backlog (0 when none)."""
    return backlog_kpis(spark, base).select("site_id", "snapshot_ts", "open_orders")


def open_piece_total(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of each site's open rows (0 when none)."""
    return backlog_kpis(spark, base).select("site_id", "snapshot_ts", "open_pieces")


def pieces_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Open pieces divided by open rows per site, unrounded (0 when none)."""
    return backlog_kpis(spark, base).select("site_id", "snapshot_ts", "pieces_per_order")


def distinct_status_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct status texts among each site's open rows."""
    return backlog_kpis(spark, base).select("site_id", "snapshot_ts", "distinct_statuses")


ORDER_FEED_SCAN_SQL = """
SELECT DISTINCT fetch_id, row_no, site_id, snapshot_ts, entrega, qt_pecas, status, tipo_limite, tipo_item, canal,
       transportadora, obs, id_pedido, dt_limite, cep_destino, peso_kg
FROM order_feed
"""
OPEN_ORDER_COUNT_SQL = f"SELECT site_id, snapshot_ts, open_orders FROM ({BACKLOG_KPIS_SQL})"
OPEN_PIECE_TOTAL_SQL = f"SELECT site_id, snapshot_ts, open_pieces FROM ({BACKLOG_KPIS_SQL})"
PIECES_PER_ORDER_SQL = f"SELECT site_id, snapshot_ts, pieces_per_order FROM ({BACKLOG_KPIS_SQL})"
DISTINCT_STATUS_COUNT_SQL = f"SELECT site_id, snapshot_ts, distinct_statuses FROM ({BACKLOG_KPIS_SQL})"
