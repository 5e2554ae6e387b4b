"""Feed audits, quality reports, listings, local times and formats over a landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.config import BILLING_ANSWER_KEYS, ORDER_FEED
from orderpulse.functions import (
    format_display_time,
    format_iso_local,
    format_mean,
    format_quantity,
    format_stamp,
    hour_label,
    is_number,
    local_time,
    to_number,
)
from orderpulse.operators import quality as Q
from orderpulse.operators import snapshots as S
from orderpulse.operators.billing import with_site_zone
from orderpulse.plans.backlog_reports import BACKLOG_KPIS_SQL, backlog_kpis, number_sql
from orderpulse.plans.storage import new_run_dir, stored_list, write_table
from orderpulse.sources.tables import LandingArea


def feed_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether every logged request succeeded, its row count and failure reason."""
    a = LandingArea(spark, base)
    return Q.feed_audit(a.fetch_log(), a.order_feed(), a.billing_feed(), a.feed_pages())


def feed_outages(spark: SparkSession, base: str) -> DataFrame:
    """When each site's feeds were down, for how many rounds, and the first error."""
    a = LandingArea(spark, base)
    audit = Q.feed_audit(a.fetch_log(), a.order_feed(), a.billing_feed(), a.feed_pages(), carry=("start_row",))
    return Q.feed_outages(audit).select("site_id", "feed", "started_at", "recovered_at", "n_rounds", "first_error")


def order_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing and unusable values per site and order field."""
    a = LandingArea(spark, base)
    return Q.order_quality(a.order_feed(), a.status_stages())


def billing_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Billing rows without an hour, with bad quantities, late or repeated, per site and feed."""
    a = LandingArea(spark, base)
    return Q.billing_quality(a.billing_feed(), a.sites())


def snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Pages requested and landed, rows and completeness of every order snapshot."""
    a = LandingArea(spark, base)
    return S.snapshot_completeness(a.fetch_log(), a.order_feed())


def late_landing_report(spark: SparkSession, base: str, late_after: float = 3600.0) -> DataFrame:
    """How late pages land and how many land after a newer snapshot's page."""
    a = LandingArea(spark, base)
    pages = Q.landed_pages(a.order_feed(), a.billing_feed(), a.feed_pages())
    return Q.late_landing(pages, a.fetch_log(), late_after)


def duplicate_landing_report(spark: SparkSession, base: str) -> DataFrame:
    """Pages whose rows were landed more than once, per landed table."""
    a = LandingArea(spark, base)
    return Q.duplicate_landings(a.order_feed(), "order_feed").unionByName(
        Q.duplicate_landings(a.billing_feed(), "billing_feed")
    )


def unknown_status_report(spark: SparkSession, base: str) -> DataFrame:
    """Status texts matching no known status, with counts and first and last sightings."""
    a = LandingArea(spark, base)
    return Q.unknown_statuses(a.order_feed(), a.status_stages())


def paged_feed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every landed order page joined into one ordered listing per snapshot.

    ``position`` is the page's start row plus the row number minus one; no
    page limit applies. The start rows are joined on the page id; they are
    broadcast while their list is short.
    """
    a = LandingArea(spark, base)
    rows = S.distinct_rows(
        a.order_feed().select("fetch_id", "row_no", "site_id", "snapshot_ts", *S.RAW_ORDER_COLUMNS)
    )
    starts = stored_list(a.fetch_log().where(F.col("feed") == ORDER_FEED).select("fetch_id", "start_row"), "page_starts")
    listed = rows.join(starts, "fetch_id", "inner")
    position = (F.col("start_row").cast("bigint") + F.col("row_no") - 1).alias("position")
    return listed.select("site_id", "snapshot_ts", position, "fetch_id", *S.RAW_ORDER_COLUMNS)


def paged_billing_scan(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every landed billing page joined into one ordered listing per site, feed and snapshot.

    ``position`` is that of `paged_feed_scan`. Listings that may go on beyond their
    last requested page are written to the table ``unfinished_listings`` under ``out``.
    """
    a = LandingArea(spark, base)
    path = f"{out or new_run_dir(spark, 'paged_billing_scan')}/unfinished_listings"
    write_table(Q.unfinished_listings(a.fetch_log(), a.billing_feed()), path)
    fields = ("business_date", *[k.lower() for k in BILLING_ANSWER_KEYS])
    rows = S.distinct_rows(a.billing_feed().select("site_id", "feed", "snapshot_ts", "fetch_id", "row_no", *fields))
    listed = rows.join(a.fetch_log().select("fetch_id", "start_row"), "fetch_id")
    position = (F.col("start_row").cast("bigint") + F.col("row_no") - 1).alias("position")
    return listed.select("site_id", "feed", "snapshot_ts", position, "fetch_id", "row_no", *fields)


def _request_times(area: LandingArea) -> DataFrame:
    requests = with_site_zone(area.fetch_log().select("fetch_id", "site_id", "requested_at"), area.sites())
    return requests.withColumn("local", local_time("requested_at", "zone"))


def local_time_report(spark: SparkSession, base: str) -> DataFrame:
    """Each request's time as local wall-clock text at its site."""
    t = _request_times(LandingArea(spark, base))
    return t.select("fetch_id", "zone", format_iso_local("local").alias("local_time"))


def local_hour_report(spark: SparkSession, base: str) -> DataFrame:
    """Each request's local hour of day at its site."""
    t = _request_times(LandingArea(spark, base))
    return t.select("fetch_id", F.hour("local").cast("int").alias("local_hour"))


def format_times(spark: SparkSession, base: str) -> DataFrame:
    """Each request's local display time, export stamp and hour label."""
    t = _request_times(LandingArea(spark, base))
    return t.select(
        "fetch_id",
        format_display_time("local").alias("display"),
        format_stamp("local").alias("stamp"),
        hour_label(F.hour("local")).alias("hour_label"),
    )


def format_quantity_report(spark: SparkSession, base: str) -> DataFrame:
    """Billed quantities that are numbers, with their display text."""
    rows = S.distinct_rows(LandingArea(spark, base).billing_feed().select("fetch_id", "row_no", "faturados"))
    rows = rows.where(is_number("faturados")).withColumn("value", to_number("faturados", None))
    return rows.select("fetch_id", "row_no", "value", format_quantity("value").alias("text"))


def format_mean_report(spark: SparkSession, base: str) -> DataFrame:
    """Each site's pieces per open order with one decimal and a decimal comma."""
    kpis = backlog_kpis(spark, base)
    return kpis.select("site_id", "pieces_per_order", format_mean("pieces_per_order").alias("text"))


def fetch_latency_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency per feed.

    ``percentile_approx`` keeps a bounded sketch per feed and merges partial
    sketches, so no feed's latencies are gathered in one place.
    """
    log = LandingArea(spark, base).fetch_log().where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return log.groupBy("feed").agg(F.count("*").alias("n"), q.alias("q")).select(
        "feed", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_distinct_deliveries(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Row count and estimated distinct delivery texts per site (HyperLogLog++)."""
    feed = LandingArea(spark, base).order_feed()
    return feed.groupBy("site_id").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("entrega", rsd).cast("double").alias("deliveries")
    )


# Reference SQL (DuckDB) over the landed tables registered under their names.

SNAPSHOT_COMPLETENESS_SQL = """
WITH r AS (SELECT fetch_id, count(DISTINCT row_no) AS n FROM order_feed GROUP BY fetch_id)
SELECT f.site_id, f.snapshot_ts, CAST(count(*) AS INTEGER) AS n_pages, CAST(count(r.n) AS INTEGER) AS n_pages_landed,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_rows, count(r.n) = count(*) AS complete
FROM fetch_log f LEFT JOIN r ON r.fetch_id = f.fetch_id WHERE f.feed = 'PEDIDOS'
GROUP BY f.site_id, f.snapshot_ts
"""


def _bad_number_sql(column: str) -> str:
    return f"({column} IS NOT NULL AND {number_sql(column, 'NULL')} IS NULL)"


ORDER_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT fetch_id, row_no, site_id, entrega, qt_pecas, status, tipo_limite FROM order_feed),
k AS (SELECT r.*, s.status IS NOT NULL AS known FROM r LEFT JOIN status_stages s ON s.status = r.status),
f AS (
  SELECT site_id, 'entrega' AS field, entrega IS NULL AS is_null, {_bad_number_sql('entrega')} AS is_bad FROM k
  UNION ALL SELECT site_id, 'qt_pecas', qt_pecas IS NULL, {_bad_number_sql('qt_pecas')} FROM k
  UNION ALL SELECT site_id, 'status', status IS NULL, status IS NOT NULL AND NOT known FROM k
  UNION ALL SELECT site_id, 'tipo_limite', tipo_limite IS NULL,
    tipo_limite IS NOT NULL AND tipo_limite NOT IN ('Data Limite', 'D+1', 'D+2', 'D+3', 'D+4+') FROM k)
SELECT site_id, field, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE is_null) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE is_bad) AS BIGINT) AS n_bad
FROM f GROUP BY site_id, field
"""

BILLING_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT fetch_id, row_no, site_id, feed, snapshot_ts, periodo, faturados FROM billing_feed),
h AS (SELECT r.*, try_cast(regexp_extract(periodo, '([0-9]{{2}})', 1) AS INTEGER) AS hr,
             hour(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), r.snapshot_ts)) AS snapshot_hour
      FROM r LEFT JOIN sites s ON s.site_id = r.site_id)
SELECT site_id, feed, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE hr IS NULL) AS BIGINT) AS n_no_hour,
       CAST(count(*) FILTER (WHERE faturados IS NULL) AS BIGINT) AS n_null_invoiced,
       CAST(count(*) FILTER (WHERE {_bad_number_sql('faturados')}) AS BIGINT) AS n_bad_invoiced,
       CAST(count(*) FILTER (WHERE hr > snapshot_hour) AS BIGINT) AS n_after_cutoff,
       CAST(count(hr) - count(DISTINCT CASE WHEN hr IS NOT NULL THEN (fetch_id, hr) END) AS BIGINT) AS n_repeated_hour
FROM h GROUP BY site_id, feed
"""

LATE_LANDING_REPORT_SQL = """
WITH pages AS (
  SELECT fetch_id, min(landed_at) AS landed_at FROM (
    SELECT fetch_id, landed_at FROM order_feed UNION ALL SELECT fetch_id, landed_at FROM billing_feed
    UNION ALL SELECT fetch_id, landed_at FROM feed_pages) GROUP BY fetch_id),
p AS (SELECT f.site_id, f.feed, f.snapshot_ts, p.landed_at,
             (epoch_us(p.landed_at) - epoch_us(f.requested_at)) / 1000000.0 AS delay_s
      FROM pages p JOIN fetch_log f ON f.fetch_id = p.fetch_id)
SELECT a.site_id, a.feed, CAST(count(*) AS BIGINT) AS n_pages,
       CAST(count(*) FILTER (WHERE a.delay_s > 3600) AS BIGINT) AS n_late, max(a.delay_s) AS max_delay_s,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM p b WHERE b.site_id = a.site_id AND b.feed = a.feed AND b.snapshot_ts > a.snapshot_ts
           AND b.landed_at < a.landed_at)) AS BIGINT) AS n_out_of_order
FROM p a GROUP BY a.site_id, a.feed
"""

DUPLICATE_LANDING_REPORT_SQL = """
WITH o AS (SELECT fetch_id, row_no, count(*) AS c FROM order_feed GROUP BY ALL),
b AS (SELECT fetch_id, row_no, count(*) AS c FROM billing_feed GROUP BY ALL)
SELECT 'order_feed' AS source, fetch_id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(max(c) AS INTEGER) AS copies FROM o GROUP BY fetch_id HAVING max(c) > 1
UNION ALL
SELECT 'billing_feed', fetch_id, CAST(sum(c) AS BIGINT), CAST(count(*) AS BIGINT), CAST(max(c) AS INTEGER)
FROM b GROUP BY fetch_id HAVING max(c) > 1
"""

UNKNOWN_STATUS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT fetch_id, row_no, site_id, snapshot_ts, status FROM order_feed WHERE status IS NOT NULL)
SELECT status, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT site_id) AS BIGINT) AS n_sites,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM r WHERE status NOT IN (SELECT status FROM status_stages) GROUP BY status
"""

PAGED_BILLING_SCAN_SQL = """
SELECT DISTINCT b.site_id, b.feed, b.snapshot_ts, CAST(f.start_row AS BIGINT) + b.row_no - 1 AS position, b.fetch_id, b.row_no,
       b.business_date, b.periodo, b.faturados, b.expedidos, b.incluidos, b.aprovados
FROM billing_feed b JOIN fetch_log f ON f.fetch_id = b.fetch_id
"""

PAGED_FEED_SCAN_SQL = """
SELECT o.site_id, o.snapshot_ts, CAST(f.start_row + o.row_no - 1 AS BIGINT) AS position, o.fetch_id, o.entrega,
       o.qt_pecas, o.status, o.tipo_limite, o.tipo_item, o.canal, o.transportadora, o.obs, o.id_pedido,
       o.dt_limite, o.cep_destino, o.peso_kg
FROM (SELECT DISTINCT * FROM order_feed) o JOIN fetch_log f ON f.fetch_id = o.fetch_id
"""

REQUEST_TIMES_SQL = """
WITH t AS (
  SELECT f.fetch_id, coalesce(s.time_zone, 'America/Sao_Paulo') AS zone,
         timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), f.requested_at) AS local
  FROM fetch_log f LEFT JOIN sites s ON s.site_id = f.site_id)
"""

LOCAL_TIME_REPORT_SQL = REQUEST_TIMES_SQL + "SELECT fetch_id, zone, strftime(local, '%Y-%m-%d %H:%M:%S') AS local_time FROM t"
LOCAL_HOUR_REPORT_SQL = REQUEST_TIMES_SQL + "SELECT fetch_id, CAST(hour(local) AS INTEGER) AS local_hour FROM t"
FORMAT_TIMES_SQL = REQUEST_TIMES_SQL + """
SELECT fetch_id, strftime(local, '%d/%m/%Y %H:%M:%S') AS display, strftime(local, '%Y%m%d_%H%M') AS stamp,
       lpad(CAST(hour(local) AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM t
"""

FORMAT_QUANTITY_REPORT_SQL = f"""
SELECT fetch_id, row_no, {number_sql('faturados', 'NULL')} AS value,
       replace(format('{{:,.0f}}', {number_sql('faturados', 'NULL')}), ',', '.') AS text
FROM (SELECT DISTINCT fetch_id, row_no, faturados FROM billing_feed)
WHERE {number_sql('faturados', 'NULL')} IS NOT NULL
"""


FEED_AUDIT_SQL = """
WITH landed AS (
  SELECT fetch_id, count(DISTINCT row_no) AS n
  FROM (SELECT fetch_id, row_no FROM order_feed UNION ALL SELECT fetch_id, row_no FROM billing_feed)
  GROUP BY fetch_id),
pages AS (
  SELECT fetch_id, body,
         CASE WHEN try(json_valid(body)) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM feed_pages),
idx AS (SELECT fetch_id, body, unnest(range(n::BIGINT)) AS i FROM pages WHERE n IS NOT NULL),
bad AS (SELECT DISTINCT fetch_id FROM idx WHERE json_type(json_extract(body, '$[' || i || ']')) <> 'OBJECT'),
answers AS (
  SELECT p.fetch_id, p.body IS NOT NULL AS has_page, p.n IS NOT NULL AND b.fetch_id IS NULL AS valid,
         CASE WHEN p.n IS NOT NULL AND b.fetch_id IS NULL THEN p.n ELSE 0 END AS n_page
  FROM pages p LEFT JOIN bad b ON b.fetch_id = p.fetch_id),
a AS (
  SELECT f.fetch_id, f.site_id, f.feed, f.snapshot_ts, f.http_status, a.has_page, a.valid,
         CAST(coalesce(a.n_page, l.n, 0) AS BIGINT) AS n_rows
  FROM fetch_log f LEFT JOIN landed l ON l.fetch_id = f.fetch_id LEFT JOIN answers a ON a.fetch_id = f.fetch_id)
SELECT fetch_id, site_id, feed, snapshot_ts, coalesce(http_status = 200, false) AND n_rows > 0 AS ok, n_rows,
  CASE WHEN coalesce(http_status = 200, false) AND n_rows > 0 THEN NULL
       WHEN http_status IS NULL THEN 'timeout'
       WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
       WHEN has_page AND NOT valid THEN 'malformed'
       ELSE 'empty' END AS error
FROM a
"""

FEED_OUTAGES_SQL = f"""WITH audit AS ({FEED_AUDIT_SQL}),
failures AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.site_id, a.feed, a.snapshot_ts ORDER BY f.start_row, a.fetch_id) AS place
  FROM audit a JOIN (SELECT DISTINCT fetch_id, start_row FROM fetch_log) f ON f.fetch_id = a.fetch_id WHERE NOT a.ok),
rounds AS (
  SELECT r.site_id, r.feed, r.snapshot_ts, e.fetch_id IS NOT NULL AS failed, e.error
  FROM (SELECT DISTINCT site_id, feed, snapshot_ts FROM fetch_log) r
  LEFT JOIN failures e ON e.place = 1 AND e.site_id = r.site_id AND e.feed = r.feed AND e.snapshot_ts = r.snapshot_ts),
ended AS (
  SELECT b.*, (SELECT min(n.snapshot_ts) FROM rounds n WHERE NOT n.failed AND n.site_id = b.site_id AND n.feed = b.feed
               AND n.snapshot_ts > b.snapshot_ts) AS recovered_at
  FROM rounds b WHERE b.failed),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, feed, recovered_at ORDER BY snapshot_ts) AS place FROM ended)
SELECT site_id, feed, min(snapshot_ts) AS started_at, recovered_at, count(*) AS n_rounds,
       any_value(error) FILTER (place = 1) AS first_error
FROM numbered GROUP BY site_id, feed, recovered_at
"""

FORMAT_MEAN_REPORT_SQL = (
    "SELECT site_id, pieces_per_order, replace(format('{:.1f}', pieces_per_order), '.', ',') AS text FROM ("
    + BACKLOG_KPIS_SQL
    + ")"
)


def site_refresh_cadence(spark: SparkSession, base: str) -> DataFrame:
    """Rounds per site and feed, the gaps between consecutive rounds, and failed rounds.

    A round is one ``snapshot_ts`` of a site and feed; it failed when any of
    its requests did not answer 200. Gaps are in minutes. The window runs over
    one row per round of a site and feed.
    """
    log = LandingArea(spark, base).fetch_log()
    rounds = log.groupBy("site_id", "feed", "snapshot_ts").agg(
        F.count("*").alias("n_requests"), F.count(F.when(F.col("http_status") == 200, True)).alias("n_ok")
    )
    prev = F.lag("snapshot_ts").over(Window.partitionBy("site_id", "feed").orderBy("snapshot_ts"))
    rounds = rounds.withColumn("gap", (F.unix_micros("snapshot_ts") - F.unix_micros(prev)) / F.lit(60_000_000.0))
    return rounds.groupBy("site_id", "feed").agg(
        F.count("*").alias("n_rounds"),
        F.avg("gap").alias("mean_gap_minutes"),
        F.max("gap").alias("max_gap_minutes"),
        F.count(F.when(F.col("n_ok") < F.col("n_requests"), True)).alias("n_failed_rounds"),
    )


SITE_REFRESH_CADENCE_SQL = """
WITH r AS (
  SELECT site_id, feed, snapshot_ts, count(*) AS n_requests, count(*) FILTER (WHERE http_status = 200) AS n_ok
  FROM fetch_log GROUP BY site_id, feed, snapshot_ts),
g AS (
  SELECT *, (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER (PARTITION BY site_id, feed ORDER BY snapshot_ts)))
            / 60000000.0 AS gap
  FROM r)
SELECT site_id, feed, CAST(count(*) AS BIGINT) AS n_rounds, avg(gap) AS mean_gap_minutes, max(gap) AS max_gap_minutes,
       CAST(count(*) FILTER (WHERE n_ok < n_requests) AS BIGINT) AS n_failed_rounds
FROM g GROUP BY site_id, feed
"""
