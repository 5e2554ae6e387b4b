"""Intraday billing reports over a landing area, one function per report.

All reports start from the hourly table of ``orderpulse.operators.billing``:
newest snapshot per hour, cutoff at each snapshot's local hour, hours without
the all-channel feed dropped and missing channels counted as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.config import DISTRIBUTION_FEED, TOTAL_FEED, TRANSFER_FEED
from orderpulse.functions import extract_hour, format_quantity, hour_label
from orderpulse.operators import billing as BL
from orderpulse.operators.snapshots import distinct_rows
from orderpulse.plans.storage import ensure_checkpoint_dir
from orderpulse.sources.tables import LandingArea

HOURLY_COLUMNS = ("site_id", "business_date", "hr", "total", "trf", "dist")
REFRESH_COLUMNS = (*HOURLY_COLUMNS, "net", "cum_total", "cum_trf", "cum_dist", "cum_net")


def billing_rows(
    area: LandingArea, landed_before=None, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Landed billing rows, optionally only those landed by ``landed_before`` or
    of business dates in [``start_date``, ``end_date``]; both filters reach the scan."""
    feed = area.billing_feed()
    if landed_before is not None:
        feed = feed.where(F.col("landed_at") <= F.lit(landed_before).cast("timestamp"))
    if start_date is not None:
        feed = feed.where(F.col("business_date") >= F.lit(start_date))
    if end_date is not None:
        feed = feed.where(F.col("business_date") <= F.lit(end_date))
    return feed


def hourly(
    spark: SparkSession, base: str, landed_before=None, start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """The hourly table of a landing area, optionally as known at ``landed_before``
    and limited to business dates in [``start_date``, ``end_date``]."""
    area = LandingArea(spark, base)
    return BL.hourly_table(billing_rows(area, landed_before, start_date, end_date), area.sites())


def reusable_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The hourly table computed once and checkpointed to the shared folder.

    For reports that read the hourly table several times: the table is small
    (at most 24 rows per site and day), while recomputing it would scan and
    shuffle the raw billing rows again for every use.
    """
    ensure_checkpoint_dir(spark)
    return hourly(spark, base).checkpoint(eager=True)


def hourly_net(spark: SparkSession, base: str, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """Hourly table with switches applied and net sales."""
    return BL.net_sales(BL.channel_toggle(hourly(spark, base), include_trf, include_dist))


def coerce_billing_measures(spark: SparkSession, base: str) -> DataFrame:
    """The four quantities of every distinct billing row as numbers."""
    rows = distinct_rows(
        LandingArea(spark, base).billing_feed().select(
            "fetch_id", "row_no", "feed", "periodo", "faturados", "expedidos", "incluidos", "aprovados"
        )
    )
    return BL.coerce_billing_measures(rows).select(
        "fetch_id", "row_no", "feed", "periodo", "invoiced", "shipped", "entered", "approved"
    )


def extract_hour_labels(spark: SparkSession, base: str) -> DataFrame:
    """Naive hour of every distinct billing row's period label."""
    rows = distinct_rows(LandingArea(spark, base).billing_feed().select("fetch_id", "row_no", "periodo"))
    return rows.withColumn("hr", extract_hour("periodo"))


def valid_hours(spark: SparkSession, base: str) -> DataFrame:
    """Distinct billing rows that have a readable hour, with that hour."""
    rows = distinct_rows(
        LandingArea(spark, base).billing_feed().select(
            "fetch_id", "row_no", "site_id", "feed", "business_date", "snapshot_ts", "periodo"
        )
    )
    rows = rows.withColumn("hr", extract_hour("periodo")).where(F.col("hr").isNotNull())
    return rows.select("fetch_id", "row_no", "site_id", "feed", "business_date", "snapshot_ts", "hr")


def cutoff_hours(spark: SparkSession, base: str, as_of_hour: int | None = None) -> DataFrame:
    """Distinct billing rows up to their snapshot's local hour (and ``as_of_hour``)."""
    area = LandingArea(spark, base)
    rows = BL.hour_rows(area.billing_feed(), area.sites())
    if as_of_hour is not None:
        rows = rows.where(F.col("hr") <= F.lit(int(as_of_hour)))
    rows = rows.select("fetch_id", "row_no", "site_id", "feed", "business_date", "snapshot_ts", "hr")
    return distinct_rows(rows)


def latest_billing_hours(spark: SparkSession, base: str) -> DataFrame:
    """Newest billed quantity per site, day, feed and hour, after restatements."""
    area = LandingArea(spark, base)
    rows = BL.hour_rows(area.billing_feed(), area.sites())
    return BL.latest_hours(BL.snapshot_hour_sums(rows)).select(
        "site_id", "business_date", "feed", "hr", "invoiced", "snapshot_ts"
    )


def align_channels(spark: SparkSession, base: str) -> DataFrame:
    """total, trf and dist side by side for every billed hour."""
    return hourly(spark, base).select(*HOURLY_COLUMNS)


def channel_toggle(spark: SparkSession, base: str, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """The hourly table with switched-off channels counted as 0."""
    return BL.channel_toggle(hourly(spark, base), include_trf, include_dist).select(*HOURLY_COLUMNS)


def net_sales(spark: SparkSession, base: str, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """Net sales per hour: total minus transfers minus distribution."""
    return hourly_net(spark, base, include_trf, include_dist).select(*HOURLY_COLUMNS, "net")


def net_sign(spark: SparkSession, base: str) -> DataFrame:
    """Hours flagged by negative net sales (zero is not negative)."""
    return hourly_net(spark, base).select(*BL.HOUR_KEYS, "net", (F.col("net") < 0).alias("is_negative"))


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative total, trf, dist and net through each site's day."""
    return BL.running_totals(hourly_net(spark, base)).select(
        *BL.HOUR_KEYS, "net", "cum_total", "cum_trf", "cum_dist", "cum_net"
    )


def intraday_hourly(
    spark: SparkSession, base: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Hourly table with net sales and running totals (both channels on)."""
    net = BL.net_sales(hourly(spark, base, start_date=start_date, end_date=end_date))
    return BL.running_totals(net).select(*REFRESH_COLUMNS)


def billing_report(spark: SparkSession, base: str, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """Formatted hourly billing table; switched-off channels have no columns."""
    table = BL.running_totals(hourly_net(spark, base, include_trf, include_dist))
    measures = ["total"]
    measures += ["trf"] if include_trf else []
    measures += ["dist"] if include_dist else []
    measures += ["net", "cum_total"]
    measures += ["cum_trf"] if include_trf else []
    measures += ["cum_dist"] if include_dist else []
    measures += ["cum_net"]
    return table.select(
        *BL.HOUR_KEYS, hour_label("hr").alias("hora"), *[format_quantity(m).alias(m) for m in measures]
    )


def channel_series(spark: SparkSession, base: str, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """Hourly and cumulative series for total, enabled channels and net."""
    return BL.channel_series(hourly_net(spark, base, include_trf, include_dist), include_trf, include_dist).select(
        *BL.HOUR_KEYS, "series", "value", "cum_value"
    )


def billing_totals(spark: SparkSession, base: str) -> DataFrame:
    """Day sums of total, trf, dist and net per site."""
    return BL.day_totals(hourly_net(spark, base)).select(*BL.DAY_KEYS, "total", "trf", "dist", "net")


def billing_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Last billed hour, hour count and 'HH:00' label per site and day."""
    return BL.coverage(hourly(spark, base)).withColumn("label", hour_label("last_hour"))


def sort_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly totals with their 1-based hour position within the site's day."""
    order = Window.partitionBy(*BL.DAY_KEYS).orderBy("hr")
    return hourly(spark, base).select(
        *BL.HOUR_KEYS, "total", F.row_number().over(order).cast("int").alias("position")
    )


def billing_same_hour_comparison(spark: SparkSession, base: str, as_of_hour: int = 14) -> DataFrame:
    """Cumulative net up to ``as_of_hour`` against the day before and a week before.

    The comparison joins a small per-day table to itself on shifted dates.
    """
    net = hourly_net(spark, base)
    days = net.groupBy(*BL.DAY_KEYS).agg(
        F.coalesce(F.sum(F.when(F.col("hr") <= F.lit(int(as_of_hour)), F.col("net"))), F.lit(0.0)).alias("cum_net")
    )
    prev = days.select("site_id", "business_date", F.col("cum_net").alias("_v"))
    day_before = prev.select(
        "site_id", F.date_add("business_date", 1).alias("business_date"), F.col("_v").alias("prev_day_cum_net")
    )
    week_before = prev.select(
        "site_id", F.date_add("business_date", 7).alias("business_date"), F.col("_v").alias("prev_week_cum_net")
    )
    out = days.join(day_before, list(BL.DAY_KEYS), "left").join(week_before, list(BL.DAY_KEYS), "left")
    return out.select(
        *BL.DAY_KEYS,
        "cum_net",
        "prev_day_cum_net",
        "prev_week_cum_net",
        (F.col("cum_net") - F.col("prev_day_cum_net")).alias("change_vs_prev_day"),
    )


def billing_as_of_instant(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Daily totals as known at ``as_of`` (pages landed up to then); None means now."""
    net = BL.net_sales(hourly(spark, base, landed_before=as_of))
    return net.groupBy(*BL.DAY_KEYS).agg(
        *[F.sum(m).alias(m) for m in BL.RUNNING], F.max("hr").alias("last_hour")
    )


def cross_site_hourly_net(spark: SparkSession, base: str) -> DataFrame:
    """Hourly total, trf, dist and net summed over all sites per local date and hour."""
    net = hourly_net(spark, base)
    return net.groupBy("business_date", "hr").agg(
        *[F.sum(m).alias(m) for m in BL.RUNNING], F.count("*").alias("n_sites")
    )


def site_billing_ranking(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` sites by day net sales per date, ties by site id."""
    days = BL.day_totals(hourly_net(spark, base))
    order = Window.partitionBy("business_date").orderBy(F.desc("net"), F.asc("site_id"))
    ranked = days.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select("business_date", "site_id", "position", "net", "total")


def negative_net_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per site: hours, hours with negative net, their net sum and the worst net."""
    net = hourly_net(spark, base)
    negative = F.col("net") < 0
    return net.groupBy("site_id").agg(
        F.count("*").alias("n_hours"),
        F.count(F.when(negative, True)).alias("n_negative"),
        F.coalesce(F.sum(F.when(negative, F.col("net"))), F.lit(0.0)).alias("negative_sum"),
        F.min(F.when(negative, F.col("net"))).alias("worst_net"),
    )


def billing_channel_share(spark: SparkSession, base: str) -> DataFrame:
    """Daily shares of transfers, distribution and net sales in the total."""
    days = BL.day_totals(hourly_net(spark, base))
    nonzero = F.col("total") != 0
    return days.select(
        *BL.DAY_KEYS,
        "total",
        *[F.when(nonzero, F.col(m) / F.col("total")).alias(f"{m}_share") for m in ("trf", "dist", "net")],
    )


def billing_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How often each billed hour was restated across snapshots, and by how much."""
    area = LandingArea(spark, base)
    sums = BL.snapshot_hour_sums(BL.hour_rows(area.billing_feed(), area.sites()))
    return sums.groupBy(*BL.FEED_HOUR_KEYS).agg(
        F.count("*").alias("n_snapshots"),
        F.count_distinct("invoiced").alias("n_values"),
        F.min_by("invoiced", "snapshot_ts").alias("first_value"),
        F.max_by("invoiced", "snapshot_ts").alias("last_value"),
    ).withColumn("change", F.col("last_value") - F.col("first_value"))


def approx_hourly_total_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each site's hourly totals (approximate).

    ``percentile_approx`` keeps a bounded sketch per site (rank error at most
    1/accuracy) instead of sorting all values, and returns values that occur.
    """
    h = hourly(spark, base)
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return h.groupBy("site_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "site_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


# Reference SQL (DuckDB) stating what each report returns over the landed
# tables registered as views under their own names. Tests compare the Spark
# reports with these.

NUMBER_PATTERN_SQL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_sql(column: str, default: str = "0.0") -> str:
    """SQL for a feed text read as a number, ``default`` when it is not one."""
    return (
        f"coalesce(CASE WHEN regexp_matches({column}, '{NUMBER_PATTERN_SQL}') "
        f"THEN try_cast(trim({column}) AS DOUBLE) END, {default})"
    )


HOUR_SQL = "try_cast(regexp_extract(periodo, '([0-9]{2})', 1) AS INTEGER)"

HOURLY_TABLE_SQL = f"""WITH
b AS (SELECT DISTINCT fetch_id, row_no, site_id, feed, business_date, snapshot_ts, landed_at, periodo,
             faturados, expedidos, incluidos, aprovados FROM billing_feed),
h AS (
  SELECT b.*, {HOUR_SQL} AS hr,
         hour(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), b.snapshot_ts)) AS snapshot_hour
  FROM b LEFT JOIN sites s ON s.site_id = b.site_id),
kept AS (
  SELECT *, {number_sql('faturados')} AS invoiced, {number_sql('expedidos')} AS shipped,
         {number_sql('incluidos')} AS entered, {number_sql('aprovados')} AS approved
  FROM h WHERE hr IS NOT NULL AND hr <= snapshot_hour),
snap AS (
  SELECT site_id, business_date, feed, hr, snapshot_ts, sum(invoiced) AS invoiced, sum(shipped) AS shipped,
         sum(entered) AS entered, sum(approved) AS approved
  FROM kept GROUP BY site_id, business_date, feed, hr, snapshot_ts),
latest AS (
  SELECT site_id, business_date, feed, hr, arg_max(invoiced, snapshot_ts) AS invoiced,
         arg_max(shipped, snapshot_ts) AS shipped, arg_max(entered, snapshot_ts) AS entered,
         arg_max(approved, snapshot_ts) AS approved, max(snapshot_ts) AS snapshot_ts
  FROM snap GROUP BY site_id, business_date, feed, hr),
hourly AS (
  SELECT site_id, business_date, CAST(hr AS INTEGER) AS hr,
         max(invoiced) FILTER (WHERE feed = 'TODOS') AS total,
         coalesce(max(invoiced) FILTER (WHERE feed = 'TRF'), 0.0) AS trf,
         coalesce(max(invoiced) FILTER (WHERE feed = 'DIST'), 0.0) AS dist,
         max(shipped) FILTER (WHERE feed = 'TODOS') AS shipped,
         max(entered) FILTER (WHERE feed = 'TODOS') AS entered,
         max(approved) FILTER (WHERE feed = 'TODOS') AS approved
  FROM latest GROUP BY site_id, business_date, hr
  HAVING count(*) FILTER (WHERE feed = 'TODOS') > 0),
net AS (SELECT *, total - trf - dist AS net FROM hourly),
run AS (
  SELECT *,
    sum(total) OVER w AS cum_total, sum(trf) OVER w AS cum_trf, sum(dist) OVER w AS cum_dist,
    sum(net) OVER w AS cum_net
  FROM net WINDOW w AS (PARTITION BY site_id, business_date ORDER BY hr ROWS UNBOUNDED PRECEDING))
"""

COERCE_BILLING_MEASURES_SQL = f"""
SELECT fetch_id, row_no, feed, periodo, {number_sql('faturados')} AS invoiced,
       {number_sql('expedidos')} AS shipped, {number_sql('incluidos')} AS entered,
       {number_sql('aprovados')} AS approved
FROM (SELECT DISTINCT fetch_id, row_no, feed, periodo, faturados, expedidos, incluidos, aprovados FROM billing_feed)
"""

EXTRACT_HOUR_SQL = f"""
SELECT fetch_id, row_no, periodo, {HOUR_SQL} AS hr
FROM (SELECT DISTINCT fetch_id, row_no, periodo FROM billing_feed)
"""

VALID_HOURS_SQL = f"""
SELECT fetch_id, row_no, site_id, feed, business_date, snapshot_ts, {HOUR_SQL} AS hr
FROM (SELECT DISTINCT fetch_id, row_no, site_id, feed, business_date, snapshot_ts, periodo FROM billing_feed)
WHERE {HOUR_SQL} IS NOT NULL
"""

CUTOFF_HOURS_SQL = HOURLY_TABLE_SQL + """
SELECT fetch_id, row_no, site_id, feed, business_date, snapshot_ts, hr FROM kept
"""

LATEST_BILLING_HOURS_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, feed, CAST(hr AS INTEGER) AS hr, invoiced, snapshot_ts FROM latest
"""

ALIGN_CHANNELS_SQL = HOURLY_TABLE_SQL + "SELECT site_id, business_date, hr, total, trf, dist FROM hourly"
CHANNEL_TOGGLE_SQL = ALIGN_CHANNELS_SQL
NET_SALES_SQL = HOURLY_TABLE_SQL + "SELECT site_id, business_date, hr, total, trf, dist, net FROM net"
NET_SIGN_SQL = HOURLY_TABLE_SQL + "SELECT site_id, business_date, hr, net, net < 0 AS is_negative FROM net"
RUNNING_TOTALS_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, hr, net, cum_total, cum_trf, cum_dist, cum_net FROM run
"""
INTRADAY_HOURLY_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, hr, total, trf, dist, net, cum_total, cum_trf, cum_dist, cum_net FROM run
"""

BILLING_REPORT_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, hr, lpad(CAST(hr AS VARCHAR), 2, '0') || ':00' AS hora,
  replace(format('{:,.0f}', total), ',', '.') AS total, replace(format('{:,.0f}', trf), ',', '.') AS trf,
  replace(format('{:,.0f}', dist), ',', '.') AS dist, replace(format('{:,.0f}', net), ',', '.') AS net,
  replace(format('{:,.0f}', cum_total), ',', '.') AS cum_total,
  replace(format('{:,.0f}', cum_trf), ',', '.') AS cum_trf,
  replace(format('{:,.0f}', cum_dist), ',', '.') AS cum_dist,
  replace(format('{:,.0f}', cum_net), ',', '.') AS cum_net
FROM run
"""

CHANNEL_SERIES_SQL = HOURLY_TABLE_SQL + """,
long AS (
  SELECT site_id, business_date, hr, 'total' AS series, total AS value FROM net
  UNION ALL SELECT site_id, business_date, hr, 'trf', trf FROM net
  UNION ALL SELECT site_id, business_date, hr, 'dist', dist FROM net
  UNION ALL SELECT site_id, business_date, hr, 'net', net FROM net)
SELECT *, sum(value) OVER (PARTITION BY site_id, business_date, series ORDER BY hr ROWS UNBOUNDED PRECEDING)
  AS cum_value
FROM long
"""

BILLING_TOTALS_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, sum(total) AS total, sum(trf) AS trf, sum(dist) AS dist, sum(net) AS net
FROM net GROUP BY site_id, business_date
"""

BILLING_COVERAGE_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, max(hr) AS last_hour, CAST(count(*) AS INTEGER) AS n_hours,
       lpad(CAST(max(hr) AS VARCHAR), 2, '0') || ':00' AS label
FROM hourly GROUP BY site_id, business_date
"""

SORT_BY_HOUR_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, hr, total,
       CAST(row_number() OVER (PARTITION BY site_id, business_date ORDER BY hr) AS INTEGER) AS position
FROM hourly
"""

BILLING_SAME_HOUR_COMPARISON_SQL = HOURLY_TABLE_SQL + """,
d AS (
  SELECT site_id, business_date, coalesce(sum(net) FILTER (WHERE hr <= 14), 0.0) AS cum_net
  FROM net GROUP BY site_id, business_date)
SELECT d.site_id, d.business_date, d.cum_net, p.cum_net AS prev_day_cum_net, w.cum_net AS prev_week_cum_net,
       d.cum_net - p.cum_net AS change_vs_prev_day
FROM d
LEFT JOIN d p ON p.site_id = d.site_id AND p.business_date = d.business_date - INTERVAL 1 DAY
LEFT JOIN d w ON w.site_id = d.site_id AND w.business_date = d.business_date - INTERVAL 7 DAY
"""

BILLING_AS_OF_INSTANT_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, sum(total) AS total, sum(trf) AS trf, sum(dist) AS dist, sum(net) AS net,
       max(hr) AS last_hour
FROM net GROUP BY site_id, business_date
"""

CROSS_SITE_HOURLY_NET_SQL = HOURLY_TABLE_SQL + """
SELECT business_date, hr, sum(total) AS total, sum(trf) AS trf, sum(dist) AS dist, sum(net) AS net,
       CAST(count(*) AS BIGINT) AS n_sites
FROM net GROUP BY business_date, hr
"""

SITE_BILLING_RANKING_SQL = HOURLY_TABLE_SQL + """,
d AS (SELECT site_id, business_date, sum(net) AS net, sum(total) AS total FROM net GROUP BY site_id, business_date)
SELECT business_date, site_id,
       CAST(row_number() OVER (PARTITION BY business_date ORDER BY net DESC, site_id) AS INTEGER) AS position,
       net, total
FROM d QUALIFY position <= 10
"""

NEGATIVE_NET_SUMMARY_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, CAST(count(*) AS BIGINT) AS n_hours, CAST(count(*) FILTER (WHERE net < 0) AS BIGINT) AS n_negative,
       coalesce(sum(net) FILTER (WHERE net < 0), 0.0) AS negative_sum, min(net) FILTER (WHERE net < 0) AS worst_net
FROM net GROUP BY site_id
"""

BILLING_CHANNEL_SHARE_SQL = HOURLY_TABLE_SQL + """,
d AS (SELECT site_id, business_date, sum(total) AS total, sum(trf) AS trf, sum(dist) AS dist, sum(net) AS net
      FROM net GROUP BY site_id, business_date)
SELECT site_id, business_date, total,
       CASE WHEN total <> 0 THEN trf / total END AS trf_share,
       CASE WHEN total <> 0 THEN dist / total END AS dist_share,
       CASE WHEN total <> 0 THEN net / total END AS net_share
FROM d
"""

BILLING_RESTATEMENTS_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, feed, CAST(hr AS INTEGER) AS hr, CAST(count(*) AS BIGINT) AS n_snapshots,
       CAST(count(DISTINCT invoiced) AS BIGINT) AS n_values, arg_min(invoiced, snapshot_ts) AS first_value,
       arg_max(invoiced, snapshot_ts) AS last_value,
       arg_max(invoiced, snapshot_ts) - arg_min(invoiced, snapshot_ts) AS change
FROM snap GROUP BY site_id, business_date, feed, hr
"""

BILLING_CSV_EXPORT_SQL = HOURLY_TABLE_SQL + """
SELECT site_id, business_date, hr, total, trf, dist, net, cum_total, cum_trf, cum_dist, cum_net,
       shipped, entered, approved
FROM run
"""


def billing_feed_scan(spark: SparkSession, base: str, channel: str | None = None) -> DataFrame:
    """Distinct landed billing rows of one feed: 'TRF', 'DIST', or the all-channel feed.

    Any other ``channel`` (None included) means all channels, the TODOS feed.
    The feed filter is pushed into the scan.
    """
    feed = channel if channel in (TRANSFER_FEED, DISTRIBUTION_FEED) else TOTAL_FEED
    rows = LandingArea(spark, base).billing_feed().where(F.col("feed") == F.lit(feed))
    return distinct_rows(rows.select(
        "fetch_id", "row_no", "site_id", "feed", "business_date", "snapshot_ts",
        "periodo", "faturados", "expedidos", "incluidos", "aprovados",
    ))


BILLING_FEED_SCAN_SQL = """
SELECT DISTINCT fetch_id, row_no, site_id, feed, business_date, snapshot_ts, periodo, faturados, expedidos,
       incluidos, aprovados
FROM billing_feed WHERE feed = 'TODOS'
"""


# Same weekday in the previous four weeks, in days back.
PACE_OFFSETS = (7, 14, 21, 28)


def billing_intraday_pace(spark: SparkSession, base: str) -> DataFrame:
    """Billed so far at each site and day against the same hour on earlier same weekdays.

    ``billed_so_far`` is the day's total through its last billed hour;
    ``prior_mean`` is the mean, over the previous four same weekdays that
    have hours at the site, of their total billed through that same hour;
    ``pace`` is their ratio (null without a prior day or when it is 0).
    Prior days come from a dense (site, date, hour) table joined on shifted
    dates, one row per offset.
    """
    h = reusable_hourly(spark, base)
    days = h.groupBy(*BL.DAY_KEYS).agg(F.max("hr").alias("known_hour"), F.sum("total").alias("billed_so_far"))
    grid = days.select(*BL.DAY_KEYS, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hr"))
    grid = grid.join(h.select(*BL.HOUR_KEYS, "total"), list(BL.HOUR_KEYS), "left")
    through = Window.partitionBy(*BL.DAY_KEYS).orderBy("hr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = grid.withColumn("cum", F.sum(F.coalesce(F.col("total"), F.lit(0.0))).over(through)).select(
        "site_id", F.col("business_date").alias("prior_date"), F.col("hr").alias("known_hour"), "cum"
    )
    asks = days.select(
        *BL.DAY_KEYS, "known_hour", F.explode(F.array(*[F.lit(d) for d in PACE_OFFSETS])).alias("back")
    ).withColumn("prior_date", F.date_sub("business_date", F.col("back")))
    prior = asks.join(cum, ["site_id", "prior_date", "known_hour"], "inner").groupBy(*BL.DAY_KEYS).agg(
        F.avg("cum").alias("prior_mean"), F.count("*").alias("n_prior_days")
    )
    out = days.join(prior, list(BL.DAY_KEYS), "left")
    return out.select(
        *BL.DAY_KEYS,
        F.col("known_hour").cast("int").alias("known_hour"),
        "billed_so_far",
        "prior_mean",
        F.coalesce(F.col("n_prior_days"), F.lit(0)).cast("bigint").alias("n_prior_days"),
        F.when(F.col("prior_mean") != 0, F.col("billed_so_far") / F.col("prior_mean")).alias("pace"),
    )


BILLING_INTRADAY_PACE_SQL = HOURLY_TABLE_SQL + """,
days AS (SELECT site_id, business_date, max(hr) AS known_hour, sum(total) AS billed_so_far
         FROM hourly GROUP BY site_id, business_date),
grid AS (SELECT d.site_id, d.business_date, CAST(r.range AS INTEGER) AS hr FROM days d CROSS JOIN range(24) r),
cum AS (
  SELECT g.site_id, g.business_date AS prior_date, g.hr AS known_hour,
         sum(coalesce(x.total, 0.0)) OVER (PARTITION BY g.site_id, g.business_date ORDER BY g.hr
                                           ROWS UNBOUNDED PRECEDING) AS cum
  FROM grid g LEFT JOIN hourly x ON x.site_id = g.site_id AND x.business_date = g.business_date AND x.hr = g.hr),
asks AS (SELECT d.site_id, d.business_date, d.known_hour, CAST(d.business_date - o.back AS DATE) AS prior_date
         FROM days d CROSS JOIN (VALUES (7), (14), (21), (28)) o(back)),
prior AS (SELECT a.site_id, a.business_date, avg(c.cum) AS prior_mean, count(*) AS n_prior_days
          FROM asks a JOIN cum c ON c.site_id = a.site_id AND c.prior_date = a.prior_date
           AND c.known_hour = a.known_hour
          GROUP BY a.site_id, a.business_date)
SELECT d.site_id, d.business_date, CAST(d.known_hour AS INTEGER) AS known_hour, d.billed_so_far, p.prior_mean,
       CAST(coalesce(p.n_prior_days, 0) AS BIGINT) AS n_prior_days,
       CASE WHEN p.prior_mean <> 0 THEN d.billed_so_far / p.prior_mean END AS pace
FROM days d LEFT JOIN prior p ON p.site_id = d.site_id AND p.business_date = d.business_date
"""
