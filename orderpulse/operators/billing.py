"""Intraday billing: hourly rows, newest snapshot per hour, channels, net sales.

The *hourly table* has one row per site, business date and hour of the
all-channel feed (TODOS), with the transfer (TRF) and distribution (DIST)
quantities beside it:

1. billing rows are counted once (landed copies repeat exactly);
2. the hour is the first two consecutive digits of the period label; rows
   without one, and rows after the snapshot's local hour, are dropped;
3. quantities are summed per snapshot and hour, and the newest snapshot of
   each hour wins (later rounds restate earlier hours);
4. the three feeds are aligned on the hour; hours missing from TODOS produce
   no row and missing channel hours count 0.

Steps 1 to 3 share one shuffle keyed by (site, date, feed, hour): the
de-duplication key and the per-snapshot key both contain it, so Spark adds no
further exchange until the feeds are aligned, and by then each site and day
holds at most 72 rows. A key holds one hour of one feed, so no site or day,
however busy, lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import (
    BILLING_MEASURE_NAMES,
    DISTRIBUTION_FEED,
    TOTAL_FEED,
    TRANSFER_FEED,
)
from orderpulse.functions import extract_hour, local_hour, to_number, zone_or_default

DAY_KEYS = ("site_id", "business_date")
HOUR_KEYS = (*DAY_KEYS, "hr")
FEED_HOUR_KEYS = ("site_id", "business_date", "feed", "hr")
MEASURES = ("total", "trf", "dist")
RUNNING = ("total", "trf", "dist", "net")


def site_zones(sites: DataFrame) -> DataFrame:
    """(site_id, zone) with the business default for sites without a zone."""
    return sites.select("site_id", zone_or_default("time_zone").alias("zone"))


def with_site_zone(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each row's site zone; unknown sites get the business default.

    The sites table grows slowly with the business; Spark broadcasts it while
    its size estimate is under the broadcast threshold.
    """
    zones = site_zones(sites)
    return df.join(zones, "site_id", "left").withColumn("zone", zone_or_default("zone"))


def coerce_billing_measures(df: DataFrame, names=BILLING_MEASURE_NAMES) -> DataFrame:
    """Billing quantity texts as numbers, 0 when unusable or absent."""
    present = set(df.columns)
    return df.withColumns(
        {new: (to_number(raw, 0.0) if raw in present else F.lit(0.0)) for raw, new in names}
    )


def hour_rows(billing_feed: DataFrame, sites: DataFrame, measures: Sequence[str] = ("faturados",)) -> DataFrame:
    """Billing rows with an hour at or before their snapshot's local hour.

    Adds ``hr``, ``snapshot_hour`` and the numeric ``value`` columns named in
    BILLING_MEASURE_NAMES for each raw measure in ``measures``.
    """
    names = dict(BILLING_MEASURE_NAMES)
    cols = ["fetch_id", "row_no", "site_id", "feed", "business_date", "snapshot_ts", "periodo", *measures]
    rows = with_site_zone(billing_feed.select(*cols), sites)
    rows = rows.withColumn("hr", extract_hour("periodo")).where(F.col("hr").isNotNull())
    rows = rows.withColumn("snapshot_hour", local_hour("snapshot_ts", "zone"))
    rows = rows.where(F.col("hr") <= F.col("snapshot_hour"))
    return rows.withColumns({names[m]: to_number(m, 0.0) for m in measures})


def snapshot_hour_sums(rows: DataFrame, values: Sequence[str] = ("invoiced",)) -> DataFrame:
    """Distinct rows summed per site, date, feed, hour and snapshot.

    Repartitioning by (site, date, feed, hour) first lets both the
    de-duplication and this sum reuse that one shuffle.
    """
    keyed = rows.select(*FEED_HOUR_KEYS, "snapshot_ts", "fetch_id", "row_no", *values)
    keyed = keyed.repartition(*FEED_HOUR_KEYS).distinct()
    return keyed.groupBy(*FEED_HOUR_KEYS, "snapshot_ts").agg(*[F.sum(v).alias(v) for v in values])


def latest_hours(sums: DataFrame, values: Sequence[str] = ("invoiced",)) -> DataFrame:
    """Per site, date, feed and hour: the sums of the newest snapshot having it.

    Each (key, snapshot) is one row of ``sums``, so one ``max_by`` per measure
    picks the same snapshot for all of them; with numeric buffers the
    aggregate stays hash-based (a struct value would force a sort).
    """
    return sums.groupBy(*FEED_HOUR_KEYS).agg(
        *[F.max_by(v, "snapshot_ts").alias(v) for v in values], F.max("snapshot_ts").alias("snapshot_ts")
    )


def align_channels(latest: DataFrame, extra: Sequence[str] = (), keys: Sequence[str] = HOUR_KEYS) -> DataFrame:
    """total, trf and dist per ``keys`` (site, date and hour) of the TODOS feed.

    ``extra`` names further measures taken from the TODOS row (such as shipped
    quantities). Hours without TODOS are dropped; missing channels are 0.
    """
    feed = F.col("feed")

    def pick(name: str, value: str = "invoiced"):
        return F.max(F.when(feed == name, F.col(value)))

    aligned = latest.groupBy(*keys).agg(
        pick(TOTAL_FEED).alias("total"),
        pick(TRANSFER_FEED).alias("trf"),
        pick(DISTRIBUTION_FEED).alias("dist"),
        *[pick(TOTAL_FEED, e).alias(e) for e in extra],
        F.max(F.when(feed == TOTAL_FEED, F.lit(True))).alias("_has_total"),
    )
    return (
        aligned.where(F.col("_has_total"))
        .drop("_has_total")
        .withColumns({"trf": F.coalesce("trf", F.lit(0.0)), "dist": F.coalesce("dist", F.lit(0.0))})
    )


def hourly_table(billing_feed: DataFrame, sites: DataFrame, extra_raw: Sequence[str] = ()) -> DataFrame:
    """The hourly table: one row per site, date and TODOS hour with total, trf, dist.

    ``extra_raw`` lists further raw measures (``expedidos``...) to carry from
    the kept TODOS snapshot under their engine names.
    """
    names = dict(BILLING_MEASURE_NAMES)
    raw = ("faturados", *extra_raw)
    values = tuple(names[m] for m in raw)
    rows = hour_rows(billing_feed, sites, raw)
    latest = latest_hours(snapshot_hour_sums(rows, values), values)
    return align_channels(latest, values[1:])


def channel_toggle(hourly: DataFrame, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """Count a switched-off channel as 0 in every hour (which raises net sales)."""
    out = hourly
    if not include_trf:
        out = out.withColumn("trf", F.lit(0.0))
    if not include_dist:
        out = out.withColumn("dist", F.lit(0.0))
    return out


def net_sales(hourly: DataFrame) -> DataFrame:
    """Add ``net = total - trf - dist``; it may be negative."""
    return hourly.withColumn("net", F.col("total") - F.col("trf") - F.col("dist"))


def running_totals(df: DataFrame, measures: Sequence[str] = RUNNING, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Add ``cum_<m>``: the sum of each measure through the day in hour order.

    The window runs over the aggregated hours of one site and day (at most 24
    rows), never over raw rows.
    """
    frame = Window.partitionBy(*keys).orderBy("hr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({f"cum_{m}": F.sum(m).over(frame) for m in measures})


def day_totals(hourly_net: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """total, trf, dist and net summed over the hours of each site and day."""
    return hourly_net.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in RUNNING])


def coverage(hourly: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Last hour with data and number of hours per site and day."""
    return hourly.groupBy(*keys).agg(
        F.max("hr").alias("last_hour"), F.count("*").cast("int").alias("n_hours")
    )


def channel_series(hourly_net: DataFrame, include_trf: bool = True, include_dist: bool = True) -> DataFrame:
    """Long series rows (site, date, hour, series, value, cum_value).

    One series for the total, each enabled channel and net; a switched-off
    channel counts 0 in net and has no series.
    """
    series = ["total"] + (["trf"] if include_trf else []) + (["dist"] if include_dist else []) + ["net"]
    long = hourly_net.unpivot(list(HOUR_KEYS), series, "series", "value")
    frame = (
        Window.partitionBy(*DAY_KEYS, "series")
        .orderBy("hr")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return long.withColumn("cum_value", F.sum("value").over(frame))
