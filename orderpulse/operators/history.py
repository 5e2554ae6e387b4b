"""Backlog history across all complete snapshots of every site.

These operators read the rows of every complete snapshot rather than only the
current one. Per-delivery sequences are partitioned by (site, delivery): after
counting each (snapshot, delivery) once, a partition holds at most one row
per snapshot of the site, however often a delivery text repeats in the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import INTERNAL_CHANNELS, STAGES
from orderpulse.functions import local_date
from orderpulse.operators.backlog import exclude_channels, open_statuses
from orderpulse.operators.billing import with_site_zone
from orderpulse.operators.snapshots import ROW_KEY

SNAPSHOT_KEYS = ("site_id", "snapshot_ts")


def daily_last_snapshots(complete: DataFrame, sites: DataFrame) -> DataFrame:
    """The latest complete snapshot of each site and local business date."""
    dated = with_site_zone(complete, sites).withColumn("business_date", local_date("snapshot_ts", "zone"))
    return dated.groupBy("site_id", "business_date").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def stage_grid(snapshots: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Every snapshot paired with every stage, for reports that list zero stages."""
    return snapshots.select(*SNAPSHOT_KEYS, F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"))


def open_delivery_rows(rows: DataFrame, stage_table: DataFrame, channels=INTERNAL_CHANNELS) -> DataFrame:
    """Raw rows that are open, keeping the exact non-null delivery text."""
    kept = exclude_channels(rows, channels, column="canal")
    kept = kept.join(open_statuses(stage_table), "status", "left_semi")
    return kept.where(F.col("entrega").isNotNull())


def delivery_dwell(open_rows: DataFrame) -> DataFrame:
    """First and last open sighting, open snapshot count and hours open per delivery."""
    agg = open_rows.groupBy("site_id", F.col("entrega").alias("delivery")).agg(
        F.min("snapshot_ts").alias("first_open"),
        F.max("snapshot_ts").alias("last_open"),
        F.count_distinct("snapshot_ts").alias("n_open_snapshots"),
    )
    span_us = F.unix_micros("last_open") - F.unix_micros("first_open")
    return agg.withColumn("open_hours", span_us / F.lit(3_600_000_000.0))


def status_transitions(rows: DataFrame) -> DataFrame:
    """Status changes of each delivery between consecutive snapshots that list it once.

    A (snapshot, delivery) pair listed more than once is not counted; copies of
    one landed row list it once. Null is a status value of its own. Rows that
    are already spread by site and ``entrega`` are not shuffled again.
    """
    # Copies share their row key, so a pair is listed once when its least and greatest keys are equal
    # (a hash aggregate: status is a key, not a buffer).
    keys = {c: F.coalesce(F.col(c), F.lit(-1)) for c in ROW_KEY}
    bounds = [f(key).alias(f"{f.__name__}_{c}") for c, key in keys.items() for f in (F.min, F.max)]
    per_status = rows.where(F.col("entrega").isNotNull()).groupBy("site_id", "entrega", "snapshot_ts", "status").agg(*bounds)
    in_snapshot = Window.partitionBy("site_id", "entrega", "snapshot_ts")
    pairs = per_status.withColumn("n", F.count("*").over(in_snapshot)).where(
        "n = 1 AND " + " AND ".join(f"min_{c} = max_{c}" for c in ROW_KEY))
    seq = Window.partitionBy("site_id", "entrega").orderBy("snapshot_ts")
    steps = pairs.withColumns(
        {"from_status": F.lag("status").over(seq), "_prev": F.lag("snapshot_ts").over(seq)}
    ).where(F.col("_prev").isNotNull())
    return steps.groupBy("site_id", "from_status", F.col("status").alias("to_status")).agg(F.count("*").alias("n"))


def backlog_flow(open_rows: DataFrame, complete: DataFrame) -> DataFrame:
    """Open deliveries entering, leaving and staying between consecutive snapshots.

    Each open (snapshot, delivery) is tagged as a member of its own snapshot
    and as a predecessor member of the next complete snapshot; one aggregation
    per (snapshot, delivery) then counts the set differences without joining
    the sets to each other.
    """
    order = Window.partitionBy("site_id").orderBy("snapshot_ts")
    chain = complete.select(*SNAPSHOT_KEYS).withColumn("next_ts", F.lead("snapshot_ts").over(order))
    members = open_rows.select(*SNAPSHOT_KEYS, F.col("entrega").alias("delivery")).distinct()
    members = members.join(chain, list(SNAPSHOT_KEYS), "inner")
    tags = F.array(
        F.struct(F.col("snapshot_ts").alias("ts"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.col("next_ts").alias("ts"), F.lit(0).alias("now"), F.lit(1).alias("before")),
    )
    tagged = members.select("site_id", "delivery", F.explode(tags).alias("t")).where(F.col("t.ts").isNotNull())
    flags = tagged.groupBy("site_id", F.col("t.ts").alias("snapshot_ts"), "delivery").agg(
        F.max("t.now").alias("now"), F.max("t.before").alias("before")
    )
    counts = flags.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 0), 1).otherwise(0)).alias("entered"),
        F.sum(F.when((F.col("now") == 0) & (F.col("before") == 1), 1).otherwise(0)).alias("left"),
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 1), 1).otherwise(0)).alias("stayed"),
        F.sum("now").alias("open_deliveries"),
    )
    out = complete.select(*SNAPSHOT_KEYS).join(counts, list(SNAPSHOT_KEYS), "left")
    return out.select(
        *SNAPSHOT_KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("entered", "left", "stayed", "open_deliveries")],
    )
