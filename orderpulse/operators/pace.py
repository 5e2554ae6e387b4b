"""How fast sites clear their open deliveries, and what is due before they can."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions import local_hour, local_time
from orderpulse.operators.billing import with_site_zone

HOUR_MICROS = 3_600_000_000


def throughput(flow: DataFrame, sites: DataFrame) -> DataFrame:
    """Deliveries that left the backlog per hour elapsed, by site and hour of day.

    ``flow`` is that of `history.backlog_flow`: one row per complete snapshot, with
    the deliveries that ``left`` since the one before. Each stretch between two
    snapshots counts for the local hour of the later one.
    """
    before = F.lag("snapshot_ts").over(Window.partitionBy("site_id").orderBy("snapshot_ts"))
    steps = flow.withColumn("micros", F.unix_micros("snapshot_ts") - F.unix_micros(before)).where(F.col("micros").isNotNull())
    steps = with_site_zone(steps, sites).withColumn("hr", local_hour("snapshot_ts", "zone").cast("int"))
    hours = steps.groupBy("site_id", "hr").agg(
        F.count("*").alias("n_intervals"), F.sum("left").alias("left_deliveries"),
        (F.sum("micros") / HOUR_MICROS).alias("elapsed_hours"))
    return hours.withColumn("left_per_hour", F.col("left_deliveries") / F.col("elapsed_hours"))


def capacity_outlook(due: DataFrame, pace: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and due date, what is due until then against what the site clears by then at its pace.

    ``due`` has each open delivery's ``due`` wall-clock time and its site's current
    ``snapshot_ts``; ``pace`` comes from `throughput`. Deliveries without a due
    time are left out. Without a pace nothing can be expected, so both
    ``expected_cleared`` and ``shortfall`` are null.
    """
    dates = due.where(F.col("due").isNotNull()).groupBy("site_id", F.to_date("due").alias("due_date"), "snapshot_ts").agg(
        F.count("*").alias("n_due"))
    so_far = F.sum("n_due").over(Window.partitionBy("site_id").orderBy("due_date"))
    now = local_time("snapshot_ts", "zone")
    seconds_today = F.hour(now) * 3600 + F.minute(now) * 60 + F.date_part(F.lit("SECOND"), now).cast("double")
    hours_left = (F.datediff(F.date_add("due_date", 1), F.to_date(now)) * 86400 - seconds_today) / 3600
    dates = with_site_zone(dates, sites).withColumns(
        {"n_due_so_far": so_far, "hours_left": F.greatest(hours_left, F.lit(0.0))})
    usual = pace.groupBy("site_id").agg((F.sum("left_deliveries") / F.sum("elapsed_hours")).alias("pace_per_hour"))
    cleared = F.col("pace_per_hour") * F.col("hours_left")
    return dates.join(usual, "site_id", "left").withColumn("expected_cleared", cleared).withColumn(
        "shortfall", F.when(cleared.isNotNull(), F.greatest(F.col("n_due_so_far") - cleared, F.lit(0.0))))
