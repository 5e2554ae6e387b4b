"""End-of-day billing forecast from the hours known so far.

For each site and hour h, the site's earlier *complete* days (days whose data
reaches ``complete_hour``) give the share of the day's total that had been
billed by hour h. A day known up to hour h is then forecast as

    billed so far * (sum of earlier day totals / sum of their totals by hour h)

that is, the billed amount scaled by the site's own intraday profile. Only
days strictly before the forecast day train it, so each forecast uses data
that existed at the time. A site without earlier complete days falls back to
straight-line extrapolation over the 24 hours.

All steps are aggregates and windows over one row per site, day and hour;
windows are partitioned by (site, hour) and hold one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.operators import billing as BL
from orderpulse.plans.billing_reports import HOURLY_TABLE_SQL, reusable_hourly

FORECAST_COLUMNS = (
    "site_id",
    "business_date",
    "known_hour",
    "billed_so_far",
    "predicted_total",
    "n_training_days",
    "method",
    "actual_total",
)


def forecast_from_hourly(h: DataFrame, as_of_hour: int | None = None, complete_hour: int = 23) -> DataFrame:
    """Forecast every site and day of an hourly table (columns of ``BL.HOURLY``)."""
    days = h.groupBy(*BL.DAY_KEYS).agg(F.max("hr").alias("last_hour"), F.sum("total").alias("day_total"))
    days = days.withColumn("complete", F.col("last_hour") >= F.lit(complete_hour))
    grid = days.select(*BL.DAY_KEYS, "day_total", "complete", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hr"))
    grid = grid.join(h.select(*BL.HOUR_KEYS, "total"), list(BL.HOUR_KEYS), "left")
    through = Window.partitionBy(*BL.DAY_KEYS).orderBy("hr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("cum", F.sum(F.coalesce(F.col("total"), F.lit(0.0))).over(through))

    earlier = Window.partitionBy("site_id", "hr").orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumns(
        {
            "train_cum": F.sum(F.when(F.col("complete"), F.col("cum"))).over(earlier),
            "train_total": F.sum(F.when(F.col("complete"), F.col("day_total"))).over(earlier),
            "n_training_days": F.count(F.when(F.col("complete"), True)).over(earlier),
        }
    )
    known = F.col("last_hour") if as_of_hour is None else F.least(F.col("last_hour"), F.lit(int(as_of_hour)))
    at_known = grid.join(days.select(*BL.DAY_KEYS, known.alias("known_hour")), list(BL.DAY_KEYS)).where(
        F.col("hr") == F.col("known_hour")
    )
    profile = (F.col("n_training_days") > 0) & (F.col("train_cum") > 0)
    linear = F.col("cum") * F.lit(24.0) / (F.col("known_hour") + 1)
    return at_known.select(
        *BL.DAY_KEYS,
        F.col("known_hour").cast("int").alias("known_hour"),
        F.col("cum").alias("billed_so_far"),
        F.when(profile, F.col("cum") * F.col("train_total") / F.col("train_cum")).otherwise(linear).alias(
            "predicted_total"
        ),
        F.col("n_training_days").cast("bigint").alias("n_training_days"),
        F.when(profile, F.lit("profile")).otherwise(F.lit("linear")).alias("method"),
        F.when(F.col("complete"), F.col("day_total")).alias("actual_total"),
    )


def end_of_day_billing_forecast(
    spark: SparkSession, base: str, as_of_hour: int | None = None, complete_hour: int = 23
) -> DataFrame:
    """Forecast each site's end-of-day billed total from its hourly table.

    With ``as_of_hour`` every day is cut at that hour, which lets complete
    days be used as held-out checks of the forecast.
    """
    return forecast_from_hourly(reusable_hourly(spark, base), as_of_hour, complete_hour).select(*FORECAST_COLUMNS)


# Reference SQL (DuckDB) for the forecast with every day known up to its last hour.
END_OF_DAY_BILLING_FORECAST_SQL = HOURLY_TABLE_SQL + """,
days AS (
  SELECT site_id, business_date, max(hr) AS last_hour, sum(total) AS day_total, max(hr) >= 23 AS complete
  FROM hourly GROUP BY site_id, business_date),
grid AS (SELECT d.*, CAST(h.range AS INTEGER) AS hr FROM days d CROSS JOIN range(24) h),
g AS (SELECT grid.*, coalesce(x.total, 0.0) AS total FROM grid
      LEFT JOIN hourly x ON x.site_id = grid.site_id AND x.business_date = grid.business_date AND x.hr = grid.hr),
c AS (SELECT *, sum(total) OVER (PARTITION BY site_id, business_date ORDER BY hr ROWS UNBOUNDED PRECEDING) AS cum
      FROM g),
t AS (
  SELECT *, sum(CASE WHEN complete THEN cum END) OVER w AS train_cum,
         sum(CASE WHEN complete THEN day_total END) OVER w AS train_total,
         count(CASE WHEN complete THEN 1 END) OVER w AS n_train
  FROM c WINDOW w AS (PARTITION BY site_id, hr ORDER BY business_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT site_id, business_date, CAST(last_hour AS INTEGER) AS known_hour, cum AS billed_so_far,
       CASE WHEN n_train > 0 AND train_cum > 0 THEN cum * train_total / train_cum ELSE cum * 24.0 / (last_hour + 1) END
         AS predicted_total,
       CAST(n_train AS BIGINT) AS n_training_days,
       CASE WHEN n_train > 0 AND train_cum > 0 THEN 'profile' ELSE 'linear' END AS method,
       CASE WHEN complete THEN day_total END AS actual_total
FROM t WHERE hr = last_hour
"""
