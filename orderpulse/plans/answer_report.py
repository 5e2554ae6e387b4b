"""From raw billing answers to the hourly report of every round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import answers as A
from orderpulse.plans.billing_reports import number_sql
from orderpulse.plans.landing import ANSWER_ELEMENTS_SQL
from orderpulse.plans.storage import new_run_dir, write_table
from orderpulse.sources.tables import LandingArea

REPORT_COLUMNS = ("site_id", "snapshot_ts", "hr", "total", "trf", "dist", "net", "cum_total", "cum_trf", "cum_dist", "cum_net",
                  "trf_ok", "dist_ok")


def billing_answer_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hourly net sales of every round whose total feed could be used, straight from the stored answers.

    Writes ``out``/hourly, which is returned, and ``out``/unusable_feeds, with
    the reason for every feed of every round that could not be used. The parsed
    answers are written once, to ``out``/answers, and read for both.
    """
    area = LandingArea(spark, base)
    out = out or new_run_dir(spark, "billing_answers")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    judged = written(A.judged_answers(area.fetch_log(), area.feed_pages()), "answers")
    usability = A.feed_usability(area.fetch_log(), judged)
    written(usability.where("not usable").drop("usable"), "unusable_feeds")
    return written(A.round_hours(judged, usability, area.sites()).select(*REPORT_COLUMNS), "hourly")


# Reference SQL (DuckDB) over the landed tables registered under their names.
BILLING_ANSWER_REPORT_SQL = f"""WITH {ANSWER_ELEMENTS_SQL},
requests AS (SELECT * FROM fetch_log WHERE feed IN ('TODOS', 'TRF', 'DIST')),
keyed AS (SELECT DISTINCT fetch_id FROM elems WHERE json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'PERIODO')),
feeds AS (
  SELECT r.site_id, r.snapshot_ts, r.feed
  FROM requests r LEFT JOIN valid v ON v.fetch_id = r.fetch_id LEFT JOIN keyed k ON k.fetch_id = r.fetch_id
  GROUP BY ALL HAVING bool_and(coalesce(r.http_status = 200, false) AND v.fetch_id IS NOT NULL) AND bool_or(k.fetch_id IS NOT NULL)),
texts AS (
  SELECT r.site_id, r.snapshot_ts, r.feed, json_extract_string(e.e, '$.PERIODO') AS periodo,
         json_extract_string(e.e, '$.FATURADOS') AS faturados,
         hour(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), r.snapshot_ts)) AS last_hour
  FROM elems e JOIN requests r ON r.fetch_id = e.fetch_id
  JOIN feeds f ON f.site_id = r.site_id AND f.snapshot_ts = r.snapshot_ts AND f.feed = r.feed
  LEFT JOIN sites s ON s.site_id = r.site_id),
hours AS (
  SELECT site_id, snapshot_ts, feed, CAST(nullif(regexp_extract(periodo, '([0-9]{{2}})', 1), '') AS INTEGER) AS hr,
         sum({number_sql('faturados')}) AS value
  FROM texts GROUP BY site_id, snapshot_ts, feed, hr, last_hour HAVING hr <= last_hour),
aligned AS (
  SELECT t.site_id, t.snapshot_ts, t.hr, t.value AS total, coalesce(r.value, 0) AS trf, coalesce(d.value, 0) AS dist
  FROM hours t
  LEFT JOIN hours r ON r.site_id = t.site_id AND r.snapshot_ts = t.snapshot_ts AND r.hr = t.hr AND r.feed = 'TRF'
  LEFT JOIN hours d ON d.site_id = t.site_id AND d.snapshot_ts = t.snapshot_ts AND d.hr = t.hr AND d.feed = 'DIST'
  WHERE t.feed = 'TODOS')
SELECT a.*, total - trf - dist AS net, sum(total) OVER w AS cum_total, sum(trf) OVER w AS cum_trf,
       sum(dist) OVER w AS cum_dist, sum(total - trf - dist) OVER w AS cum_net,
       EXISTS (SELECT 1 FROM feeds f WHERE f.site_id = a.site_id AND f.snapshot_ts = a.snapshot_ts AND f.feed = 'TRF') AS trf_ok,
       EXISTS (SELECT 1 FROM feeds f WHERE f.site_id = a.site_id AND f.snapshot_ts = a.snapshot_ts AND f.feed = 'DIST') AS dist_ok
FROM aligned a WINDOW w AS (PARTITION BY site_id, snapshot_ts ORDER BY hr)
"""
