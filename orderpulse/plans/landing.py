"""Landing jobs: raw answers in, feed rows and a quarantine out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import BILLING_FEEDS, ORDER_FEED
from orderpulse.functions import local_date
from orderpulse.operators.billing import with_site_zone
from orderpulse.plans.storage import append_new, new_run_dir
from orderpulse.sources import landing as L
from orderpulse.sources.tables import LandingArea

ORDER_ROW_COLUMNS = (
    "fetch_id", "row_no", "site_id", "snapshot_ts", "landed_at",
    *[k.lower() for k in L.ORDER_KEYS],
)
BILLING_ROW_COLUMNS = (
    "fetch_id", "row_no", "site_id", "feed", "business_date", "snapshot_ts", "landed_at",
    *[k.lower() for k in L.BILLING_KEYS],
)


def parsed_order_pages(pages: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Order answers joined to their request and parsed."""
    requests = fetch_log.where(F.col("feed") == ORDER_FEED).select("fetch_id", "site_id", "snapshot_ts")
    return L.parse_answers(pages.join(requests, "fetch_id", "inner"), L.ORDER_KEYS)


def parsed_billing_pages(pages: DataFrame, fetch_log: DataFrame, sites: DataFrame) -> DataFrame:
    """Billing answers joined to their request, dated in the site's zone, and parsed."""
    requests = fetch_log.where(F.col("feed").isin(list(BILLING_FEEDS))).select(
        "fetch_id", "site_id", "feed", "snapshot_ts"
    )
    requests = with_site_zone(requests, sites).withColumn("business_date", local_date("snapshot_ts", "zone"))
    return L.parse_answers(pages.join(requests.drop("zone"), "fetch_id", "inner"), L.BILLING_KEYS)


def order_page_rows(parsed: DataFrame) -> DataFrame:
    rows = L.answer_rows(parsed, L.ORDER_KEYS, ("fetch_id", "site_id", "snapshot_ts", "landed_at"))
    return rows.select(*ORDER_ROW_COLUMNS)


def billing_page_rows(parsed: DataFrame) -> DataFrame:
    rows = L.answer_rows(
        parsed, L.BILLING_KEYS, ("fetch_id", "site_id", "feed", "business_date", "snapshot_ts", "landed_at")
    )
    return rows.select(*BILLING_ROW_COLUMNS)


def land(spark: SparkSession, parsed: DataFrame, rows: DataFrame, out: str) -> DataFrame:
    """Append new rows to ``out``/rows and rejected answers to ``out``/quarantine."""
    append_new(spark, rows, f"{out}/rows")
    append_new(spark, L.quarantine(parsed, ("fetch_id", "landed_at")), f"{out}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows").select(*rows.columns)


def order_page_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land raw order answers as order rows; return the landed rows."""
    area = LandingArea(spark, base)
    parsed = parsed_order_pages(area.feed_pages(), area.fetch_log())
    return land(spark, parsed, order_page_rows(parsed), out or new_run_dir(spark, "order_page_landing"))


def billing_page_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land raw billing answers as hourly billing rows; return the landed rows."""
    area = LandingArea(spark, base)
    parsed = parsed_billing_pages(area.feed_pages(), area.fetch_log(), area.sites())
    return land(spark, parsed, billing_page_rows(parsed), out or new_run_dir(spark, "billing_page_landing"))


# Reference SQL (DuckDB) over the landed tables registered under their names.

ANSWER_ELEMENTS_SQL = """
pages AS (
  SELECT p.fetch_id, p.landed_at, p.body,
         CASE WHEN try(json_valid(p.body)) AND json_type(p.body) = 'ARRAY' THEN json_array_length(p.body) END AS n
  FROM feed_pages p),
idx AS (SELECT fetch_id, landed_at, body, unnest(range(n::BIGINT)) AS i FROM pages WHERE n IS NOT NULL),
elems AS (SELECT fetch_id, landed_at, i, json_extract(body, '$[' || i || ']') AS e FROM idx),
valid AS (
  SELECT fetch_id FROM pages WHERE n IS NOT NULL
  EXCEPT SELECT fetch_id FROM elems WHERE json_type(e) <> 'OBJECT')"""

ORDER_PAGE_LANDING_SQL = f"""WITH {ANSWER_ELEMENTS_SQL}
SELECT e.fetch_id, CAST(e.i + 1 AS INTEGER) AS row_no, f.site_id, f.snapshot_ts, e.landed_at,
       {", ".join(f"json_extract_string(e.e, '$.{k}') AS {k.lower()}" for k in L.ORDER_KEYS)}
FROM elems e JOIN valid v ON v.fetch_id = e.fetch_id JOIN fetch_log f ON f.fetch_id = e.fetch_id
WHERE f.feed = 'PEDIDOS'
"""

BILLING_PAGE_LANDING_SQL = f"""WITH {ANSWER_ELEMENTS_SQL}
SELECT e.fetch_id, CAST(e.i + 1 AS INTEGER) AS row_no, f.site_id, f.feed,
       CAST(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), f.snapshot_ts) AS DATE) AS business_date,
       f.snapshot_ts, e.landed_at,
       {", ".join(f"json_extract_string(e.e, '$.{k}') AS {k.lower()}" for k in L.BILLING_KEYS)}
FROM elems e JOIN valid v ON v.fetch_id = e.fetch_id JOIN fetch_log f ON f.fetch_id = e.fetch_id
LEFT JOIN sites s ON s.site_id = f.site_id
WHERE f.feed IN ('TODOS', 'TRF', 'DIST')
"""
