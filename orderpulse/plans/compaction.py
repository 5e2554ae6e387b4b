"""Rewrite the landed feed tables without copies, one folder for each day and feed.

Pages land in any order and sometimes twice, so a report on one day has to read
all landed rows and remove copies. The rewritten tables hold each row once under
its business date and feed: a report on one day reads that day's folders alone.

Every run writes a new version and switches to it with one last small write,
after checking that no landed row is missing. A run that stops before leaves the
previous version in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import ORDER_FEED
from orderpulse.functions import local_date
from orderpulse.operators.billing import with_site_zone
from orderpulse.operators.snapshots import ROW_KEY, by_copies
from orderpulse.plans.storage import new_run_dir, new_run_name, write_table
from orderpulse.sources.tables import FEED_SCHEMAS, LandingArea

SOURCES = ("order_feed", "billing_feed")
LAYOUT = ("business_date", "feed")
SUMMARY_COLUMNS = ("source", "business_date", "feed", "n_requests", "n_rows", "n_copies")


def dated_rows(landed: DataFrame, source: str, sites: DataFrame) -> DataFrame:
    """Landed rows with ``business_date`` and ``feed``; order rows are dated by their snapshot at the site."""
    if source == "billing_feed":
        return landed
    dated = with_site_zone(landed, sites).withColumn("business_date", local_date("snapshot_ts", "zone")).drop("zone")
    return dated.withColumn("feed", F.lit(ORDER_FEED))


def without_copies(rows: DataFrame) -> DataFrame:
    """Each ``fetch_id`` and ``row_no`` once, with ``copies``, how often it landed.

    Of copies that landed at different times the first is kept. Only rows of
    pages with copies are shuffled and compared.
    """
    once, copied = by_copies(rows)
    others = [c for c in rows.columns if c not in ROW_KEY]
    first = F.min(F.struct("landed_at", *[c for c in others if c != "landed_at"])).alias("first")
    kept = copied.groupBy(*ROW_KEY).agg(first, F.count("*").alias("copies"))
    kept = kept.select(*[F.col(c) if c in ROW_KEY else F.col(f"first.{c}") for c in rows.columns], "copies")
    return once.withColumn("copies", F.lit(1).cast("bigint")).unionAll(kept)


def summary(rows: DataFrame, source: str) -> DataFrame:
    """Requests, rows kept and copies left out of each day and feed."""
    return rows.groupBy(*LAYOUT).agg(
        F.count_distinct("fetch_id").alias("n_requests"), F.count("*").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_copies")).select(F.lit(source).alias("source"), *SUMMARY_COLUMNS[1:])


def compact(spark: SparkSession, tables: dict[str, DataFrame], sites: DataFrame, out: str) -> DataFrame:
    """Write a new version of ``tables`` (by source name) under ``out``, put it in use and return its summary."""
    version = new_run_name()
    found = []
    for source, landed in tables.items():
        path = f"{out}/{source}/version={version}"
        rows = without_copies(dated_rows(landed, source, sites))
        write_table(rows, path, partition_by=LAYOUT)
        stored = spark.read.schema(rows.schema).parquet(path)
        kept = stored.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        if kept != landed.count():
            raise RuntimeError(f"{source}: {landed.count()} rows landed, but {kept} are accounted for in {path}")
        found.append(summary(stored, source))
    write_table(reduce(DataFrame.unionByName, found), f"{out}/summary/version={version}")
    in_use = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("since"))
    in_use.write.mode("append").parquet(f"{out}/in_use")
    return read_summary(spark, out)


def version_in_use(spark: SparkSession, out: str) -> str:
    return spark.read.parquet(f"{out}/in_use").agg(F.max_by("version", "since")).first()[0]


def read_compacted(spark: SparkSession, out: str, source: str) -> DataFrame:
    """The landed rows of ``source``, each once; filters on ``business_date`` and ``feed`` choose the folders read."""
    schema = FEED_SCHEMAS[source] + (", business_date date, feed string" if source == "order_feed" else "")
    return spark.read.schema(schema).parquet(f"{out}/{source}/version={version_in_use(spark, out)}")


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/summary/version={version_in_use(spark, out)}").select(*SUMMARY_COLUMNS)


def landed_feed_compaction(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compact the order and billing tables of a landing area; return rows and copies of each day and feed."""
    area = LandingArea(spark, base)
    return compact(spark, {name: area.table(name) for name in SOURCES}, area.sites(), out or new_run_dir(spark, "compacted"))


# Reference SQL (DuckDB) over the landed tables registered under their names.
LANDED_FEED_COMPACTION_SQL = """WITH landed AS (
  SELECT 'order_feed' AS source, o.fetch_id, o.row_no, 'PEDIDOS' AS feed,
         CAST(timezone(coalesce(s.time_zone, 'America/Sao_Paulo'), o.snapshot_ts) AS DATE) AS business_date
  FROM order_feed o LEFT JOIN sites s ON s.site_id = o.site_id
  UNION ALL SELECT 'billing_feed', fetch_id, row_no, feed, business_date FROM billing_feed)
SELECT source, business_date, feed, count(DISTINCT fetch_id) AS n_requests, count(DISTINCT (fetch_id, row_no)) AS n_rows,
       count(*) - count(DISTINCT (fetch_id, row_no)) AS n_copies
FROM landed GROUP BY ALL
"""
