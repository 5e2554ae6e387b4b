"""Whole refresh jobs: publish the backlog reports and the intraday billing tables.

Each job writes its tables under one output folder. A backlog run writes all
its tables beside those of earlier runs and then, in one last write, names itself
the live run of its sites, so readers see the reports of one snapshot and a run
that stops half-way changes nothing. Billing tables are partitioned by business
date, and a rerun replaces exactly the dates it recomputes. Intermediate
tables are written once and read back, which cuts the lineage that every
report would otherwise recompute.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import backlog as B
from orderpulse.operators import billing as BL
from orderpulse.operators import quality as Q
from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_reports import KPI_COLUMNS
from orderpulse.plans.billing_reports import REFRESH_COLUMNS, billing_rows
from orderpulse.plans.storage import new_run_dir, new_run_name, write_table
from orderpulse.sources.tables import LandingArea

BY_DATE = ("business_date",)
# Independent report tables are written by concurrent Spark jobs.
WRITERS = 4


def write_all(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> None:
    """Write independent tables, given by path, concurrently; each is one Spark job."""
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        futures = [pool.submit(write_table, df, path, partition_by) for path, (df, partition_by) in tables.items()]
        for f in futures:
            f.result()


def _publish(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def backlog_report_tables(cube: DataFrame) -> dict[str, DataFrame]:
    """The per-site report tables derived from a backlog cube."""
    items = B.item_type_totals(cube)
    return {
        "deadline_summary": B.deadline_summary(cube).select(
            "site_id", "deadline", "rank", "orders", "pieces", "pieces_per_order"
        ),
        "order_crosstab": B.crosstab(cube, measure="orders").select("site_id", "deadline", "rank", "item_type", "orders"),
        "piece_crosstab": B.crosstab(cube, measure="pieces").select("site_id", "deadline", "rank", "item_type", "pieces"),
        "orders_by_item_type": items.select("site_id", "item_type", "orders", items.position.cast("int").alias("position")),
        "pieces_by_item_type": items.select("site_id", "item_type", "pieces"),
        "top_status_by_orders": B.top_statuses(cube, by="orders").select(
            "site_id", "status", "orders", "position"
        ),
        "top_status_by_mean_pieces": B.top_statuses(cube, by="mean_pieces").select(
            "site_id", "status", "mean_pieces", "position"
        ),
    }


def publish_backlog(spark: SparkSession, order_feed: DataFrame, fetch_log: DataFrame, stages: DataFrame, out: str) -> DataFrame:
    """Write current backlog, open orders, cube, KPIs and report tables of the given sites; return KPIs.

    All tables belong to one run, and `published` reads them once the run is
    complete. A site without open orders has no rows in the run's reports, so its
    earlier ones are gone too.
    """
    run = new_run_name()

    def folder(name: str) -> str:
        return f"{out}/{name}/run={run}"

    current = _publish(spark, S.current_snapshots(S.complete_snapshots(fetch_log, order_feed)), folder("snapshots"))
    backlog = S.snapshot_rows(S.with_scan_bound(order_feed, current), current, S.RAW_ORDER_COLUMNS).select(
        "site_id", "snapshot_ts", "fetch_id", "row_no", *S.RAW_ORDER_COLUMNS
    )
    backlog = _publish(spark, backlog, folder("current_backlog"))
    open_rows = B.open_orders(B.conform_columns(backlog), stages).select(*B.OPEN_ORDER_COLUMNS)
    open_rows = _publish(spark, open_rows, folder("open_orders"))
    cube = _publish(spark, B.backlog_cube(open_rows), folder("backlog_cube"))
    kpis = B.kpis(cube, B.SITE_KEYS, current).select(*KPI_COLUMNS)
    reports = {"kpis": kpis, **backlog_report_tables(cube)}
    write_all({folder(name): (df, ()) for name, df in reports.items()})
    # One row per site, in one file, so that all sites change over together.
    live = current.select("site_id", "snapshot_ts", F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    live.coalesce(1).write.mode("append").parquet(f"{out}/live")
    return spark.read.schema(kpis.schema).parquet(folder("kpis")).select(*KPI_COLUMNS)


def live_runs(spark: SparkSession, out: str) -> DataFrame:
    """Each site's live ``run`` and its ``snapshot_ts``: the last run of the newest snapshot published under ``out``."""
    newest = F.max(F.struct("snapshot_ts", "published_at", "run")).alias("newest")
    runs = spark.read.parquet(f"{out}/live").groupBy("site_id").agg(newest)
    return runs.select("site_id", "newest.snapshot_ts", "newest.run")


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Backlog table ``name`` as published under ``out``: the rows of each site's live run."""
    rows = spark.read.parquet(f"{out}/{name}")
    live = live_runs(spark, out).select(F.col("site_id").alias("live_site"), F.col("run").alias("live_run"))
    is_live = F.col("site_id").eqNullSafe(F.col("live_site")) & (F.col("run") == F.col("live_run"))
    return rows.join(live, is_live, "left_semi").drop("run")


def order_backlog_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whole backlog job over a landing area; returns the published KPIs."""
    area = LandingArea(spark, base)
    return publish_backlog(
        spark, area.order_feed(), area.fetch_log(), area.status_stages(), out or new_run_dir(spark, "backlog")
    )


def publish_billing(
    spark: SparkSession, area: LandingArea, out: str, start_date=None, end_date=None
) -> DataFrame:
    """Write hourly table, day totals, coverage and feed audit; return the hourly table.

    With a date range only those business dates are read and only their
    partitions are replaced; the other dates keep their published rows.
    """
    rows = billing_rows(area, start_date=start_date, end_date=end_date)
    hourly = BL.running_totals(BL.net_sales(BL.hourly_table(rows, area.sites())))
    hourly = _publish(spark, hourly.select(*REFRESH_COLUMNS), f"{out}/hourly", BY_DATE)
    audit = Q.feed_audit(area.fetch_log(), area.order_feed(), area.billing_feed(), area.feed_pages())
    write_all(
        {
            f"{out}/day_totals": (BL.day_totals(hourly), BY_DATE),
            f"{out}/coverage": (BL.coverage(hourly), BY_DATE),
            f"{out}/feed_audit": (audit, ("feed",)),
        }
    )
    return hourly


def intraday_billing_refresh(
    spark: SparkSession, base: str, out: str | None = None, start_date=None, end_date=None
) -> DataFrame:
    """Whole billing job over a landing area; returns the published hourly table.

    ``start_date`` and ``end_date`` limit the refresh to the touched business
    dates, e.g. today's, leaving earlier days as published.
    """
    out = out or new_run_dir(spark, "billing")
    return publish_billing(spark, LandingArea(spark, base), out, start_date, end_date)
