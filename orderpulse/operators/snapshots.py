"""Order snapshots: which ones are complete, which one is current, and their rows.

A snapshot is one refresh of one site (``site_id``, ``snapshot_ts``) and may
span several pages (requests) of the order feed. It is complete when every
page requested for it landed rows. Snapshots replace each other; the current
backlog of a site is its newest complete snapshot, so a late page of an older
round can never displace a newer one, and a newer round missing a page is
never published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import ORDER_FEED
from orderpulse.plans.storage import stored_list

ROW_KEY = ("fetch_id", "row_no")
SNAPSHOT_KEY = ("site_id", "snapshot_ts")

# Raw fields that the backlog reports read.
REPORT_COLUMNS = ("entrega", "qt_pecas", "status", "tipo_limite", "tipo_item", "canal")

RAW_ORDER_COLUMNS = (
    "entrega",
    "qt_pecas",
    "status",
    "tipo_limite",
    "tipo_item",
    "canal",
    "transportadora",
    "obs",
    "id_pedido",
    "dt_limite",
    "cep_destino",
    "peso_kg",
)


def copied_pages(df: DataFrame) -> DataFrame:
    """``copied``: the ``fetch_id`` of every page in which a row number repeats.

    Row numbers are marked as bits, 64 to a value. So a page is shuffled as a few
    values, not as all its row numbers, and tasks need little memory for it.
    """
    marked = df.groupBy(F.col("fetch_id").alias("copied"), F.shiftright("row_no", 6).alias("block")).agg(
        F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, CAST(row_no & 63 AS INT))")).alias("marks"))
    counts = marked.groupBy("copied").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce(F.bit_count("marks"), F.lit(0))).alias("n_rows"))
    return counts.where("n > n_rows").select("copied")


def by_copies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The landed rows of pages without copies, and those of pages in which a row number repeats."""
    copied = stored_list(copied_pages(df), "copied_pages")
    is_copied = df["fetch_id"].eqNullSafe(copied["copied"])
    return df.join(copied, is_copied, "left_anti"), df.join(copied, is_copied, "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Count every landed feed row once: copies share ``fetch_id`` and ``row_no``.

    A page landed twice repeats its rows exactly. Row numbers alone tell which
    pages have copies, so only the rows of these pages are shuffled and compared
    as a whole; all others pass as they are.
    """
    missing = [c for c in ROW_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_rows needs the row key columns, missing {missing}")
    once, copied = by_copies(df)
    return once.unionAll(copied.distinct())


def feed_requests(fetch_log: DataFrame, feed: str = ORDER_FEED) -> DataFrame:
    """Requests (pages) of one feed with the snapshot they belong to."""
    return fetch_log.where(F.col("feed") == feed).select("fetch_id", "site_id", "snapshot_ts")


def snapshot_completeness(fetch_log: DataFrame, order_feed: DataFrame) -> DataFrame:
    """One row per order snapshot: pages requested, pages landed, rows, complete.

    Rows per page are counted as distinct ``row_no`` per ``fetch_id``; Spark
    plans that as a single shuffle keyed by ``fetch_id``.
    """
    rows_per_fetch = order_feed.groupBy("fetch_id").agg(F.count_distinct("row_no").alias("fetch_rows"))
    pages = feed_requests(fetch_log).join(rows_per_fetch, "fetch_id", "left")
    return (
        pages.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").cast("int").alias("n_pages"),
            F.count("fetch_rows").cast("int").alias("n_pages_landed"),
            F.coalesce(F.sum("fetch_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
        .withColumn("complete", F.col("n_pages_landed") == F.col("n_pages"))
    )


def complete_snapshots(fetch_log: DataFrame, order_feed: DataFrame) -> DataFrame:
    """(site_id, snapshot_ts) of every snapshot whose requested pages all landed.

    Only the distinct landed page ids are needed, which partial aggregation
    shrinks to one row per page before the shuffle.
    """
    landed = order_feed.select("fetch_id").distinct().withColumn("landed", F.lit(True))
    pages = feed_requests(fetch_log).join(landed, "fetch_id", "left")
    return (
        pages.groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("n_pages"), F.count("landed").alias("n_landed"))
        .where(F.col("n_pages") == F.col("n_landed"))
        .select(*SNAPSHOT_KEY)
    )


def current_snapshots(complete: DataFrame) -> DataFrame:
    """The newest complete snapshot of each site (one row per site)."""
    return complete.groupBy("site_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def snapshot_rows(order_feed: DataFrame, snapshots: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct order rows of the given snapshots, restricted to ``columns``.

    The snapshot list is small (one row per snapshot); adaptive execution
    broadcasts it when its measured size allows, else the semi join shuffles
    and skewed sites are split. Rows are filtered and narrowed to ``columns``
    before they are de-duplicated, so the scan reads only those columns.
    """
    chosen = order_feed.join(snapshots.select(*SNAPSHOT_KEY), list(SNAPSHOT_KEY), "left_semi")
    if columns is not None:
        chosen = chosen.select(*dict.fromkeys((*ROW_KEY, *SNAPSHOT_KEY, *columns)))
    return distinct_rows(chosen)


def with_scan_bound(order_feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep order rows no older than the earliest of ``snapshots``.

    Current snapshots are the newest rounds, a small tail of the landed
    history. The earliest of them is found by one small job and applied as a
    literal bound on ``snapshot_ts``, which the Parquet scan pushes down, so
    row groups of older rounds are skipped by their statistics (landed files
    are written in time order). The result is unchanged: the semi join that
    follows keeps exactly the chosen snapshots.
    """
    lower = snapshots.agg(F.min(F.unix_micros("snapshot_ts"))).first()[0]
    if lower is None:
        return order_feed.where(F.lit(False))
    return order_feed.where(F.col("snapshot_ts") >= F.timestamp_micros(F.lit(lower)))


def current_backlog_rows(order_feed: DataFrame, fetch_log: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct raw rows of each site's current backlog."""
    current = current_snapshots(complete_snapshots(fetch_log, order_feed))
    return snapshot_rows(with_scan_bound(order_feed, current), current, columns)


def complete_snapshot_rows(order_feed: DataFrame, fetch_log: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct raw rows of every complete snapshot."""
    return snapshot_rows(order_feed, complete_snapshots(fetch_log, order_feed), columns)


def current_backlog(order_feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The current backlog with every raw field unchanged."""
    rows = current_backlog_rows(order_feed, fetch_log, RAW_ORDER_COLUMNS)
    return rows.select("site_id", "snapshot_ts", "fetch_id", "row_no", *RAW_ORDER_COLUMNS)
