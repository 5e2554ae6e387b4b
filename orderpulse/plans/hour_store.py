"""A stored table of billed hours that batches of landed billing rows merge into.

The store keeps, for every (site, business date, feed, hour), the rows of its
newest snapshot only, one entry per page and row. Merging a batch changes
nothing for rows seen before (a replayed batch, or a page landed twice), adds
the rows of a newer snapshot and drops the older one, and ignores rows of older
snapshots. A page may arrive in parts.
The final value of a key is the sum of its entries, so merge order never
matters. The store is partitioned by business date and a merge rewrites only
the dates its batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.operators import billing as BL
from orderpulse.plans.storage import ensure_checkpoint_dir, new_run_dir, table_exists, write_table
from orderpulse.sources.tables import LandingArea

ENTRY_KEY = (*BL.FEED_HOUR_KEYS, "snapshot_ts", "fetch_id", "row_no")
STORE_COLUMNS = (*ENTRY_KEY, "invoiced")


def newest_entries(entries: DataFrame) -> DataFrame:
    """Keep one entry per page and row, and only those of each key's newest snapshot."""
    per_row = entries.groupBy(*ENTRY_KEY).agg(F.max("invoiced").alias("invoiced"))
    newest = F.max("snapshot_ts").over(Window.partitionBy(*BL.FEED_HOUR_KEYS))
    return per_row.withColumn("_newest", newest).where(F.col("snapshot_ts") == F.col("_newest")).drop("_newest")


def merge_batch(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Merge hour rows (from ``billing.hour_rows``) into the store at ``store``.

    Entries of the touched dates are re-derived from the stored entries plus
    the batch and checkpointed before those dates are overwritten. A row seen
    again is the same row, so taking either copy is exact.
    """
    batch = rows.select(*STORE_COLUMNS)
    if table_exists(spark, store):
        dates = batch.select("business_date").distinct()
        stored = spark.read.parquet(store).join(dates, "business_date", "left_semi").select(*STORE_COLUMNS)
        batch = stored.unionByName(batch.select(*STORE_COLUMNS))
    ensure_checkpoint_dir(spark)
    merged = newest_entries(batch).select(*STORE_COLUMNS).checkpoint(eager=True)
    write_table(merged, store, partition_by=("business_date",))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The merged table: one row per key with its invoiced sum and snapshot."""
    entries = spark.read.parquet(store)
    return entries.groupBy(*BL.FEED_HOUR_KEYS).agg(
        F.sum("invoiced").alias("invoiced"), F.max("snapshot_ts").alias("snapshot_ts")
    ).select(*BL.FEED_HOUR_KEYS, "invoiced", "snapshot_ts")


def landing_batches(billing_feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split landed billing rows into ``n_batches`` consecutive landing-time ranges.

    Only the cut points (``n_batches - 1`` timestamps) come to the driver.
    """
    if n_batches <= 1:
        return [billing_feed]
    micros = billing_feed.select(F.unix_micros("landed_at").alias("t"))
    cuts = micros.approxQuantile("t", [i / n_batches for i in range(1, n_batches)], 0.001)
    t = F.unix_micros("landed_at")
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (t <= F.lit(int(hi)))
        out.append(billing_feed.where(cond))
    return out


def billing_hour_upsert(spark: SparkSession, base: str, n_batches: int = 3, out: str | None = None) -> DataFrame:
    """Merge the landed billing pages batch by batch in landing order; return the store.

    The last batch is merged a second time to show that a replay changes
    nothing.
    """
    area = LandingArea(spark, base)
    store = f"{out or new_run_dir(spark, 'hour_store')}/store"
    sites = area.sites()
    batches = landing_batches(area.billing_feed(), n_batches)
    for batch in [*batches, batches[-1]]:
        merge_batch(spark, store, BL.hour_rows(batch, sites))
    return read_store(spark, store)
