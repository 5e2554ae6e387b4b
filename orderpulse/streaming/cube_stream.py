"""Keep a stored backlog cube current by writing only the cells that changed.

A site's cube counts the open rows of its current backlog by deadline, item type
and status. A batch can only complete snapshots that it brings pages of, so only
the rows of these snapshots are read back. The cube of a newer complete snapshot
is compared with the stored one, and the cells that differ are added with their
new values; a cell that is gone gets zero. Each cell's newest entry is current.

Everything a batch writes lies in folders of its own number and depends only on
earlier batches, so a batch that runs again after a stop writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators import backlog as B
from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_reports import CURRENT_OPEN_ROWS_SQL
from orderpulse.plans.storage import new_run_dir, table_exists, write_table
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming.sources import table_stream

CELL = ("site_id", *B.CUBE_DIMENSIONS)
CUBE_COLUMNS = (*CELL, "orders", "pieces")
CHANGE_SCHEMA = "site_id bigint, deadline string, item_type string, status string, orders bigint, pieces double, batch_id bigint"
LIVE_SCHEMA = "site_id bigint, snapshot_ts timestamp, batch_id bigint"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int | None) -> DataFrame:
    """The table at ``path`` as the batches before ``batch_id`` left it; None means all."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)


def stored_cube(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The cube stored under ``out``, optionally as it was before a batch."""
    changes = _earlier(spark, f"{out}/changes", CHANGE_SCHEMA, before)
    newest = changes.groupBy(*CELL).agg(*[F.max_by(c, "batch_id").alias(c) for c in ("orders", "pieces")])
    return newest.where("orders > 0")


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """The cells of two cubes that differ, with their new values, 0 where there is none."""
    def tagged(cube: DataFrame, values: dict[str, str]) -> DataFrame:
        names = ("orders", "pieces", "old_orders", "old_pieces")
        return cube.select(*CELL, *[F.col(values[n]).alias(n) if n in values else F.lit(None).cast("double").alias(n) for n in names])

    both = tagged(new, {"orders": "orders", "pieces": "pieces"}).unionByName(
        tagged(old, {"old_orders": "orders", "old_pieces": "pieces"}))
    # A grouping and not a join, as null is a value of its own in every dimension.
    cells = both.groupBy(*CELL).agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("orders", "pieces", "old_orders", "old_pieces")])
    differs = (F.col("orders") != F.col("old_orders")) | (F.col("pieces") != F.col("old_pieces"))
    return cells.where(differs).select(*CELL, F.col("orders").cast("bigint").alias("orders"), "pieces")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, fetch_log: DataFrame, stages: DataFrame, out: str) -> None:
    """Bring the cube under ``out`` up to date with the order rows of ``batch``."""
    snapshot = ("snapshot_date", *S.SNAPSHOT_KEY)
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    batch = batch.select(*S.ROW_KEY, *S.SNAPSHOT_KEY, *S.REPORT_COLUMNS, F.to_date("snapshot_ts").alias("snapshot_date"))
    write_table(batch.select("*", tag), f"{out}/landed", partition_by=("snapshot_date", "batch_id"))

    live = _earlier(spark, f"{out}/live", LIVE_SCHEMA, batch_id).groupBy("site_id").agg(F.max("snapshot_ts").alias("live_ts"))
    schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
    landed = spark.read.schema(schema).parquet(f"{out}/landed").where(F.col("batch_id") <= batch_id)
    touched = landed.where(F.col("batch_id") == batch_id).select(*snapshot).distinct().join(live, "site_id", "left").where(
        F.col("live_ts").isNull() | (F.col("snapshot_ts") >= F.col("live_ts"))).select(*snapshot)
    rows = landed.join(touched, list(snapshot), "left_semi").drop("batch_id", "snapshot_date")
    requests = fetch_log.join(touched, list(S.SNAPSHOT_KEY), "left_semi")
    newest = S.current_snapshots(S.complete_snapshots(requests, rows))
    write_table(newest.select("*", tag), f"{out}/live", partition_by=("batch_id",))
    newest = _earlier(spark, f"{out}/live", LIVE_SCHEMA, batch_id + 1).where(F.col("batch_id") == batch_id).drop("batch_id")

    open_rows = B.open_orders(B.conform_columns(S.snapshot_rows(rows, newest, S.REPORT_COLUMNS)), stages)
    old = stored_cube(spark, out, before=batch_id).join(newest, "site_id", "left_semi")
    write_table(changed_cells(old, B.backlog_cube(open_rows)).select("*", tag), f"{out}/changes", partition_by=("batch_id",))


def start_cube_stream(
    spark: SparkSession, stream: DataFrame, fetch_log: DataFrame, stages: DataFrame, out: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream of landed order rows; read the cube with `stored_cube`."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, batch_id, fetch_log, stages, out))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def stream_backlog_cube(spark: SparkSession, base: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over all landed order pages and return the cube."""
    out = out or new_run_dir(spark, "backlog_cube")
    area = LandingArea(spark, base)
    query = start_cube_stream(spark, table_stream(spark, base, "order_feed", files_per_batch), area.fetch_log(),
                              area.status_stages(), out, f"{out}/_checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return stored_cube(spark, out).select(*CUBE_COLUMNS)


# Reference SQL (DuckDB) for the final cube over the whole order feed.
BACKLOG_CUBE_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, deadline, item_type, status, count(*) AS orders, sum(pieces) AS pieces FROM open_rows GROUP BY ALL
"""
