"""Collect paged listings until a short page, without knowing how many pages there are.

A listing is one feed of a site at one snapshot. It starts at row 1, each full
page says where the next one starts, and a short or empty one ends it. Requests
arrive as a stream; each batch follows the listings it touches as far as their
pages reach, lands the rows of the pages read for the first time, and stores
where reading resumes.

All that a batch writes lies in folders of its number and builds on earlier
batches only, so after a stop it writes the same again and no page is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.config import ORDER_FEED
from orderpulse.operators import quality as Q
from orderpulse.operators import snapshots as S
from orderpulse.plans import landing as LD
from orderpulse.plans.audit_reports import FEED_AUDIT_SQL
from orderpulse.plans.storage import new_run_dir, table_exists, write_table
from orderpulse.sources.tables import LandingArea
from orderpulse.streaming.sources import table_stream

LISTING = ("site_id", "feed", "snapshot_ts")
LISTING_COLUMNS = (*LISTING, "n_pages", "n_rows", "finished", "next_start_row")
REQUEST_SCHEMA = ("fetch_id bigint, site_id bigint, feed string, snapshot_ts timestamp, start_row bigint, page_size bigint, "
                  "n_rows bigint, error string, batch_id bigint")
STATE = "struct<next:bigint,n_pages:bigint,n_rows:bigint,finished:boolean,halted:boolean,pages:array<bigint>>"
EMPTY = "empty"


def followed(requests: DataFrame) -> DataFrame:
    """Each listing of ``requests`` followed from row 1: what `LISTING_COLUMNS` name, and the ids of the ``pages`` read.

    Of several requests for one page, one that was ``read`` before counts, then
    one without error, then the last.
    """
    best = F.max(F.struct("read", F.col("error").isNull().alias("ok"), "fetch_id", "n_rows", "page_size", "error")).alias("page")
    pages = requests.groupBy(*LISTING, "start_row").agg(best)
    listed = pages.groupBy(*LISTING).agg(F.sort_array(F.collect_list(F.struct("start_row", "page"))).alias("pages"))

    def step(state: Column, request: Column) -> Column:
        page = request["page"]
        due = ~state["finished"] & ~state["halted"] & (request["start_row"] == state["next"])
        full = page["n_rows"] >= page["page_size"]
        ends = F.coalesce(page["error"] == EMPTY, F.lit(False)) & (state["n_pages"] > 0)
        read = F.struct(
            F.when(full, state["next"] + page["n_rows"]).otherwise(state["next"]), state["n_pages"] + 1,
            state["n_rows"] + page["n_rows"], ~full, F.lit(False), F.concat(state["pages"], F.array(page["fetch_id"])))
        stopped = F.struct(state["next"], state["n_pages"], state["n_rows"], ends, ~ends, state["pages"])
        return F.when(~due, state).when(page["ok"], read.cast(STATE)).otherwise(stopped.cast(STATE))

    start = F.struct(F.lit(1), F.lit(0), F.lit(0), F.lit(False), F.lit(False), F.array()).cast(STATE)
    ended = listed.withColumn("end", F.aggregate("pages", start, step))
    return ended.select(*LISTING, "end.n_pages", "end.n_rows", "end.finished",
                        F.when(~F.col("end.finished"), F.col("end.next")).alias("next_start_row"), F.col("end.pages").alias("pages"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, area: LandingArea, out: str) -> None:
    """Follow the listings that the requests of ``batch`` belong to, and land their newly read pages under ``out``."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        # All rows go to the batch's own folder, so they need no shuffle to get there.
        write_table(df, f"{out}/{name}/batch_id={batch_id}")
        tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return spark.read.schema(tagged.schema).parquet(f"{out}/{name}").where(F.col("batch_id") <= batch_id)

    ids = batch.select("fetch_id").distinct()
    answers = [t.join(ids, "fetch_id", "left_semi") for t in (area.order_feed(), area.billing_feed(), area.feed_pages())]
    audit = Q.feed_audit(batch.distinct(), *answers).select("fetch_id", "n_rows", "error")
    asked = batch.select("fetch_id", *LISTING, F.col("start_row").cast("bigint"), F.col("page_size").cast("bigint")).distinct()
    requests = stored(asked.join(audit, "fetch_id").distinct(), "requests")

    touched = requests.where(F.col("batch_id") == batch_id).select(*LISTING).distinct()
    earlier = spark.createDataFrame([], "fetch_id bigint, read boolean")
    if table_exists(spark, f"{out}/pages"):
        pages = spark.read.parquet(f"{out}/pages").where(F.col("batch_id") < batch_id)
        earlier = pages.select("fetch_id", F.lit(True).alias("read"))
    known = requests.join(touched, list(LISTING), "left_semi").join(earlier, "fetch_id", "left")
    listings = stored(followed(known.withColumn("read", F.coalesce("read", F.lit(False)))), "listings")

    read = listings.where(F.col("batch_id") == batch_id).select(F.explode("pages").alias("fetch_id"))
    new = stored(read.join(earlier, "fetch_id", "left_anti"), "pages").where(F.col("batch_id") == batch_id).select("fetch_id")
    # A page's rows come flattened or as its answer's text.
    orders, billing, texts = (t.join(new, "fetch_id", "left_semi") for t in (area.order_feed(), area.billing_feed(), area.feed_pages()))
    log = batch.sparkSession.read.schema(REQUEST_SCHEMA).parquet(f"{out}/requests")
    stored(S.distinct_rows(orders.select(*LD.ORDER_ROW_COLUMNS).unionByName(
        LD.order_page_rows(LD.parsed_order_pages(texts, log.where(F.col("feed") == ORDER_FEED))))), "order_rows")
    stored(S.distinct_rows(billing.select(*LD.BILLING_ROW_COLUMNS).unionByName(
        LD.billing_page_rows(LD.parsed_billing_pages(texts, log, area.sites())))), "billing_rows")


def collected_listings(spark: SparkSession, out: str) -> DataFrame:
    """How far each listing has been read, as its newest batch left it."""
    values = F.struct(*LISTING_COLUMNS[len(LISTING):])
    newest = spark.read.parquet(f"{out}/listings").groupBy(*LISTING).agg(F.max_by(values, "batch_id").alias("v"))
    return newest.select(*LISTING, "v.*")


def start_collection_stream(
    spark: SparkSession, stream: DataFrame, area: LandingArea, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream of answered requests; rows go to ``out``/order_rows and ``out``/billing_rows."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, area, out))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def stream_feed_collection(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Collect all listings of a landing area from its stored requests; return how far each was read."""
    out = out or new_run_dir(spark, "feed_collection")
    query = start_collection_stream(spark, table_stream(spark, base, "fetch_log"), LandingArea(spark, base), out,
                                    f"{out}/_checkpoint", {"availableNow": True})
    query.awaitTermination()
    return collected_listings(spark, out)


# Reference SQL (DuckDB) over the landed tables registered under their names.
FEED_COLLECTION_SQL = f"""WITH RECURSIVE audit AS ({FEED_AUDIT_SQL}),
best AS (
  SELECT DISTINCT ON (f.site_id, f.feed, f.snapshot_ts, f.start_row) f.site_id, f.feed, f.snapshot_ts, f.start_row, f.page_size,
         a.n_rows, a.error
  FROM fetch_log f JOIN audit a ON a.fetch_id = f.fetch_id
  ORDER BY f.site_id, f.feed, f.snapshot_ts, f.start_row, a.error IS NULL DESC, f.fetch_id DESC),
walk AS (
  SELECT DISTINCT site_id, feed, snapshot_ts, CAST(1 AS BIGINT) AS next, CAST(0 AS BIGINT) AS n_pages, CAST(0 AS BIGINT) AS n_rows,
         false AS finished FROM fetch_log
  UNION ALL
  SELECT w.site_id, w.feed, w.snapshot_ts, CAST(w.next + CASE WHEN b.error IS NULL THEN b.n_rows ELSE 0 END AS BIGINT),
         w.n_pages + CASE WHEN b.error IS NULL THEN 1 ELSE 0 END, CAST(w.n_rows + CASE WHEN b.error IS NULL THEN b.n_rows ELSE 0 END AS BIGINT),
         b.error IS NOT NULL OR b.n_rows < b.page_size
  FROM walk w JOIN best b ON b.site_id = w.site_id AND b.feed = w.feed AND b.snapshot_ts = w.snapshot_ts AND b.start_row = w.next
  WHERE NOT w.finished AND (b.error IS NULL OR (b.error = 'empty' AND w.n_pages > 0)))
SELECT site_id, feed, snapshot_ts, max(n_pages) AS n_pages, max(n_rows) AS n_rows, bool_or(finished) AS finished,
       CASE WHEN NOT bool_or(finished) THEN max(next) END AS next_start_row
FROM walk GROUP BY ALL
"""
