"""Feed audits and data-quality reports.

They answer whether a request delivered rows and why not, how dirty each
field is, how late pages land, which pages were landed twice and which status
texts match no known status. Row counts always count a landed copy once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import DEADLINE_ORDER
from orderpulse.functions import extract_hour, is_number, local_hour
from orderpulse.operators.billing import with_site_zone
from orderpulse.operators.snapshots import distinct_rows
from orderpulse.sources.landing import ORDER_KEYS, parse_answers

ORDER_QUALITY_FIELDS = ("entrega", "qt_pecas", "status", "tipo_limite")


def feed_audit(
    fetch_log: DataFrame, order_feed: DataFrame, billing_feed: DataFrame, feed_pages: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Success, delivered rows and failure reason of every logged request, with its ``carry`` columns.

    A successful answer without rows is a failure ('empty'); a stored answer
    body that is not a JSON array of objects is 'malformed'. A stored answer
    without a body delivered nothing, whatever rows landed.
    """
    landed = (
        order_feed.select("fetch_id", "row_no")
        .unionByName(billing_feed.select("fetch_id", "row_no"))
        .groupBy("fetch_id")
        .agg(F.count_distinct("row_no").alias("n_landed"))
    )
    answers = parse_answers(feed_pages.select("fetch_id", "body"), ORDER_KEYS).select(
        "fetch_id", F.col("body").isNotNull().alias("has_page"), "valid", F.col("n_elements").alias("n_page")
    )
    a = fetch_log.select("fetch_id", "site_id", "feed", "snapshot_ts", "http_status", *carry)
    a = a.join(landed, "fetch_id", "left").join(answers, "fetch_id", "left")
    # A stored answer says itself what it delivered.
    n_rows = F.coalesce("n_page", "n_landed", F.lit(0)).cast("bigint")
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & (n_rows > 0)
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("has_page") & ~F.col("valid"), F.lit("malformed"))
        .otherwise(F.lit("empty"))
    )
    return a.select(
        "fetch_id", "site_id", "feed", "snapshot_ts", ok.alias("ok"), n_rows.alias("n_rows"), error.alias("error"), *carry)


def feed_outages(audit: DataFrame) -> DataFrame:
    """Longest runs of failed rounds of each site and feed, from a `feed_audit` that carries ``start_row``.

    A round failed when any of its requests did. ``recovered_at`` is the next
    round, null while there is none; ``first_error`` is that of the first failed
    page of the run's first round.
    """
    feed = ["site_id", "feed"]
    failed = F.when(~F.col("ok"), F.struct("start_row", "fetch_id", "error"))
    rounds = audit.groupBy(*feed, "snapshot_ts").agg(F.min(failed).alias("failure"))
    in_time = Window.partitionBy(*feed).orderBy("snapshot_ts")
    rounds = rounds.withColumns({"number": F.row_number().over(in_time), "next_ts": F.lead("snapshot_ts").over(in_time)})
    # Within a run the numbers of all rounds grow as fast as those of failed ones, so their difference names it.
    failures = rounds.where(F.col("failure").isNotNull())
    run = F.col("number") - F.row_number().over(in_time)
    return failures.withColumn("run", run).groupBy(*feed, "run").agg(
        F.min("snapshot_ts").alias("started_at"), F.max_by("next_ts", "number").alias("recovered_at"),
        F.count("*").alias("n_rounds"), F.min_by("failure.error", "number").alias("first_error")).drop("run")


def unfinished_listings(fetch_log: DataFrame, rows: DataFrame) -> DataFrame:
    """Listings whose last requested page came back full, so that rows beyond it may be missing.

    ``rows`` are landed rows of any feed. A listing is one round of a site and feed.
    """
    delivered = rows.groupBy("fetch_id").agg(F.count_distinct("row_no").alias("n_rows"))
    last = fetch_log.groupBy("site_id", "feed", "snapshot_ts").agg(
        F.max(F.struct("start_row", "page_size", "fetch_id")).alias("page"))
    last = last.select("site_id", "feed", "snapshot_ts", "page.*")
    return last.join(delivered, "fetch_id").where(F.col("n_rows") >= F.col("page_size"))


def order_quality(order_feed: DataFrame, stages: DataFrame) -> DataFrame:
    """Rows, missing and unusable values per site and order field."""
    rows = distinct_rows(order_feed.select("fetch_id", "row_no", "site_id", *ORDER_QUALITY_FIELDS))
    known = stages.select("status").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "status", "left")
    bad = {
        "entrega": ~is_number("entrega"),
        "qt_pecas": ~is_number("qt_pecas"),
        "status": F.col("_known").isNull(),
        "tipo_limite": ~F.col("tipo_limite").isin(list(DEADLINE_ORDER)),
    }
    aggs = [F.count("*").alias("n_rows")]
    for f in ORDER_QUALITY_FIELDS:
        aggs.append(F.count(F.when(F.col(f).isNull(), True)).alias(f"{f}__null"))
        aggs.append(F.count(F.when(F.col(f).isNotNull() & bad[f], True)).alias(f"{f}__bad"))
    per_site = rows.groupBy("site_id").agg(*aggs)
    fields = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"{f}__null").alias("n_null"), F.col(f"{f}__bad").alias("n_bad"))
            for f in ORDER_QUALITY_FIELDS
        ]
    )
    return per_site.select("site_id", "n_rows", F.explode(fields).alias("q")).select(
        "site_id", "q.field", "n_rows", "q.n_null", "q.n_bad"
    )


def billing_quality(billing_feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows without an hour, unusable quantities, late hours and repeated hours per site and feed."""
    rows = distinct_rows(
        billing_feed.select("fetch_id", "row_no", "site_id", "feed", "snapshot_ts", "periodo", "faturados")
    )
    rows = with_site_zone(rows, sites).withColumns(
        {"hr": extract_hour("periodo"), "snapshot_hour": local_hour("snapshot_ts", "zone")}
    )
    hr = F.col("hr")
    return rows.groupBy("site_id", "feed").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(hr.isNull(), True)).alias("n_no_hour"),
        F.count(F.when(F.col("faturados").isNull(), True)).alias("n_null_invoiced"),
        F.count(F.when(F.col("faturados").isNotNull() & ~is_number("faturados"), True)).alias("n_bad_invoiced"),
        F.count(F.when(hr > F.col("snapshot_hour"), True)).alias("n_after_cutoff"),
        (F.count(hr) - F.count_distinct("fetch_id", "hr")).alias("n_repeated_hour"),
    )


def landed_pages(order_feed: DataFrame, billing_feed: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Every landed page (request id) with its landing time."""
    parts = [t.select("fetch_id", "landed_at").distinct() for t in (order_feed, billing_feed, feed_pages)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("fetch_id").agg(F.min("landed_at").alias("landed_at"))


def late_landing(pages: DataFrame, fetch_log: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Landing delay and out-of-order arrivals per site and feed.

    A page is out of order when a page of a later snapshot of the same site
    and feed landed strictly earlier. The earliest landing of every later
    snapshot comes from a window over one row per snapshot.
    """
    p = pages.join(
        fetch_log.select("fetch_id", "site_id", "feed", "snapshot_ts", "requested_at"), "fetch_id", "inner"
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    p = p.withColumn("delay_s", delay)
    per_snap = p.groupBy("site_id", "feed", "snapshot_ts").agg(F.min("landed_at").alias("first_landed"))
    later = (
        Window.partitionBy("site_id", "feed")
        .orderBy(F.desc("snapshot_ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_snap = per_snap.withColumn("later_first_landed", F.min("first_landed").over(later))
    p = p.join(per_snap.drop("first_landed"), ["site_id", "feed", "snapshot_ts"], "left")
    out_of_order = F.coalesce(F.col("later_first_landed") < F.col("landed_at"), F.lit(False))
    return p.groupBy("site_id", "feed").agg(
        F.count("*").alias("n_pages"),
        F.count(F.when(F.col("delay_s") > F.lit(float(late_after_s)), True)).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(out_of_order, True)).alias("n_out_of_order"),
    )


def duplicate_landings(table: DataFrame, source: str) -> DataFrame:
    """Pages of ``table`` in which some row was landed more than once."""
    per_row = table.groupBy("fetch_id", "row_no").agg(F.count("*").alias("c"))
    per_page = per_row.groupBy("fetch_id").agg(
        F.sum("c").alias("n_rows"), F.count("*").alias("n_distinct"), F.max("c").cast("int").alias("copies")
    )
    return per_page.where(F.col("copies") > 1).select(
        F.lit(source).alias("source"), "fetch_id", "n_rows", "n_distinct", "copies"
    )


def unknown_statuses(order_feed: DataFrame, stages: DataFrame) -> DataFrame:
    """Non-null status texts that match no known status exactly."""
    rows = distinct_rows(order_feed.select("fetch_id", "row_no", "site_id", "snapshot_ts", "status"))
    rows = rows.where(F.col("status").isNotNull())
    unknown = rows.join(stages.select("status").distinct(), "status", "left_anti")
    return unknown.groupBy("status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("site_id").alias("n_sites"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )
