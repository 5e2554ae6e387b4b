"""Hourly net sales of single rounds, read from raw billing answers.

A round is one refresh of one site. A feed of a round can be used when every
request for it was answered with a JSON array of objects and some object has the
period key: an answer without it would pass for a day without sales. Feeds fail
on their own; a failed transfer or distribution feed counts 0 and is flagged, as
the round's net sales are then too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import BILLING_FEEDS, DISTRIBUTION_FEED, TOTAL_FEED, TRANSFER_FEED
from orderpulse.functions import extract_hour, local_hour, to_number
from orderpulse.operators import billing as BL
from orderpulse.sources.landing import parse_answers

PERIOD_KEY, VALUE_KEY = "PERIODO", "FATURADOS"
ROUND_KEYS = ("site_id", "snapshot_ts")


def _has_key(elements: Column, body: Column, key: str) -> Column:
    """Whether some object of an array has ``key``, a null value included."""
    # Only answers without any value for the key need a second look at their keys.
    objects = F.from_json(body, "array<map<string,string>>")
    return F.when(F.exists(elements, lambda e: e[key].isNotNull()), F.lit(True)).otherwise(
        F.coalesce(F.exists(objects, lambda o: F.map_contains_key(o, key)), F.lit(False)))


def judged_answers(fetch_log: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """One row per billing request: its round, feed, ``reason`` if it failed, ``has_period`` and ``rows``.

    ``rows`` holds the period and value texts of a valid answer. A request
    without a stored answer has the reason ``no_answer``.
    """
    requests = fetch_log.where(F.col("feed").isin(list(BILLING_FEEDS))).select(
        "fetch_id", *ROUND_KEYS, "feed", "start_row", "http_status")
    answers = parse_answers(
        feed_pages.select("fetch_id", "body").join(requests.select("fetch_id"), "fetch_id", "left_semi"), (PERIOD_KEY, VALUE_KEY))
    answers = answers.select(
        "fetch_id", F.coalesce("reason", F.lit("")).alias("answer_reason"),
        (F.col("valid") & _has_key(F.col("elements"), F.col("body"), PERIOD_KEY)).alias("has_period"),
        F.when(F.col("valid"), F.col("elements")).alias("rows"))
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(F.col("answer_reason").isNull(), F.lit("no_answer"))
        .when(F.col("answer_reason") != "", F.col("answer_reason"))
    )
    return requests.join(answers, "fetch_id", "left").select(
        "fetch_id", *ROUND_KEYS, "feed", "start_row", reason.alias("reason"),
        F.coalesce("has_period", F.lit(False)).alias("has_period"), "rows")


def feed_usability(fetch_log: DataFrame, judged: DataFrame) -> DataFrame:
    """Every round of ``fetch_log`` with each billing feed, whether it is ``usable``, and the ``reason`` if not.

    The reason is that of the first failed page, ``missing_PERIODO`` when all
    pages are fine but none has the key, or ``not_requested``.
    """
    feeds = F.explode(F.array(*[F.lit(f) for f in BILLING_FEEDS])).alias("feed")
    rounds = fetch_log.select(*ROUND_KEYS).distinct().select(*ROUND_KEYS, feeds)
    failed = F.col("reason").isNotNull()
    per_feed = judged.groupBy(*ROUND_KEYS, "feed").agg(
        F.min(F.when(failed, F.struct("start_row", "fetch_id", "reason")))["reason"].alias("failure"),
        F.max("has_period").alias("has_period"))
    reason = (
        F.when(F.col("has_period").isNull(), F.lit("not_requested"))
        .when(F.col("failure").isNotNull(), F.col("failure"))
        .when(~F.col("has_period"), F.lit(f"missing_{PERIOD_KEY}"))
    )
    known = rounds.join(per_feed, [*ROUND_KEYS, "feed"], "left")
    return known.select(*ROUND_KEYS, "feed", reason.isNull().alias("usable"), reason.alias("reason"))


def round_hours(judged: DataFrame, usability: DataFrame, sites: DataFrame) -> DataFrame:
    """Total, transfers, distribution, net and running totals of every hour of every round with a usable total.

    ``trf_ok`` and ``dist_ok`` tell whether those feeds could be used. Hours
    after the round's local hour are dropped and equal hours of a feed summed.
    """
    usable = usability.where("usable").select(*ROUND_KEYS, "feed")
    rows = judged.select("fetch_id", *ROUND_KEYS, "feed", F.posexplode("rows").alias("row", "e")).distinct()
    rows = BL.with_site_zone(rows.join(usable, [*ROUND_KEYS, "feed"], "left_semi"), sites)
    rows = rows.select(*ROUND_KEYS, "feed", extract_hour(F.col("e")[PERIOD_KEY]).alias("hr"),
                       to_number(F.col("e")[VALUE_KEY], 0.0).alias("invoiced"),
                       local_hour("snapshot_ts", "zone").alias("last_hour"))
    sums = rows.where(F.col("hr") <= F.col("last_hour")).groupBy(*ROUND_KEYS, "feed", "hr").agg(F.sum("invoiced").alias("invoiced"))
    hourly = BL.net_sales(BL.align_channels(sums, keys=(*ROUND_KEYS, "hr")))
    flags = usability.groupBy(*ROUND_KEYS).agg(
        *[F.max((F.col("feed") == feed) & F.col("usable")).alias(name)
          for feed, name in ((TOTAL_FEED, "total_ok"), (TRANSFER_FEED, "trf_ok"), (DISTRIBUTION_FEED, "dist_ok"))])
    return BL.running_totals(hourly, keys=ROUND_KEYS).join(flags.where("total_ok").drop("total_ok"), list(ROUND_KEYS))
