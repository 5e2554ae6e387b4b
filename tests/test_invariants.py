"""Invariants across reports, and the backlog KPIs against a brute-force version."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_STATUS_STAGES
from orderpulse.operators import backlog as B
from orderpulse.plans import backlog_reports as BR
from orderpulse.plans import billing_reports as BI
from orderpulse.sources.tables import LandingArea


def by_site(df, value):
    return {r.site_id: r[value] for r in df.collect()}


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_crosstab_cells_add_up_to_open_rows(spark, small_base):
    _, open_rows = BR.current_open_orders(LandingArea(spark, small_base))
    dims = open_rows.where(F.col("deadline").isNotNull() & F.col("item_type").isNotNull())
    want_orders = by_site(dims.groupBy("site_id").agg(F.count("*").alias("n")), "n")
    want_pieces = by_site(dims.groupBy("site_id").agg(F.sum("pieces").alias("p")), "p")
    got_orders = by_site(BR.order_crosstab(spark, small_base).groupBy("site_id").agg(F.sum("orders").alias("n")), "n")
    got_pieces = by_site(BR.piece_crosstab(spark, small_base).groupBy("site_id").agg(F.sum("pieces").alias("p")), "p")
    assert got_orders == want_orders
    assert got_pieces.keys() == want_pieces.keys()
    assert all(math.isclose(got_pieces[k], want_pieces[k]) for k in want_pieces)


def test_shares_add_up_to_one(spark, small_base):
    for fn in (BR.order_share_by_item_type, BR.piece_share_by_item_type):
        sums = fn(spark, small_base).groupBy("site_id").agg(F.sum("share").alias("s")).collect()
        assert all(r.s is None or math.isclose(r.s, 1.0) for r in sums)


def test_billing_laws(spark, small_base):
    hourly = BI.intraday_hourly(spark, small_base)
    assert hourly.where(F.abs(F.col("total") - (F.col("net") + F.col("trf") + F.col("dist"))) > 1e-9).count() == 0
    last = hourly.groupBy("site_id", "business_date").agg(F.max_by("cum_total", "hr").alias("last"))
    days = BI.billing_totals(spark, small_base)
    joined = last.join(days, ["site_id", "business_date"])
    assert joined.count() == days.count()
    assert joined.where(F.abs(F.col("last") - F.col("total")) > 1e-9).count() == 0
    cross = BI.cross_site_hourly_net(spark, small_base).groupBy("business_date").agg(F.sum("net").alias("n"))
    per_date = days.groupBy("business_date").agg(F.sum("net").alias("n"))
    got, want = dict(map(tuple, cross.collect())), dict(map(tuple, per_date.collect()))
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in want)


def test_partition_count_changes_nothing(spark, small_base):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of(BR.deadline_bucket_summary(spark, small_base))
        three_billing = rows_of(BI.intraday_hourly(spark, small_base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == rows_of(BR.deadline_bucket_summary(spark, small_base))
    assert three_billing == rows_of(BI.intraday_hourly(spark, small_base))


# Pools of made-up field values, dirty ones included.
PIECES = ["3", " 7 ", "1e3", "12.0", "x", "", None, "NaN", "1,5", "-", "2.5"]
STATUSES = [s for s, _ in DEFAULT_STATUS_STAGES[9:14]] + ["fim de picking", "FIM DE PICKING ", None]
DEADLINES = ["Data Limite", "D+1", "D+4+", "Atrasado", "d+1", "", None]
ITEMS = ["MONO", "MULTI", "multi", None]
CHANNELS = ["SITE", "TRF", "DIST", "trf", " DIST", "", None]
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
OPEN = {s for s, stage in DEFAULT_STATUS_STAGES if stage == "ABERTOS"}

order_rows = st.lists(
    st.tuples(st.sampled_from(PIECES), st.sampled_from(STATUSES), st.sampled_from(DEADLINES),
              st.sampled_from(ITEMS), st.sampled_from(CHANNELS)),
    max_size=25,
)


def brute_force_kpis(rows):
    open_rows = [r for r in rows if (r[4] is None or r[4] not in ("TRF", "DIST")) and r[1] in OPEN]
    pieces = [float(r[0].strip()) if r[0] is not None and NUMBER.match(r[0]) else 0.0 for r in open_rows]
    n = len(open_rows)
    return n, sum(pieces), (sum(pieces) / n if n else 0.0), len({r[1] for r in open_rows})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=order_rows)
def test_kpis_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "QT_PECAS string, STATUS string, TIPO_LIMITE string, TIPO_ITEM string, CANAL string")
    stages = spark.createDataFrame(list(DEFAULT_STATUS_STAGES), "status string, stage string")
    cube = B.backlog_cube(B.open_orders(B.conform_columns(df), stages), keys=())
    got = B.kpis(cube, keys=()).first()
    want = brute_force_kpis(rows)
    assert (got.open_orders, got.distinct_statuses) == (want[0], want[3])
    assert math.isclose(got.open_pieces, want[1]) and math.isclose(got.pieces_per_order, want[2])
