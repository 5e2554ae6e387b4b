"""Backlog operators on hand-worked rows, and snapshot selection on a tiny landing area."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import Area, order_row, request, site, ts
from orderpulse.config import DEFAULT_STATUS_STAGES
from orderpulse.operators import backlog as B
from orderpulse.plans import backlog_reports as R

RAW = ("ENTREGA", "QT_PECAS", "STATUS", "TIPO_LIMITE", "TIPO_ITEM", "CANAL")

# Made-up order rows covering one case each (pieces per order 5.5 overall).
ORDERS = [
    ("1", "10", "FIM DE PICKING", "D+1", "MONO", "SITE"),
    ("1", "5", "FIM DE PICKING", "D+1", "MULTI", None),
    ("n/a", "x", "NAO ROMANEADO", "Data Limite", "MONO", "SITE"),
    ("4", "7", "PICKING LIBERADO", "Atrasado", "MULTI", "trf"),
    ("5", "100", "FIM DE PICKING", "D+2", "MONO", "TRF"),
    ("6", "100", "FIM DE PICKING", "D+2", "MONO", "DIST"),
    ("7", "100", "CONFERENCIA OK", "D+3", "MONO", "SITE"),
    ("8", "100", "fim de picking", "D+3", "MONO", "SITE"),
    ("9", "100", None, "D+3", "MONO", "SITE"),
]


@pytest.fixture(scope="module")
def stages(spark):
    return spark.createDataFrame(list(DEFAULT_STATUS_STAGES), "status string, stage string")


def frame(spark, rows, columns=RAW):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def cube_of(spark, stages, rows, columns=RAW):
    return B.backlog_cube(B.open_orders(B.conform_columns(frame(spark, rows, columns)), stages), keys=())


def kpis_of(cube):
    r = B.kpis(cube, keys=()).first()
    return r.open_orders, r.open_pieces, r.pieces_per_order, r.distinct_statuses


def test_kpis_of_hand_worked_rows(spark, stages):
    assert kpis_of(cube_of(spark, stages, ORDERS)) == (4, 22.0, 5.5, 3)


def test_null_channel_kept_and_repeats_counted(spark, stages):
    opened = B.open_orders(B.conform_columns(frame(spark, ORDERS)), stages)
    assert opened.where(F.col("channel").isNull()).count() == 1
    assert opened.where(F.col("status") == "FIM DE PICKING").count() == 2
    assert sorted(r.delivery for r in opened.collect()) == [1.0, 1.0, 1.0, 4.0]


def test_without_channel_column(spark, stages):
    rows = [r[:5] for r in ORDERS]
    assert kpis_of(cube_of(spark, stages, rows, RAW[:5]))[:2] == (6, 222.0)


def test_empty_backlog_gives_zero_kpis(spark, stages):
    assert kpis_of(cube_of(spark, stages, ORDERS[-3:])) == (0, 0.0, 0.0, 0)


def test_crosstab_and_ratio(spark, stages):
    cube = cube_of(spark, stages, ORDERS).withColumn("site_id", F.lit(1))
    cells = {(r.deadline, r.item_type): r.orders for r in B.crosstab(cube, measure="orders").collect()}
    assert cells == {("D+1", "MONO"): 1, ("D+1", "MULTI"): 1, ("Data Limite", "MONO"): 1,
                     ("Data Limite", "MULTI"): 0, ("Atrasado", "MONO"): 0, ("Atrasado", "MULTI"): 1}
    pieces = {(r.deadline, r.item_type): r.pieces for r in B.crosstab(cube, measure="pieces").collect()}
    assert pieces[("D+1", "MONO")] == 10.0 and pieces[("Data Limite", "MONO")] == 0.0
    summary = {r.deadline: (r.rank, r.orders, r.pieces_per_order) for r in B.deadline_summary(cube, ["site_id"]).collect()}
    assert summary == {"Data Limite": (0, 1, 0.0), "D+1": (1, 2, 7.5), "Atrasado": (999, 1, 7.0)}


def test_null_item_type_leaves_crosstab_but_not_ratio(spark, stages):
    rows = [ORDERS[0][:4] + (None, ORDERS[0][5])] + ORDERS[1:]
    cube = cube_of(spark, stages, rows).withColumn("site_id", F.lit(1))
    cells = {(r.deadline, r.item_type): r.orders for r in B.crosstab(cube).collect()}
    assert cells[("D+1", "MONO")] == 0
    ratio = {r.deadline: r.pieces_per_order for r in B.deadline_summary(cube, ["site_id"]).collect()}
    assert ratio["D+1"] == 7.5


def test_null_deadline_ranks_last(spark, stages):
    rows = [ORDERS[0][:3] + (None,) + ORDERS[0][4:]] + ORDERS[1:]
    cube = cube_of(spark, stages, rows)
    assert kpis_of(cube) == (4, 22.0, 5.5, 3)
    ranks = {r.deadline: r.rank for r in B.deadline_summary(cube, keys=()).collect()}
    assert ranks[None] == 999


def test_top_statuses_ties_by_label_and_k(spark, stages):
    cube = cube_of(spark, stages, ORDERS).withColumn("site_id", F.lit(1))
    top = B.top_statuses(cube, k=2).orderBy("position").collect()
    assert [(r.status, r.orders) for r in top] == [("FIM DE PICKING", 2), ("NAO ROMANEADO", 1)]
    mean = B.top_statuses(cube, k=10, by="mean_pieces").orderBy("position").collect()
    assert [r.status for r in mean] == ["FIM DE PICKING", "PICKING LIBERADO", "NAO ROMANEADO"]


def test_filter_domains_order(spark, stages):
    cube = cube_of(spark, stages, ORDERS).withColumn("site_id", F.lit(1))
    got = {}
    for r in B.filter_domains(cube).orderBy("dimension", "position").collect():
        got.setdefault(r.dimension, []).append(r.value)
    assert got["deadline"] == ["Data Limite", "D+1", "Atrasado"]
    assert got["item_type"] == ["MONO", "MULTI"]
    assert got["status"] == ["FIM DE PICKING", "NAO ROMANEADO", "PICKING LIBERADO"]


def test_drilldown_filters(spark, stages):
    opened = B.open_orders(B.conform_columns(frame(spark, ORDERS)), stages)
    assert B.drilldown(opened, deadline="D+1").count() == 2
    assert B.drilldown(opened, deadline="Todos", item_type="MONO").count() == 2
    assert B.drilldown(opened, deadline="D+1", item_type="MULTI", status="FIM DE PICKING").count() == 1
    assert B.drilldown(opened, status="nothing").count() == 0


def build_area(spark):
    """Site 1: a complete older round, a newer round missing a page, and a late
    older round. Site 2: one complete round landed twice. Site 3: no complete round."""
    area = Area(spark)
    area.sites([site(1), site(2), site(3)])
    t1, t2, t0 = ts("2026-02-02 12:00"), ts("2026-02-02 13:00"), ts("2026-02-02 11:00")
    area.fetch_log([
        request(10, 1, "PEDIDOS", t1), request(11, 1, "PEDIDOS", t1, start_row=5001),
        request(20, 1, "PEDIDOS", t2), request(21, 1, "PEDIDOS", t2, start_row=5001),
        request(5, 1, "PEDIDOS", t0),
        request(30, 2, "PEDIDOS", t1),
        request(40, 3, "PEDIDOS", t1), request(41, 3, "PEDIDOS", t1, start_row=5001, http_status=None),
    ])
    open_row = {"entrega": "1", "qt_pecas": "3", "status": "FIM DE PICKING", "tipo_limite": "D+1", "tipo_item": "MONO"}
    rows = [
        order_row(10, 1, 1, t1, open_row), order_row(11, 1, 1, t1, {**open_row, "qt_pecas": "4"}),
        order_row(20, 1, 1, t2, {**open_row, "qt_pecas": "50"}),
        order_row(5, 1, 1, t0, {**open_row, "qt_pecas": "70"}, landed=ts("2026-02-03 00:00")),
        order_row(30, 1, 2, t1, open_row), order_row(30, 1, 2, t1, open_row),
        order_row(30, 2, 2, t1, {**open_row, "status": "CONFERENCIA OK"}),
        order_row(40, 1, 3, t1, open_row),
    ]
    area.order_feed(rows)
    return area


def test_current_backlog_selection(spark):
    area = build_area(spark)
    kpis = {r.site_id: r for r in R.backlog_kpis(spark, area.base).collect()}
    assert set(kpis) == {1, 2}
    assert kpis[1].snapshot_ts == ts("2026-02-02 12:00").replace(tzinfo=None)
    assert (kpis[1].open_orders, kpis[1].open_pieces) == (2, 7.0)
    assert (kpis[2].open_orders, kpis[2].open_pieces, kpis[2].distinct_statuses) == (1, 3.0, 1)
    backlog = R.current_backlog(spark, area.base)
    assert backlog.count() == 4
    assert backlog.where("site_id = 2").count() == 2


def test_page_landed_again_later_is_conformed_once(spark):
    area = Area(spark)
    first, again = ts("2026-02-02 10:00"), ts("2026-02-02 10:20")
    fields = {"entrega": " 7 ", "obs": "made up for the test"}
    area.order_feed([order_row(1, n, 9, first, fields, landed) for n in (1, 2) for landed in (first, again)]
                    + [order_row(2, 1, 9, first, fields)])
    rows = R.conform_columns(spark, area.base).collect()
    assert sorted((r.fetch_id, r.row_no, r.delivery) for r in rows) == [(1, 1, " 7 "), (1, 2, " 7 "), (2, 1, " 7 ")]
