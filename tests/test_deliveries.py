"""Status periods, outcomes and late risks of single deliveries, on hand-worked snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile

from builders import Area, order_row, request, site, ts
from orderpulse.plans import delivery_reports as DR
from orderpulse.plans import delivery_risk as RK

OPEN, SHIPPED = "FIM DE PICKING", "NOTA FISCAL ACEITA"
TIMES = [ts(f"2026-02-10 {h:02}:00") for h in (10, 12, 14, 16, 18)]


def landed(spark, snapshots, zone="UTC", failed=()):
    """An area with one site whose snapshots list (delivery, status, due) rows, made up for the test."""
    area = Area(spark)
    area.sites([site(1, zone)])
    area.fetch_log([request(i, 1, "PEDIDOS", t) for i, t in enumerate(TIMES[: len(snapshots)])])
    area.order_feed([
        order_row(i, n, 1, TIMES[i], {"entrega": delivery, "status": status, "dt_limite": due})
        for i, rows in enumerate(snapshots) if i not in failed for n, (delivery, status, due) in enumerate([*rows, ("-", "x", None)], 1)
    ])
    return area.base


def test_periods_end_at_gaps_and_incomplete_snapshots_do_not_count(spark):
    a, b, none = ("A", OPEN, None), ("A", SHIPPED, None), ("A", None, None)
    base = landed(spark, [[a, a], [a, b], [a], [none], [a]], failed={2})
    rows = DR.delivery_status_history(spark, base).where("delivery = 'A'").collect()
    t = [x.replace(tzinfo=None) for x in TIMES]
    assert {tuple(r)[2:] for r in rows} == {
        (OPEN, t[0], t[3], 2), (SHIPPED, t[1], t[3], 1), (None, t[3], t[4], 1), (OPEN, t[4], None, 1)}


def test_late_on_time_and_undecided(spark):
    due = "10/02/2026 13:00"
    base = landed(spark, [
        [("late", OPEN, due), ("ok", OPEN, "10/02/2026 12:00"), ("gap", OPEN, "10/02/2026 11:00"), ("bad", OPEN, "31/02/2026 10:00")],
        [("late", OPEN, due), ("moved", OPEN, "10/02/2026 11:00"), ("ok", SHIPPED, None)],
        [("late", OPEN, due), ("moved", OPEN, "10/02/2026 20:00"), ("moved", OPEN, "10/02/2026 19:00"), ("now", OPEN, "10/02/2026 14:00")],
    ])
    row, missing = sorted(map(tuple, DR.deadline_compliance(spark, base).collect()), key=lambda r: r[1] is None)
    # ok left by 12:00; gap and moved may have left after their due time or not yet; now is just due.
    assert row == (1, dt.date(2026, 2, 10), 5, 1, 1, 3, 0.5)
    assert missing == (1, None, 1, 0, 0, 1, None)


def test_due_times_are_those_of_the_site(spark):
    rows = [[("A", OPEN, "10/02/2026 08:00")], [], []]
    assert DR.deadline_compliance(spark, landed(spark, rows)).first()["n_late"] == 1
    # 10:00 and 12:00 in UTC are 07:00 and 09:00 in Sao Paulo.
    assert DR.deadline_compliance(spark, landed(spark, rows, zone=None)).first()["n_undecided"] == 1


def test_risk_learns_what_makes_deliveries_late(spark):
    # Deliveries picked early are always late here, shipped ones never; both kinds are due after their first snapshot.
    early, done = "PICKING LIBERADO", OPEN
    past = [(f"L{i}", early, "10/02/2026 11:00") for i in range(40)] + [(f"T{i}", done, "10/02/2026 13:00") for i in range(40)]
    later = [("x", early, "10/02/2026 15:00"), ("y", done, "10/02/2026 15:00"), ("z", done, "10/02/2026 10:00"), ("n", done, None)]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = landed(spark, [past, [p for p in past if p[0][0] == "L"], later])
    risks = {r.delivery: r.late_risk for r in RK.late_delivery_risk(spark, base, out).collect()}
    assert set(risks) == {"x", "y"} and risks["x"] > 0.7 > 0.3 > risks["y"]
    assert spark.read.parquet(f"{out}/test_error").count() == 1


def test_risk_without_a_past(spark):
    rows = RK.late_delivery_risk(spark, landed(spark, [[("A", OPEN, "10/02/2026 23:00")]])).collect()
    assert [(r.delivery, r.due, r.late_risk) for r in rows] == [("A", "10/02/2026 23:00", 0.5)]
