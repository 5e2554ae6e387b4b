"""Intraday billing on a hand-worked day, as of local hour 10 in São Paulo."""

from __future__ import annotations

import datetime as dt

from builders import Area, billing_row, site, ts
from orderpulse.operators import billing as BL
from orderpulse.plans import billing_reports as R

DAY = dt.date(2026, 2, 2)
S1 = ts("2026-02-02 13:30")  # 10:30 local
S2 = ts("2026-02-02 13:45")  # a later round of the same day
S0 = ts("2026-02-02 12:30")  # an earlier round (09:30 local) that lands late


def day_rows(extra=(), without=()):
    rows = [
        billing_row(100, 1, 1, "TODOS", DAY, S1, "10:00", "50"),
        billing_row(100, 2, 1, "TODOS", DAY, S1, "08:00", "100"),
        billing_row(100, 3, 1, "TODOS", DAY, S1, "09:00", "x"),
        billing_row(100, 4, 1, "TODOS", DAY, S1, "11:00", "70"),
        billing_row(100, 5, 1, "TODOS", DAY, S1, "Total", "220"),
        billing_row(101, 1, 1, "TRF", DAY, S1, "07:00", "5"),
        billing_row(101, 2, 1, "TRF", DAY, S1, "08:00", "20"),
        billing_row(101, 3, 1, "TRF", DAY, S1, "09:00", "15"),
        billing_row(102, 1, 1, "DIST", DAY, S1, "10:00", "10"),
    ]
    return [r for r in rows if r[3] not in without] + list(extra)


def area_with(spark, rows):
    area = Area(spark)
    area.sites([site(1)])
    area.billing_feed(rows)
    return area


def table(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("hr").collect()]


def test_hand_worked_day(spark):
    area = area_with(spark, day_rows())
    got = table(R.intraday_hourly(spark, area.base), "hr", "total", "trf", "dist", "net", "cum_net")
    assert got == [(8, 100.0, 20.0, 0.0, 80.0, 80.0), (9, 0.0, 15.0, 0.0, -15.0, 65.0), (10, 50.0, 0.0, 10.0, 40.0, 105.0)]
    sign = table(R.net_sign(spark, area.base), "hr", "is_negative")
    assert sign == [(8, False), (9, True), (10, False)]
    cover = R.billing_coverage(spark, area.base).first()
    assert (cover.last_hour, cover.n_hours, cover.label) == (10, 3, "10:00")
    totals = R.billing_totals(spark, area.base).first()
    assert totals.total == totals.net + totals.trf + totals.dist == 150.0


def test_transfer_switched_off_raises_net(spark):
    area = area_with(spark, day_rows())
    got = table(R.net_sales(spark, area.base, include_trf=False), "hr", "net")
    assert got == [(8, 100.0), (9, 0.0), (10, 40.0)]
    report = R.billing_report(spark, area.base, include_trf=False)
    assert "trf" not in report.columns and "cum_trf" not in report.columns
    series = {r.series for r in R.channel_series(spark, area.base, include_trf=False).collect()}
    assert series == {"total", "dist", "net"}


def test_missing_transfer_feed_counts_zero(spark):
    area = area_with(spark, day_rows(without=("TRF",)))
    assert sum(r.net for r in R.net_sales(spark, area.base).collect()) == 140.0


def test_no_total_feed_no_report(spark):
    area = area_with(spark, day_rows(without=("TODOS",)))
    assert R.intraday_hourly(spark, area.base).count() == 0


def test_repeated_hour_is_summed_not_multiplied(spark):
    area = area_with(spark, day_rows(extra=[billing_row(101, 4, 1, "TRF", DAY, S1, "08:00", "5")]))
    got = table(R.intraday_hourly(spark, area.base), "hr", "net")
    assert got[0] == (8, 75.0) and len(got) == 3


def test_restated_hour_and_late_older_round(spark):
    later = [billing_row(200, 1, 1, "TODOS", DAY, S2, "08:00", "120")]
    late_old = [billing_row(50, 1, 1, "TODOS", DAY, S0, "08:00", "999", landed=ts("2026-02-03 09:00"))]
    area = area_with(spark, day_rows(extra=later + late_old))
    got = table(R.intraday_hourly(spark, area.base), "hr", "cum_net")
    assert got == [(8, 100.0), (9, 85.0), (10, 125.0)]
    restated = {(r.feed, r.hr): (r.n_snapshots, r.first_value, r.last_value) for r in R.billing_restatements(spark, area.base).collect()}
    assert restated[("TODOS", 8)] == (3, 999.0, 120.0)


def test_landed_copies_count_once(spark):
    rows = day_rows()
    area = area_with(spark, rows + rows[:3])
    got = table(R.intraday_hourly(spark, area.base), "hr", "total")
    assert got == [(8, 100.0), (9, 0.0), (10, 50.0)]


def test_as_of_instant_sees_only_landed_pages(spark):
    later = [billing_row(200, 1, 1, "TODOS", DAY, S2, "08:00", "120", landed=ts("2026-02-02 14:00"))]
    area = area_with(spark, day_rows(extra=later))
    before = R.billing_as_of_instant(spark, area.base, as_of=dt.datetime(2026, 2, 2, 13, 50)).first()
    after = R.billing_as_of_instant(spark, area.base).first()
    assert (before.total, after.total) == (150.0, 170.0)


def test_hourly_plan_shuffles_raw_rows_once(spark):
    area = area_with(spark, day_rows())
    from orderpulse.sources.tables import LandingArea

    a = LandingArea(spark, area.base)
    rows = BL.hour_rows(a.billing_feed(), a.sites())
    plan = BL.latest_hours(BL.snapshot_hour_sums(rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
