"""Approximate reports stay within their bounds; the forecast equals a brute-force version."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from orderpulse.plans import audit_reports as AR
from orderpulse.plans import billing_reports as BI
from orderpulse.plans import forecast as FC


def exact_quantile(values, q):
    """Smallest value with at least q * n values at or below it."""
    v = np.sort(np.asarray(values, dtype=float))
    k = max(int(math.ceil(q * len(v))), 1)
    return v[k - 1]


def test_latency_quantiles_within_five_percent(spark, small_base):
    got = {r.feed: r for r in AR.fetch_latency_quantiles(spark, small_base).collect()}
    log = spark.read.parquet(small_base + "/fetch_log.parquet").where("elapsed_ms IS NOT NULL").toPandas()
    for feed, group in log.groupby("feed"):
        r = got[feed]
        assert r.n == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = exact_quantile(group.elapsed_ms, q)
            assert abs(v - exact) <= 0.05 * exact


def test_distinct_deliveries_within_five_percent(spark, small_base):
    got = {r.site_id: r for r in AR.approx_distinct_deliveries(spark, small_base).collect()}
    feed = spark.read.parquet(small_base + "/order_feed.parquet").select("site_id", "entrega").toPandas()
    for site_id, group in feed.groupby("site_id"):
        exact = group.entrega.dropna().nunique()
        assert got[site_id].n_rows == len(group)
        assert abs(got[site_id].deliveries - exact) <= 0.05 * exact


def test_hourly_total_quantiles_rank_bounds(spark, small_base):
    got = {r.site_id: r for r in BI.approx_hourly_total_quantiles(spark, small_base).collect()}
    hourly = BI.hourly(spark, small_base).select("site_id", "total").toPandas()
    for site_id, group in hourly.groupby("site_id"):
        v = np.asarray(group.total)
        n = len(v)
        assert got[site_id].n == n
        for q, est in ((0.5, got[site_id].p50), (0.9, got[site_id].p90)):
            assert est in set(v)
            assert (v < est).sum() <= (q + 0.01) * n
            assert (v <= est).sum() >= (q - 0.01) * n


def brute_force_forecast(hourly: pd.DataFrame, as_of_hour=None, complete_hour=23) -> dict:
    out = {}
    days = hourly.groupby(["site_id", "business_date"]).agg(last=("hr", "max"), total=("total", "sum")).reset_index()
    for _, d in days.iterrows():
        rows = hourly[(hourly.site_id == d.site_id) & (hourly.business_date == d.business_date)]
        known = d["last"] if as_of_hour is None else min(d["last"], as_of_hour)
        so_far = rows[rows.hr <= known].total.sum()
        past = days[(days.site_id == d.site_id) & (days.business_date < d.business_date) & (days["last"] >= complete_hour)]
        cum = sum(hourly[(hourly.site_id == p.site_id) & (hourly.business_date == p.business_date) & (hourly.hr <= known)].total.sum()
                  for _, p in past.iterrows())
        if len(past) and cum > 0:
            pred = so_far * past.total.sum() / cum
        else:
            pred = so_far * 24.0 / (known + 1)
        out[(d.site_id, d.business_date)] = pred
    return out


def test_forecast_matches_brute_force(spark, small_base):
    hourly = BI.hourly(spark, small_base).select("site_id", "business_date", "hr", "total").toPandas()
    want = brute_force_forecast(hourly, as_of_hour=12)
    got = {(r.site_id, r.business_date): r.predicted_total
           for r in FC.end_of_day_billing_forecast(spark, small_base, as_of_hour=12).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_held_out_accuracy(spark):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = FC.end_of_day_billing_forecast(spark, base, as_of_hour=14).where(
        "actual_total IS NOT NULL AND method = 'profile' AND actual_total > 0"
    ).toPandas()
    assert len(rows) > 0
    profile_error = (abs(rows.predicted_total - rows.actual_total) / rows.actual_total).median()
    linear = rows.billed_so_far * 24.0 / (rows.known_hour + 1)
    linear_error = (abs(linear - rows.actual_total) / rows.actual_total).median()
    assert profile_error <= linear_error
