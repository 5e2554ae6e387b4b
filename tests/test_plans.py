"""Physical plans: no Python in the hot path, pruned scans, broadcast lookups."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from orderpulse.operators import snapshots as S
from orderpulse.plans import audit_reports as AR
from orderpulse.plans import backlog_history as BH
from orderpulse.plans import backlog_reports as BR
from orderpulse.plans import billing_reports as BI
from orderpulse.plans import compaction as CO
from orderpulse.sources.tables import LandingArea


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [BR.deadline_bucket_summary, BR.backlog_kpis, BR.order_crosstab, BH.backlog_flow, BH.status_transitions,
     BI.intraday_hourly, BI.billing_report, AR.feed_audit, AR.order_quality_report, AR.late_landing_report],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, tiny_base, fn):
    text = plan_text(fn(spark, tiny_base))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_backlog_scan_reads_only_needed_columns(spark, tiny_base):
    df = BR.deadline_bucket_summary(spark, tiny_base)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    order_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "qt_pecas" in line]
    assert order_scans, text
    assert all("obs" not in line and "transportadora" not in line for line in order_scans)


def test_status_lookup_is_broadcast(spark, tiny_base):
    text = plan_text(BR.backlog_kpis(spark, tiny_base))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


@pytest.mark.parametrize(
    "fn",
    [BR.deadline_bucket_summary, BR.backlog_kpis, BI.intraday_hourly, BI.latest_billing_hours,
     BI.billing_restatements, BH.status_transitions, BH.delivery_dwell, AR.feed_audit],
    ids=lambda f: f.__name__,
)
def test_aggregates_stay_hash_based(spark, tiny_base, fn):
    assert "SortAggregate" not in plan_text(fn(spark, tiny_base))


def test_current_backlog_scan_has_time_bound(spark, tiny_base):
    df = BR.deadline_bucket_summary(spark, tiny_base)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "GreaterThanOrEqual(snapshot_ts" in line]
    assert pushed, text


def test_only_pages_with_copies_are_shuffled(spark):
    page = "id div 100 AS fetch_id", "CAST(id % 100 AS INT) AS row_no", "CAST(id AS STRING) AS entrega"
    landed = spark.range(0, 400, 1, 4).selectExpr(*page)
    copied = spark.range(300, 400, 1, 1).selectExpr(*page)
    rows = S.distinct_rows(landed.unionAll(copied)).withColumn("partition", F.spark_partition_id()).collect()
    assert sorted(int(r.entrega) for r in rows) == list(range(400))
    assert {(r.fetch_id, r.partition) for r in rows if r.fetch_id < 3} == {(0, 0), (1, 1), (2, 2)}


def test_pages_with_copies_are_found_without_shuffling_row_numbers(spark, monkeypatch):
    lists = []
    monkeypatch.setattr(S, "stored_list", lambda df, job: lists.append(df) or df)
    page = "id div 5000 AS fetch_id", "CAST(id % 5000 - 70 AS INT) AS row_no"
    landed = spark.range(0, 50_000, 1, 4).selectExpr(*page)
    S.by_copies(landed.unionAll(spark.range(14_999, 15_001, 1, 1).selectExpr(*page)))
    assert sorted(r.copied for r in lists[0].collect()) == [2, 3]
    grouped = re.findall(r"HashAggregate\(keys=\[([^]]*)\]", plan_text(lists[0]))
    assert grouped and not any("row_no" in keys for keys in grouped)


def complete_and_feed(spark, base):
    area = LandingArea(spark, base)
    return area.order_feed(), S.complete_snapshots(area.fetch_log(), area.order_feed())


def test_compaction_compares_only_pages_with_copies(spark):
    page = ("id div 100 AS fetch_id", "CAST(id % 100 AS INT) AS row_no", "CAST(id AS STRING) AS entrega",
            "TIMESTAMP '2026-02-02 10:00:00' AS landed_at")
    landed = spark.range(0, 400, 1, 4).selectExpr(*page)
    copied = spark.range(300, 400, 1, 1).selectExpr(*page)
    rows = CO.without_copies(landed.unionAll(copied)).withColumn("partition", F.spark_partition_id()).collect()
    assert sorted((int(r.entrega), r.copies) for r in rows) == [(i, 1 + (i >= 300)) for i in range(400)]
    assert {(r.fetch_id, r.partition) for r in rows if r.fetch_id < 3} == {(0, 0), (1, 1), (2, 2)}
