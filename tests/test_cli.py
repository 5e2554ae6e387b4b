"""The command line writes a report and runs a refresh."""

from __future__ import annotations

import os
import tempfile

from orderpulse.__main__ import main
from orderpulse.plans.backlog_reports import deadline_bucket_summary


def test_report_and_refresh(spark, tiny_base):
    out = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp")
    assert main(["report", "deadline_bucket_summary", "--base", tiny_base, "--out", out + "/report"]) == 0
    written = spark.read.parquet(out + "/report")
    assert sorted(map(repr, written.collect())) == sorted(map(repr, deadline_bucket_summary(spark, tiny_base).collect()))
    assert main(["backlog-refresh", "--base", tiny_base, "--out", out + "/backlog"]) == 0
    assert os.path.isdir(out + "/backlog/kpis")
