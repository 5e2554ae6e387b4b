"""Column functions: numbers, hours, zones, ranks and display formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderpulse.functions import (
    deadline_rank,
    extract_hour,
    hour_label,
    to_number,
)
from orderpulse.operators.backlog import round_half_even_1


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


NUMBER_CASES = [
    ("12", 12.0), ("1e3", 1000.0), ("1.234", 1.234), (" 7 ", 7.0), ("12.0", 12.0), ("-3", -3.0),
    ("+2.5", 2.5), ("1,5", None), ("x", None), ("NaN", None), ("", None), ("-", None), ("1d", None),
    ("2f", None), ("1_000", None), ("Infinity", None), (None, None), ("3,5", None), ("0x10", None),
]


def test_to_number_defaults(spark):
    df = one_column(spark, [c for c, _ in NUMBER_CASES])
    got = [r[0] for r in df.select(to_number("v", 0.0)).collect()]
    assert got == [e if e is not None else 0.0 for _, e in NUMBER_CASES]
    got_one = [r[0] for r in df.select(to_number("v", 1.0)).collect()]
    assert got_one == [e if e is not None else 1.0 for _, e in NUMBER_CASES]
    got_null = [r[0] for r in df.select(to_number("v", None)).collect()]
    assert got_null == [e for _, e in NUMBER_CASES]


@pytest.mark.parametrize(
    "label, hour",
    [("08:00", 8), ("9:00", 0), ("9:30", 30), ("14:00 - 14:59", 14), ("2025-03-10 14:00", 20),
     ("05/02/2026 10:00", 5), ("9", None), ("Total", None), (None, None), ("", None)],
)
def test_extract_hour_is_naive(spark, label, hour):
    assert one_column(spark, [label]).select(extract_hour("v")).first()[0] == hour


def test_hour_label(spark):
    got = [r[0] for r in one_column(spark, [0, 9, 23, None], "int").select(hour_label("v")).collect()]
    assert got == ["00:00", "09:00", "23:00", None]


def test_ratio_rounding_half_even_on_scaled_value(spark):
    values = [0.15, 0.25, 0.45, 102.0]
    got = [r[0] for r in one_column(spark, values, "double").select(round_half_even_1(F.col("v"))).collect()]
    assert got == [0.2, 0.2, 0.4, 102.0]


def test_deadline_rank(spark):
    labels = ["Data Limite", "D+1", "D+2", "D+3", "D+4+", "Atrasado", "d+1", "", None, "D+0"]
    got = [r[0] for r in one_column(spark, labels).select(deadline_rank("v")).collect()]
    assert got == [0, 1, 2, 3, 4, 999, 999, 999, 999, 999]
