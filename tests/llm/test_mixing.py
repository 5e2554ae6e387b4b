"""Schedules of source mixing for any number of sources."""

from __future__ import annotations

import pytest

from orderpulse.llm import mixing


def _check(spark, weights, cycle):
    table = spark.createDataFrame(weights, "source string, weight double")
    rows = mixing.cycle_schedule(table, cycle).collect()
    length = rows[0]["cycle"]
    assert len(rows) == len(weights) and sorted(s for r in rows for s in r["slots"]) == list(range(length))
    for row in rows:
        assert len(row["slots"]) == row["share"]
        # Block i lies between its release and its deadline, so the source is less than a block off its share.
        for i, slot in enumerate(row["slots"]):
            assert i * length // row["share"] <= slot < -(-(i + 1) * length // row["share"])
    return {r["source"]: r["share"] for r in rows}


@pytest.mark.parametrize("cycle", [10, 100])
def test_more_sources_than_slots_and_fewer(spark, cycle):
    shares = _check(spark, [(f"s{i}", float(1 + i % 7 * i)) for i in range(11)] + [(None, 3.0)], cycle)
    assert min(shares.values()) >= 1


def test_thousands_of_sources(spark):
    _check(spark, [(f"s{i}", 1e6 / (i + 1)) for i in range(5000)], mixing.CYCLE)
    _check(spark, [(f"s{i}", 2.0) for i in range(5000)], mixing.CYCLE)


def test_one_source(spark):
    assert _check(spark, [("only", 0.5)], 5) == {"only": 5}
