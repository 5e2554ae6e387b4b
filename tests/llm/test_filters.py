"""Narrowing tables before a shuffle, and comparisons dealt to overfull tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderpulse.llm import filters, text_copies


def test_every_listed_key_passes_and_few_others(spark):
    keys = spark.range(0, 100_000, 10)
    passed = spark.range(100_000).filter(filters.maybe_listed(keys)(F.col("id")))
    assert passed.join(keys, "id").count() == 10_000
    assert passed.count() < 11_000


def test_no_key_listed(spark):
    assert spark.range(1000).filter(filters.maybe_listed(spark.range(0))(F.col("id"))).count() == 0


def test_a_task_with_very_many_texts_loses_no_link(spark):
    # 4,200 candidates of one task; texts 2i and 2i + 1 are candidates of each other, but only three pairs are copies.
    copies = {10, 2000, 4198}
    texts = [" ".join(f"w{i - i % 2 if i - i % 2 in copies else i}x{j}" for j in range(12)) for i in range(4200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    tasks = rows.select("id", F.lit("one").alias("task"), (F.col("id") / 2).cast("bigint").alias("group"))
    linked = {tuple(r) for r in text_copies._links(rows, tasks, 0.8).collect()}
    assert linked == {(i + k, i) for i in copies for k in (0, 1)}
