"""Global positions across many partitions equal a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderpulse.operators.ranking import global_position


def test_global_position_matches_sorted_order(spark):
    df = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"), (F.col("id") % 3).alias("g"))
    df = df.repartition(9)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "6")
        ranked = global_position(df, [F.col("g"), F.col("k")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = sorted((r.position, r.g, r.k) for r in ranked)
    want = [(i + 1, g, k) for i, (g, k) in enumerate(sorted((r.g, r.k) for r in df.collect()))]
    assert got == want
