"""A 1-based global position without gathering all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order`` over the whole frame.

    The frame is range-sorted, rows are numbered within each sorted
    partition, and each partition's offset is the number of rows in the
    partitions before it. Only one row per partition meets in the offset
    window; ``order`` must be a total order for positions to be unique.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = sorted_df.withColumn("_n", F.row_number().over(within))
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_n")).cast("int")).drop("_part", "_n", "_offset")
