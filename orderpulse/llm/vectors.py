"""Vectors as numbers that can be compared: valid ones only, one for each id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a non-empty vector without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def one_per_id(rows: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """Columns ``id``, ``vector`` (doubles) and ``others`` for the rows with an id and a finite vector.

    Of rows that repeat an id, the one with the least vector counts.
    """
    # Single precision is widened last, so that half as much is shuffled.
    single = rows.schema[vector].dataType.simpleString() == "array<float>"
    picked = rows.select(rows[key].cast("long").alias("id"), (rows[vector] if single else rows[vector].cast("array<double>")).alias("vector"),
                         *(rows[c].alias(c) for c in others))
    valid = picked.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    return valid.groupBy("id").agg(F.min(F.struct("vector", *others)).alias("row")).select(
        "id", F.col("row.vector").cast("array<double>").alias("vector"), *(F.col("row")[c].alias(c) for c in others))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)
