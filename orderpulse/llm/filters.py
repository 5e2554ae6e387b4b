"""Bitmaps that tell listed keys from nearly all others, to narrow a large table before it is shuffled.

A bitmap never rejects a listed key. Its size has a fixed bound, whatever the
number of keys: beyond that it lets more of the others through, which costs
work but changes no result, as an exact join or count follows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
MAX_BITS = 1 << 27  # 16 MB


def bits_for(keys: int) -> int:
    """The size of a bitmap for so many keys, a power of two."""
    return min(1 << (max(keys * BITS_PER_KEY, 1024) - 1).bit_length(), MAX_BITS)


class BitFilter:
    """The set bits of ``numbers``, a table with one column of bit numbers, shared with all tasks."""

    def __init__(self, numbers: DataFrame, bits: int):
        bit = F.col(numbers.columns[0])
        mask = F.bit_or(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(7).cast("int"))).alias("mask")
        filled = numbers.groupBy(F.shiftright(bit, 3).alias("byte")).agg(mask).toArrow()
        bitmap = np.zeros(bits // 8, np.uint8)
        bitmap[filled["byte"].to_numpy()] = filled["mask"].to_numpy()
        self._shared = numbers.sparkSession.sparkContext.broadcast(bitmap)

    def holds(self, *numbers: np.ndarray) -> np.ndarray:
        """Whether all of a key's bits are set, for arrays with one bit number of each key."""
        bitmap = self._shared.value
        return np.logical_and.reduce([bitmap[n >> 3] >> (n & 7).astype(np.uint8) & 1 for n in numbers])


def maybe_listed(keys: DataFrame) -> Callable[[Column], Column]:
    """A condition on a key column that holds for all keys in the one column of ``keys`` and few others."""
    bits = bits_for(keys.count())
    mask = bits - 1

    def numbers(key: Column) -> list[Column]:
        hashed = F.xxhash64(key)
        return [hashed.bitwiseAND(mask), F.shiftright(hashed, 32).bitwiseAND(mask)]

    listed = BitFilter(keys.select(F.explode(F.array(*numbers(F.col(keys.columns[0])))).alias("bit")), bits)

    @F.pandas_udf("boolean")
    def holds(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(listed.holds(first.to_numpy(), second.to_numpy()))

    return lambda key: holds(*numbers(key))
