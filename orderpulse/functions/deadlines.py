"""Business order of shipping-deadline buckets."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.config import DEADLINE_ORDER, UNKNOWN_DEADLINE_RANK


def deadline_rank(c: Column | str, order=DEADLINE_ORDER, unknown: int = UNKNOWN_DEADLINE_RANK) -> Column:
    """0-based position of the label in ``order``; ``unknown`` otherwise or when null."""
    c = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*chain.from_iterable((F.lit(label), F.lit(i)) for i, label in enumerate(order)))
    return F.coalesce(F.when(c.isNotNull(), lookup[c]), F.lit(unknown)).cast("int")
