"""Hour of a billing period label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.config import HOUR_PATTERN


def extract_hour(c: Column | str, pattern: str = HOUR_PATTERN) -> Column:
    """First match of ``pattern`` (by default two consecutive digits) as an int.

    The reading is deliberately naive: '08:00' is 8, '9:00' is 0, '9:30' is 30
    and '2025-03-10 14:00' is 20. Labels without a match, such as 'Total', and
    null labels give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, pattern, 1).try_cast("int")


def hour_label(c: Column | str) -> Column:
    """Hour as 'HH:00'; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string("%02d:00", c))
