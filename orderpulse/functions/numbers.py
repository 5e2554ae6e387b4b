"""Locale-free parsing of the numeric texts that the feeds send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional point and
# fraction, optional exponent; blanks at both ends are ignored. 'NaN',
# 'Infinity', '1,5', '1_000' and '1d' are not numbers.
DECIMAL_LITERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a decimal literal, false otherwise (null for null)."""
    return _col(c).rlike(DECIMAL_LITERAL)


def to_number(c: Column | str, default: float | None = 0.0) -> Column:
    """Parse a text as a double, or return ``default`` when it is not a number.

    The pattern guard comes first because Spark's own cast accepts forms such
    as ``1d`` and ``NaN`` that are not numbers here; ``try_cast`` keeps the
    expression JVM-side and safe under ANSI mode.
    """
    c = _col(c)
    parsed = F.when(is_number(c), F.trim(c).try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))
