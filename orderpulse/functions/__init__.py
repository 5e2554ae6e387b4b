"""Column expressions: parsing, hours, time zones, ranks and display formats."""

from orderpulse.functions.deadlines import deadline_rank
from orderpulse.functions.hours import extract_hour, hour_label
from orderpulse.functions.numbers import DECIMAL_LITERAL, is_number, to_number
from orderpulse.functions.zones import local_date, local_hour, local_time, zone_or_default

__all__ = [
    "DECIMAL_LITERAL",
    "deadline_rank",
    "extract_hour",
    "hour_label",
    "is_number",
    "local_date",
    "local_hour",
    "local_time",
    "to_number",
    "zone_or_default",
]
