"""Wall-clock time of an instant at a site."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_TIME_ZONE


def zone_or_default(c: Column | str, default: str = DEFAULT_TIME_ZONE) -> Column:
    """The site's IANA zone, or the business default when it is missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(default))


def local_time(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of instant ``ts`` in ``zone``.

    ``zone`` is a column (or column name) holding IANA zone ids; pass
    ``F.lit("America/Sao_Paulo")`` for a fixed zone.

    The instant is first written as wall-clock time of the session zone and
    then converted, so the result does not depend on the session setting and
    uses the zone's real offset at that instant, daylight saving included.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.current_timezone(), zone, ts.cast("timestamp_ntz"))


def local_hour(ts: Column | str, zone: Column | str) -> Column:
    """Hour of day, 0 to 23, of ``ts`` in ``zone``."""
    return F.hour(local_time(ts, zone))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of ``ts`` in ``zone``."""
    return F.to_date(local_time(ts, zone))
