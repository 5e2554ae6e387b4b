"""Compare a Spark report with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("sites", "status_stages", "fetch_log", "order_feed", "billing_feed", "feed_pages",
          "orders", "customer", "lineitem", "events")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) - (v.utcoffset() or pd.Timedelta(0))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, sql: str, base: str, rel_tol: float = 1e-9):
    """Return (spark_rows, sql_rows, problems) for a Spark DataFrame and SQL text."""
    columns = spark_df.columns
    srows = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ddf = duck(base).execute(sql).df()
    missing = [c for c in columns if c not in ddf.columns]
    if missing:
        return srows, [], [f"SQL lacks columns {missing}"]
    drecs = ddf[columns].astype(object).where(ddf[columns].notna(), None).to_dict("records")
    drows = rows_of(drecs, columns)
    problems = []
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} sql {len(drows)}")
    for a, b in zip(srows, drows):
        if not _same(a, b, rel_tol):
            problems.append(f"first difference: spark {a} sql {b}")
            break
    return srows, drows, problems


def _same(a, b, rel_tol):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
