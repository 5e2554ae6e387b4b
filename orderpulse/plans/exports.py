"""Stamped CSV exports of the drill-down rows and the hourly billing table.

The files follow the usual spreadsheet dialect: a header line, fields quoted
only when needed with quotes doubled, blanks kept, null as an empty field and
empty text as a quoted empty field. Each export is read back and compared
with what was written.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.config import DEFAULT_TIME_ZONE
from orderpulse.operators import backlog as B
from orderpulse.operators import billing as BL
from orderpulse.operators import snapshots as S
from orderpulse.plans.backlog_reports import CURRENT_OPEN_ROWS_SQL, current_open_orders
from orderpulse.plans.billing_reports import REFRESH_COLUMNS
from orderpulse.plans.storage import new_run_dir, write_table
from orderpulse.sources.tables import LandingArea

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}
# Marks a quoted empty field while reading back, so that empty text and null
# stay apart; it cannot occur in feed text.
EMPTY_MARK = "\u0000"
READ_OPTIONS = {
    **{k: v for k, v in WRITE_OPTIONS.items() if k != "emptyValue"},
    "emptyValue": EMPTY_MARK,
    "multiLine": "true",
    "mode": "FAILFAST",
}


def export_stamp(as_of: dt.datetime | None = None, zone: str = DEFAULT_TIME_ZONE) -> str:
    """``as_of`` (naive means UTC; None means now) as local 'yyyyMMdd_HHmm'."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(ZoneInfo(zone)).strftime("%Y%m%d_%H%M")


def write_csv(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    back = spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)
    restored = {
        f.name: F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return back.withColumns(restored) if restored else back


def row_digest(df: DataFrame) -> tuple:
    """A digest of all rows that ignores their order but counts repeats, in one pass.

    It holds the number of rows and two sums of row hashes. Whether a field is null
    is hashed too, as a hash alone takes a null for no field at all.
    """
    fields = [c for name in df.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def check_round_trip(written: DataFrame, back: DataFrame) -> None:
    """Raise if the rows read back differ from the rows written (as multisets)."""
    if row_digest(written) != row_digest(back):
        raise RuntimeError("CSV export read back differs from the written rows")


def export_rows(spark: SparkSession, rows: DataFrame, folder: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as CSV to ``folder``, sorted by ``order``, verify the read-back and return it.

    The rows are computed once, to a table beside the export, which the CSV
    files are written from and compared with.
    """
    computed = f"{folder}_rows"
    write_table(rows, computed)
    stored = spark.read.schema(rows.schema).parquet(computed)
    write_csv(stored.orderBy(*order) if order else stored, folder)
    back = read_csv(spark, folder, rows.schema)
    check_round_trip(stored, back)
    return back


ORDER_EXPORT_COLUMNS = (*B.OPEN_ORDER_COLUMNS, *B.PASS_THROUGH_COLUMNS)
BILLING_EXPORT_COLUMNS = (*REFRESH_COLUMNS, "shipped", "entered", "approved")


def order_csv_export(
    spark: SparkSession,
    base: str,
    deadline: str | None = None,
    item_type: str | None = None,
    status: str | None = None,
    as_of: dt.datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Export the drilled-down open orders, all fields, to ``pedidos_<stamp>``."""
    _, rows = current_open_orders(LandingArea(spark, base), columns=S.RAW_ORDER_COLUMNS)
    rows = B.drilldown(rows, deadline, item_type, status).select(*ORDER_EXPORT_COLUMNS)
    folder = f"{out or new_run_dir(spark, 'exports')}/pedidos_{export_stamp(as_of)}"
    return export_rows(spark, rows, folder)


def billing_csv_export(
    spark: SparkSession, base: str, as_of: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Export the unformatted hourly billing table, in hour order, to ``faturamento_<stamp>``."""
    area = LandingArea(spark, base)
    hourly = BL.hourly_table(area.billing_feed(), area.sites(), extra_raw=("expedidos", "incluidos", "aprovados"))
    table = BL.running_totals(BL.net_sales(hourly)).select(*BILLING_EXPORT_COLUMNS)
    folder = f"{out or new_run_dir(spark, 'exports')}/faturamento_{export_stamp(as_of)}"
    return export_rows(spark, table, folder, BL.HOUR_KEYS)


# Reference SQL (DuckDB): the rows an unfiltered order export holds.
ORDER_CSV_EXPORT_SQL = CURRENT_OPEN_ROWS_SQL + """
SELECT site_id, snapshot_ts, fetch_id, row_no, delivery, pieces, status, deadline, item_type, channel,
       carrier, note, order_ref, due_text, postal_code, weight_text
FROM open_rows
"""
