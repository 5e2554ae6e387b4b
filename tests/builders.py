"""Small hand-made landing areas for tests.

All rows are made up for the tests; statuses and labels follow the feeds'
vocabulary so the reports have something to classify.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from orderpulse.config import DEFAULT_STATUS_STAGES

UTC = dt.timezone.utc

ORDER_FIELDS = ("entrega", "qt_pecas", "status", "tipo_limite", "tipo_item", "canal",
                "transportadora", "obs", "id_pedido", "dt_limite", "cep_destino", "peso_kg")
BILLING_FIELDS = ("periodo", "faturados", "expedidos", "incluidos", "aprovados")

SITES_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("plant_code", T.StringType()),
    T.StructField("site_name", T.StringType()), T.StructField("company_id", T.StringType()),
    T.StructField("branch_id", T.StringType()), T.StructField("time_zone", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])
FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("site_id", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("start_row", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("error_text", T.StringType()), T.StructField("elapsed_ms", T.IntegerType()),
])
ORDER_FEED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("site_id", T.LongType()), T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    *[T.StructField(f, T.StringType()) for f in ORDER_FIELDS],
])
BILLING_FEED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("site_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("business_date", T.DateType()), T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    *[T.StructField(f, T.StringType()) for f in BILLING_FIELDS],
])
FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
STAGES_SCHEMA = T.StructType([T.StructField("status", T.StringType()), T.StructField("stage", T.StringType())])


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def order_row(fetch_id, row_no, site_id, snapshot, fields: dict, landed=None):
    values = [fields.get(f) for f in ORDER_FIELDS]
    return (fetch_id, row_no, site_id, snapshot, landed or snapshot, *values)


def billing_row(fetch_id, row_no, site_id, feed, date, snapshot, periodo, faturados, landed=None, **more):
    return (fetch_id, row_no, site_id, feed, date, snapshot, landed or snapshot, periodo, faturados,
            more.get("expedidos"), more.get("incluidos"), more.get("aprovados"))


def request(fetch_id, site_id, feed, snapshot, start_row=1, page_size=5000, http_status=200, elapsed_ms=100,
            requested_at=None):
    return (fetch_id, site_id, feed, snapshot, requested_at or snapshot, start_row, page_size, http_status,
            None, elapsed_ms)


def site(site_id, zone="America/Sao_Paulo"):
    return (site_id, f"P{site_id}", f"Site {site_id}", "1", "1", zone, dt.date(2020, 1, 1))


class Area:
    """Writes tables of one landing area into a fresh folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.base = tempfile.mkdtemp(prefix="run-area-", dir="/tmp")
        self.write("status_stages", list(DEFAULT_STATUS_STAGES), STAGES_SCHEMA)
        for name, schema in (("sites", SITES_SCHEMA), ("fetch_log", FETCH_LOG_SCHEMA),
                             ("order_feed", ORDER_FEED_SCHEMA), ("billing_feed", BILLING_FEED_SCHEMA),
                             ("feed_pages", FEED_PAGES_SCHEMA)):
            self.write(name, [], schema)

    def write(self, name: str, rows, schema: T.StructType) -> None:
        df = self.spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.base, f"{name}.parquet"))

    def sites(self, rows):
        self.write("sites", rows, SITES_SCHEMA)

    def fetch_log(self, rows):
        self.write("fetch_log", rows, FETCH_LOG_SCHEMA)

    def order_feed(self, rows):
        self.write("order_feed", rows, ORDER_FEED_SCHEMA)

    def billing_feed(self, rows):
        self.write("billing_feed", rows, BILLING_FEED_SCHEMA)

    def feed_pages(self, rows):
        self.write("feed_pages", rows, FEED_PAGES_SCHEMA)
