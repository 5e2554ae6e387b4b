"""Readers for the landed feed tables.

A landing area is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). Readers only name the
columns a job needs, so Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_ORDER_TEXT = ", ".join(
    f"{c} string"
    for c in ("entrega", "qt_pecas", "status", "tipo_limite", "tipo_item", "canal", "transportadora", "obs",
              "id_pedido", "dt_limite", "cep_destino", "peso_kg")
)

# Explicit schemas of the landed tables: raw feed fields stay text, and a
# field missing from some files reads as null instead of failing the scan.
FEED_SCHEMAS = {
    "sites": "site_id bigint, plant_code string, site_name string, company_id string, branch_id string, "
    "time_zone string, opened_on date",
    "status_stages": "status string, stage string",
    "fetch_log": "fetch_id bigint, site_id bigint, feed string, snapshot_ts timestamp, requested_at timestamp, "
    "start_row int, page_size int, http_status int, error_text string, elapsed_ms int",
    "order_feed": "fetch_id bigint, row_no int, site_id bigint, snapshot_ts timestamp, landed_at timestamp, "
    + _ORDER_TEXT,
    "billing_feed": "fetch_id bigint, row_no int, site_id bigint, feed string, business_date date, "
    "snapshot_ts timestamp, landed_at timestamp, periodo string, faturados string, expedidos string, "
    "incluidos string, aprovados string",
    "feed_pages": "fetch_id bigint, landed_at timestamp, body string",
}
FEED_TABLES = tuple(FEED_SCHEMAS)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside landing area ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Glob naming table ``name`` for a file stream source.

    File streams need a folder or a glob; the one-character class matches the
    same dataset whether it was landed as a single file or as a folder.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


@dataclass(frozen=True)
class LandingArea:
    """The landed feed tables of one deployment."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in FEED_SCHEMAS:
            reader = reader.schema(FEED_SCHEMAS[name])
        return reader.parquet(table_path(self.base, name))

    def sites(self) -> DataFrame:
        return self.table("sites")

    def status_stages(self) -> DataFrame:
        return self.table("status_stages")

    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    def order_feed(self) -> DataFrame:
        return self.table("order_feed")

    def billing_feed(self) -> DataFrame:
        return self.table("billing_feed")

    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

