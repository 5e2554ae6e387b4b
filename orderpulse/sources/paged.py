"""Read every page of a paged feed in parallel, one Spark partition per page.

The feed service answers one page per request (a start row and a page size)
and never reports a total, so the caller says how many pages to request. Each
page becomes one input partition; the partition's task calls a fetcher that
returns the page's answer text, and parsing happens in the JVM with the same
explicit schema and validity rules as landed answers
(``orderpulse.sources.landing``). Python only moves one text per page.

The fetcher is named by an import path ``package.module:function`` taking
``(start_row, page_size, options)`` and returning the answer text (or None on
failure); ``fetch_from_folder`` replays answers saved as files.
"""

from __future__ import annotations

import importlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderpulse.sources.landing import ORDER_KEYS, answer_rows, parse_answers

SOURCE_NAME = "orderpulse_paged_feed"


class PageRequest(InputPartition):
    """One page request."""

    def __init__(self, start_row: int, page_size: int):
        self.start_row = start_row
        self.page_size = page_size


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> list[PageRequest]:
        pages = int(self.options["pages"])
        size = int(self.options.get("page_size", "5000"))
        first = int(self.options.get("first_row", "1"))
        return [PageRequest(first + i * size, size) for i in range(pages)]

    def read(self, partition: PageRequest):
        module, _, name = self.options["fetcher"].partition(":")
        fetch = getattr(importlib.import_module(module), name)
        body = fetch(partition.start_row, partition.page_size, self.options)
        yield (partition.start_row, partition.page_size, body)


class PagedFeedDataSource(DataSource):
    """Options: ``fetcher``, ``pages``, ``page_size`` (5000), ``first_row`` (1), fetcher options."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "start_row int, page_size int, body string"

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(dict(self.options))


def fetch_from_folder(start_row: int, page_size: int, options: dict[str, str]) -> str | None:
    """Replay a saved answer: ``<folder>/<start_row>.json``, or None when absent."""
    path = os.path.join(options["folder"], f"{start_row}.json")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def read_pages(spark: SparkSession, fetcher: str, pages: int, page_size: int = 5000, **options: str) -> DataFrame:
    """Raw answers of ``pages`` consecutive page requests: (start_row, page_size, body)."""
    spark.dataSource.register(PagedFeedDataSource)
    return (
        spark.read.format(SOURCE_NAME)
        .option("fetcher", fetcher)
        .option("pages", str(pages))
        .option("page_size", str(page_size))
        .options(**options)
        .load()
    )


def paged_order_listing(spark: SparkSession, fetcher: str, pages: int, page_size: int = 5000, **options: str) -> DataFrame:
    """Every row of every requested page as one listing ordered by ``position``.

    Returns (position, start_row, row_no, order fields...) for valid pages;
    ``position`` is the page's start row plus the row's place in it minus one.
    Fails if the last page is full, as the listing may then be incomplete.
    """
    parsed = parse_answers(read_pages(spark, fetcher, pages, page_size, **options), ORDER_KEYS)
    last = int(options.get("first_row", "1")) + (pages - 1) * page_size
    full = (F.col("start_row") == last) & (F.col("n_elements") >= page_size)
    more = F.raise_error(F.lit(f"the last of {pages} pages is full, so there may be more rows: request more pages"))
    parsed = parsed.withColumn("valid", F.when(full, more.cast("boolean")).otherwise(F.col("valid")))
    rows = answer_rows(parsed, ORDER_KEYS, ("start_row",))
    position = (F.col("start_row").cast("bigint") + F.col("row_no") - 1).alias("position")
    return rows.select(position, "start_row", "row_no", *[k.lower() for k in ORDER_KEYS])


def invalid_pages(spark: SparkSession, fetcher: str, pages: int, page_size: int = 5000, **options: str) -> DataFrame:
    """Requested pages whose answer was missing or not a JSON array of objects."""
    parsed = parse_answers(read_pages(spark, fetcher, pages, page_size, **options), ORDER_KEYS)
    return parsed.where(~F.col("valid")).select("start_row", "reason")
