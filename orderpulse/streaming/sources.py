"""File stream sources over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.sources.tables import FEED_SCHEMAS, stream_path, table_path


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` as they land, under the table's own schema.

    The schema is fixed up front (file streams do not infer one), and each
    micro-batch takes all new files, or at most ``files_per_batch``.
    """
    schema = FEED_SCHEMAS.get(name) or spark.read.parquet(table_path(base, name)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(base, name))
