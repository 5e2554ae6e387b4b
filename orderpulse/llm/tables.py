"""Reading corpus tables and staging intermediate ones in the shared folder."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderpulse.plans.storage import new_run_dir


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``base``, one Parquet dataset per table."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that this process has written and may remove again.
_written: dict[str, str] = {}


def staged(df: DataFrame, job: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread, not
    the work that made the rows. Shuffle files of the work are removed at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table.inputFiles()[0].rsplit("/", 1)[0]] = path
    return table


def release(table: DataFrame) -> None:
    """Remove the files of a table that `staged` returned, once nothing reads it any more."""
    path = _written.pop(table.inputFiles()[0].rsplit("/", 1)[0])
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or else the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def arrow_batches(batch: pa.RecordBatch, rows: int):
    """Slices of at most ``rows`` rows; memory that their handling left unused goes back to the system."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
