"""Where jobs write their tables, and how they replace them.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach, never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# What Spark says when nothing has been written at a path yet.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# So many rows can be grouped and sorted in the memory of one task.
ROWS_PER_TASK = 500_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, as set by the cluster."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables and checkpoints"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder named in the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def new_run_name() -> str:
    """A name that no other run has."""
    return f"run-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{new_run_name()}"


def stored_list(df: DataFrame, job: str) -> DataFrame:
    """Write a list of keys to a fresh folder and read it back.

    Joins then know how long it is: a short one is broadcast, and the table it
    is joined with need not be shuffled.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Shuffle ``df``, which has at most ``n_rows`` rows, by ``keys`` into parts that fit in a task's memory.

    More rows give more parts, not larger ones, whatever number of shuffle
    partitions the session names.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return df.repartition(parts, *keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    replace_partitions: bool = True,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    With partition columns and ``replace_partitions``, only the partitions
    present in ``df`` are replaced (dynamic partition overwrite), so one
    site's or one day's rows are swapped as a unit and a rerun writes the
    same files again.

    Rows are first rebalanced by the partition columns: small partitions get one
    file each, and a large one is split over as many writers as its size needs.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``.

    Only a missing path or a folder without data files means "no table". Any
    other error is raised: a table that can't be read just now must not be
    taken for an absent one and be overwritten.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return False
        raise
    return True


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: tuple[str, ...] = ("fetch_id",)) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    Landing whole pages keyed by request id makes a rerun after a stop add no
    row twice: pages already landed are skipped by an anti join.
    """
    if table_exists(spark, path):
        landed = spark.read.parquet(path).select(*keys).distinct()
        df = df.join(landed, list(keys), "left_anti")
    df.write.mode("append").format("parquet").save(path)


def upsert_partitions(
    spark: SparkSession, path: str, rows: DataFrame, keys: tuple[str, ...], partition_by: tuple[str, ...]
) -> None:
    """Replace rows of ``path`` that share ``keys`` with ``rows``; keep the others.

    Only partitions touched by ``rows`` are rewritten. The merged rows are
    checkpointed to the shared folder first, because the partitions being
    replaced are also being read.
    """
    merged = rows
    if table_exists(spark, path):
        touched = rows.select(*partition_by).distinct()
        stored = spark.read.parquet(path).join(touched, list(partition_by), "left_semi")
        kept = stored.join(rows.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(rows.select(*kept.columns))
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    write_table(merged, path, partition_by=partition_by)
