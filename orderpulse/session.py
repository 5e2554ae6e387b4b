"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time (zone conversions name their
# zone explicitly), adaptive execution for runtime broadcast, partition
# coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "orderpulse", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with RECOMMENDED_CONF plus ``conf``.

    The master, executor sizes, ``spark.sql.shuffle.partitions`` and
    ``spark.checkpoint.dir`` come from the cluster's own configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
