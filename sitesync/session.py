"""Spark session setup and default configuration for the sitesync jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Long-running streams checkpoint intermediate results in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A replication batch uses more generated classes than the default codegen cache holds, and
    # streams can share them only if their sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "sitesync",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
