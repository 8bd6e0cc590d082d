"""Replication health reports: lag, broker downtime, resyncs and site software versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, split, struct, when

from sitesync.catalog import (
    BROKER_STATUS,
    GUARDED_TABLES,
    TABLES,
    VERSION_LOG,
    TableSpec,
)
from sitesync.functions.times import seconds_between
from sitesync.operators.decode import decode, is_in_topics
from sitesync.operators.ordered import exact_percentiles, with_preceding_aggregates
from sitesync.operators.sessions import Sessions
from sitesync.operators.validate import get_applicable_messages
from sitesync.plans.replicas import build_merged_table
from sitesync.sources.tables import read_feed
from sitesync.sources.workspace import materialize

_VERSION_PATTERN = r"^[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def compute_replication_lags(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return changes with ``lag``, the seconds from modification to arrival.

    Already synced rows that were resent are excluded, since they were modified long before.
    """
    messages = get_applicable_messages(
        read_feed(spark, data_dir), tables, ["is_sync", "modified_date"]
    )
    changes = messages.filter((col("is_sync") == 0) & col("modified_date").isNotNull())
    return changes.withColumn("lag", seconds_between("modified_date", "arrived_at"))


def replication_lag_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact replication lag percentiles per site for order and result changes."""
    key = ["topic", "location_id"]
    lags = materialize(
        compute_replication_lags(spark, data_dir, GUARDED_TABLES).select(*key, "lag")
    )
    counts = lags.groupBy(*key).agg(
        count("*").alias("messages"), count_if(col("lag") < 0).alias("negative_lags")
    )
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return counts.join(exact_percentiles(lags, key, "lag", percentiles), key)


def broker_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each site reported its broker as unreachable."""
    reports = build_merged_table(
        spark, data_dir, BROKER_STATUS, ["created_at", "is_running"]
    )
    reports = materialize(
        reports.filter(col("created_at").isNotNull() & col("is_running").isin(0, 1))
    )
    # Gaps and islands: an outage's reports and its recovery report share a count of prior up reports.
    numbered = with_preceding_aggregates(
        reports,
        ["location_id"],
        ["created_at", "id"],
        {"outage_no": (F.sum, col("is_running"))},
    )
    is_down = col("is_running") == 0
    first_down = F.min(when(is_down, struct("created_at", "id")))
    outages = (
        numbered.fillna({"outage_no": 0})
        .groupBy("location_id", "outage_no")
        .agg(
            first_down["id"].alias("first_id"),
            first_down["created_at"].alias("down_from"),
            count_if(is_down).alias("reports"),
            F.max(when(~is_down, col("created_at"))).alias("up_at"),
        )
        .filter(col("reports") > 0)
        .drop("outage_no")
    )
    return outages.withColumn("down_seconds", seconds_between("down_from", "up_at"))


def resync_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: float = 600,
    fewest_messages: int = 5,
) -> DataFrame:
    """Detect each site's full resyncs, which explain spikes in volume and in late changes.

    Only a resync sends rows that are already flagged as synced, so an episode is a session of
    such messages with no gap longer than ``gap_seconds``. Sessions with fewer than
    ``fewest_messages`` messages are treated as individual resends and excluded.
    """
    messages = decode(
        read_feed(spark, data_dir).filter(is_in_topics(TABLES)), TABLES, ["is_sync"]
    )
    sessions = Sessions(["source_site"], gap_seconds)
    episodes = sessions.resolve(
        sessions.spans(messages.filter(col("is_sync") == 1), "arrived_at")
    )
    return episodes.filter(col("events") >= fewest_messages).selectExpr(
        "source_site",
        "first_at AS started_at",
        "last_at AS ended_at",
        "events AS messages",
    )


def installed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site computer's software version and whether a newer one is in use."""
    columns = ["installation_system_name", "installation_version_number", "log_date"]
    latest = F.max(struct("log_date", "id", "installation_version_number"))
    computers = materialize(
        build_merged_table(spark, data_dir, VERSION_LOG, columns)
        .dropna(subset=["installation_system_name"])
        .groupBy("center_id", col("installation_system_name").alias("system_name"))
        .agg(
            latest["installation_version_number"].alias("version_number"),
            latest["log_date"].alias("log_date"),
        )
    )
    version = col("version_number")
    version_parts = when(
        version.rlike(_VERSION_PATTERN), split(version, r"\.").cast("array<int>")
    )
    return computers.withColumn(
        "outdated", version_parts < computers.select(F.max(version_parts)).scalar()
    )


JOBS = (replication_lag_by_site, broker_downtime, resync_episodes, installed_versions)
