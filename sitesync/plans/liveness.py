"""Heartbeat publishing and liveness reports for producers and sites."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from sitesync.catalog import HEARTBEAT_TOPIC, LOCATIONS
from sitesync.defaults import (
    HEARTBEAT_INTERVAL_SECONDS,
    LIVENESS_TIMEOUT_SECONDS,
    SNAPSHOT_TIME,
)
from sitesync.functions.times import (
    MICROS_PER_SECOND,
    at,
    micros_between,
    seconds,
    seconds_between,
)
from sitesync.operators.heartbeats import (
    IDENTITY,
    LAST_BEAT,
    heartbeat_messages,
    site_number,
    status_at,
    usable_beats,
)
from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.operators.ordered import exact_percentiles, with_previous_row
from sitesync.operators.sessions import Sessions
from sitesync.sources.brokers import Broker, open_broker
from sitesync.sources.tables import HEARTBEAT_FEED, read_feed, read_site_table
from sitesync.sources.workspace import resolve_output_folder, materialize

_LAST_HOUR_START = SNAPSHOT_TIME - timedelta(hours=1)


def emit_heartbeats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: datetime = SNAPSHOT_TIME,
    end: datetime = SNAPSHOT_TIME + timedelta(minutes=10),
    interval_seconds: float = HEARTBEAT_INTERVAL_SECONDS,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish heartbeats for every known producer at a fixed interval and return them.

    Each heartbeat holds the producer's identity and clock time. The whole period is written in
    one batch; ``streaming.agent`` sends heartbeats in real time.
    """
    heartbeats = usable_beats(read_feed(spark, data_dir, HEARTBEAT_FEED), IDENTITY)
    producers = LAST_BEAT.resolve(heartbeats.select("producer_id", *IDENTITY, "seq"))
    folder = resolve_output_folder(spark, output_dir, "heartbeats")
    sink = open_broker(spark, broker, folder, start, HEARTBEAT_FEED)
    sink.publish(
        HEARTBEAT_TOPIC, heartbeat_messages(producers, start, end, interval_seconds)
    )
    return usable_beats(sink.read_published(), IDENTITY).drop("seq", "arrived_at")


def producer_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _LAST_HOUR_START,
    end: datetime = SNAPSHOT_TIME,
    timeout_seconds: float = LIVENESS_TIMEOUT_SECONDS,
) -> DataFrame:
    """Compute each producer's uptime, availability and longest downtime within a period."""

    def to_clamped_offset(timestamp: Column) -> Column:
        return micros_between(at(start), least(greatest(timestamp, at(start)), at(end)))

    sessions = Sessions(["producer_id"], timeout_seconds)
    heartbeats = usable_beats(read_feed(spark, data_dir, HEARTBEAT_FEED))
    sent_times = heartbeats.select("producer_id", "sent_at").distinct()
    producer_window = Window.partitionBy("producer_id").orderBy("first_at")
    uptime_intervals = (
        sessions.resolve(sessions.spans(sent_times, "sent_at"))
        .withColumn("since", to_clamped_offset(col("first_at")))
        .withColumn(
            "until", to_clamped_offset(col("last_at") + seconds(timeout_seconds))
        )
        .withColumn(
            "dead_before", col("since") - lag("until", default=0).over(producer_window)
        )
    )
    uptime_seconds = F.sum(col("until") - col("since")) / MICROS_PER_SECOND
    max_downtime_micros = greatest(
        F.max("dead_before"), to_clamped_offset(at(end)) - F.max("until")
    )
    return uptime_intervals.groupBy("producer_id").agg(
        F.sum("events").alias("beats"),
        uptime_seconds.alias("alive_seconds"),
        (uptime_seconds / (end - start).total_seconds()).alias("availability"),
        (max_downtime_micros / MICROS_PER_SECOND).alias("longest_dead_seconds"),
    )


def liveness_sweep_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _LAST_HOUR_START,
    end: datetime = SNAPSHOT_TIME,
    sweep_seconds: float = 60,
    timeout_seconds: float = LIVENESS_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return each producer's initial status and transitions in the sweeps after ``start``.

    Heartbeats are first reduced to one per producer and sweep to bound the window partitions.
    """
    num_sweeps = (end - start) // timedelta(seconds=sweep_seconds)
    arrival_sweep = ceil(seconds_between(at(start), "arrived_at") / sweep_seconds)
    sweep_window = Window.partitionBy("producer_id").orderBy("sweep_no")
    latest_per_sweep = (
        usable_beats(read_feed(spark, data_dir, HEARTBEAT_FEED))
        .withColumn("sweep_no", greatest(arrival_sweep, lit(1)))
        .filter(col("sweep_no") <= num_sweeps)
        .groupBy("producer_id", "sweep_no")
        .agg(F.max("seq").alias("seq"), max_by("sent_at", "seq").alias("sent_at"))
    )
    statuses = (
        latest_per_sweep.withColumn(
            "last_heartbeat", max_by("sent_at", "seq").over(sweep_window)
        )
        .withColumn(
            "next_news", lead("sweep_no", default=num_sweeps + 1).over(sweep_window)
        )
        .withColumn("sweep_no", explode(sequence("sweep_no", col("next_news") - 1)))
        .withColumn("sweep_at", at(start) + seconds(sweep_seconds) * col("sweep_no"))
        .withColumn(
            "status", status_at(col("sweep_at"), "last_heartbeat", timeout_seconds)
        )
        .withColumn(
            "changed", ~col("status").eqNullSafe(lag("status").over(sweep_window))
        )
    )
    return statuses.filter("changed").select(
        "producer_id", "sweep_at", "status", "last_heartbeat"
    )


def producer_clock_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_seconds: float = LIVENESS_TIMEOUT_SECONDS,
) -> DataFrame:
    """Measure each producer's clock skew and flag skew that makes its status misleading."""
    heartbeats = usable_beats(read_feed(spark, data_dir, HEARTBEAT_FEED))
    heartbeats = materialize(
        heartbeats.withColumn("offset", seconds_between("arrived_at", "sent_at"))
    )
    medians = exact_percentiles(
        heartbeats, ["producer_id"], "offset", {"median_offset": 50}
    )
    offset_stats = (
        with_previous_row(heartbeats, ["producer_id"], "seq", ["sent_at"])
        .groupBy("producer_id")
        .agg(
            count("*").alias("beats"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            count_if(col("sent_at") < col("previous.sent_at")).alias("backward_steps"),
        )
    )
    return offset_stats.join(medians, "producer_id").select(
        "producer_id",
        "beats",
        "min_offset",
        "median_offset",
        "max_offset",
        "backward_steps",
        (F.abs("median_offset") > timeout_seconds).alias("misleading"),
    )


def producer_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producer ids shared by multiple sites, which overwrite each other's status row."""
    heartbeats = usable_beats(
        read_feed(spark, data_dir, HEARTBEAT_FEED), ["location_id"]
    )
    heartbeats = materialize(heartbeats.dropna(subset=["location_id"]).drop("sent_at"))
    shared_ids = (
        heartbeats.groupBy("producer_id", "location_id")
        .agg(F.max("seq").alias("seq"))
        .groupBy("producer_id")
        .agg(count("*").alias("sites"), max_by("location_id", "seq").alias("holder"))
        .filter(col("sites") > 1)
    )
    conflicting_heartbeats = materialize(
        lookup_join(heartbeats, shared_ids, ["producer_id"], "inner")
    )
    return (
        with_previous_row(
            conflicting_heartbeats, ["producer_id"], "seq", ["location_id"]
        )
        .groupBy("producer_id", "location_id")
        .agg(
            count("*").alias("beats"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            count_if(col("previous.location_id") != col("location_id")).alias(
                "takeovers"
            ),
            bool_or(col("holder") == col("location_id")).alias("holds_row"),
        )
    )


def site_status_board(
    spark: SparkSession,
    data_dir: str,
    *,
    sweep_time: datetime = SNAPSHOT_TIME,
    timeout_seconds: float = LIVENESS_TIMEOUT_SECONDS,
) -> DataFrame:
    """Report producer liveness and last change time per site, including sites with no activity."""
    heartbeats = usable_beats(
        read_feed(spark, data_dir, HEARTBEAT_FEED), ["location_id"]
    )
    producers = LAST_BEAT.resolve(heartbeats.drop("arrived_at")).select(
        site_number("location_id").alias("location_id"),
        status_at(at(sweep_time), "sent_at", timeout_seconds).alias("status"),
    )
    changes = read_feed(spark, data_dir).selectExpr(
        "source_site AS location_id", "arrived_at"
    )
    activity = (
        union_by_name([producers.dropna(subset=["location_id"]), changes])
        .groupBy("location_id")
        .agg(
            count_if(col("status") == 1).alias("alive_producers"),
            count_if(col("status") == 0).alias("dead_producers"),
            F.max("arrived_at").alias("last_change_at"),
        )
    )
    locations = read_site_table(spark, data_dir, LOCATIONS)
    listed_sites = locations.select(
        "location_id", lit(True).alias("listed"), "location_name"
    )
    any_alive = col("alive_producers") > 0
    any_dead = col("dead_producers") > 0
    state = (
        when(any_alive & any_dead, "partial")
        .when(any_alive, "up")
        .when(any_dead, "down")
    )
    return (
        listed_sites.join(activity, "location_id", "full")
        .fillna({"listed": False, "alive_producers": 0, "dead_producers": 0})
        .withColumn("state", state.otherwise("unknown"))
    )


JOBS = (
    emit_heartbeats,
    producer_availability,
    liveness_sweep_history,
    producer_clock_skew,
    producer_identity_conflicts,
    site_status_board,
)
