"""Stateless streaming jobs that append incoming records to storage."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from sitesync.catalog import ORDERS, TABLES
from sitesync.defaults import SNAPSHOT_TIME
from sitesync.functions.payload import parse_all_fields
from sitesync.functions.times import at
from sitesync.operators.decode import is_in_topics
from sitesync.operators.heartbeats import IDENTITY, usable_beats
from sitesync.operators.logs import is_log_file, with_lines
from sitesync.session import get_shuffle_partitions
from sitesync.sources.files import SharedPath
from sitesync.sources.log_folders import ingest_log_files
from sitesync.sources.tables import HEARTBEAT_FEED, LOG_FILES, read_feed, stream_feed
from sitesync.sources.workspace import resolve_output_folder
from sitesync.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    append_to_folder,
    read_change_stream,
    read_heartbeat_stream,
)

_UNKNOWN = "unknown"
_MAX_WRITERS_PER_FOLDER = 64


def route_feed_by_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write the raw change stream partitioned by route, table and day; return summary statistics.

    Unregistered topics all go to ``route=unknown``, so producers cannot create arbitrary partitions.
    """
    route = lit(_UNKNOWN)
    for route_name in dict.fromkeys(table.route for table in TABLES):
        matches_route = is_in_topics(
            [table for table in TABLES if table.route == route_name]
        )
        route = when(matches_route, route_name).otherwise(route)
    partition_cols = {
        "route": route,
        "table": when(is_in_topics(TABLES), col("topic")).otherwise(_UNKNOWN),
        "arrival_date": col("arrived_at").cast("date"),
    }
    routed_df = read_change_stream(spark, data_dir, options).withColumns(partition_cols)
    routed_df = _repartition_for_write(routed_df, list(partition_cols), salt="seq")
    root = resolve_output_folder(spark, output_dir, "routed-feed")
    stored_df = append_to_folder(
        routed_df, root, "messages", options, partition_by=list(partition_cols)
    )
    return stored_df.groupBy("topic", "arrival_date", "route").agg(
        count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )


def tap_topic_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    topic: str = ORDERS.topic,
) -> DataFrame:
    """Explode a topic's payloads into one row per field, without requiring a schema."""
    messages = parse_all_fields(read_change_stream(spark, data_dir, options, [topic]))
    fields = messages.select(
        "seq",
        explode_outer("fields").alias("field_name", "field_value"),
        col("fields").isNull().alias("malformed"),
    )
    return append_to_folder(
        fields, resolve_output_folder(spark, output_dir, "tap"), "fields", options
    )


def subscribe_new_heartbeats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    joined_at: datetime = SNAPSHOT_TIME - timedelta(minutes=30),
) -> DataFrame:
    """Consume and parse heartbeats, starting from the topic's latest offset as of ``joined_at``.

    The starting offset is persisted, so a restarted job resumes where it stopped.
    """
    root = resolve_output_folder(spark, output_dir, "new-heartbeats")
    messages = read_heartbeat_stream(spark, data_dir, options, kafka_start="latest")
    start_seq = (
        None
        if options.kafka
        else _resolve_start_position(spark, data_dir, root, joined_at)
    )
    if start_seq is not None:
        messages = messages.filter(col("seq") > start_seq)
    heartbeats = usable_beats(messages, IDENTITY).drop("arrived_at")
    return append_to_folder(heartbeats, root, "heartbeats", options)


def archive_log_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    log_dir: str | None = None,
) -> DataFrame:
    """Archive ``.log`` file lines partitioned by day, adding the ingestion time to each file name.

    An empty file is recorded as one row with ``line_no`` 0. If ``log_dir`` is set, files are read
    from its per-site folders instead of the ``log_files`` table.
    """
    root = resolve_output_folder(spark, output_dir, "log-archive")

    def ingest_new_files() -> None:
        if log_dir:
            ingest_log_files(spark, log_dir, root)

    ingest_new_files()
    source_dir = root if log_dir else data_dir
    files = stream_feed(spark, source_dir, LOG_FILES, max_bytes=options.max_batch_bytes)
    files = files.withColumn("archive_date", col("picked_up_at").cast("date"))
    files = _repartition_for_write(
        files.filter(is_log_file()), ["archive_date"], salt="file_id"
    )
    time_of_day = regexp_extract(
        col("picked_up_at").cast("string"), r"\d\d:\d\d:\d\d", 0
    )
    stem = regexp_replace("file_name", r"\.log\z", "")
    archived_name = concat(
        stem, lit("_"), translate(time_of_day, ":", "-"), lit(".log")
    )
    renamed_files = with_lines(files).withColumn("archived_name", archived_name)
    lines = renamed_files.select(
        "file_id",
        "source_site",
        "archive_date",
        "archived_name",
        posexplode_outer("lines").alias("line_no", "line_text"),
    ).withColumn("line_no", coalesce(col("line_no") + 1, lit(0)))
    return append_to_folder(
        lines, root, "lines", options, ["archive_date"], on_tick=ingest_new_files
    )


def _repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], salt: str
) -> DataFrame:
    """Salt each output partition across a bounded number of tasks to limit skew and small files."""
    num_writers = min(get_shuffle_partitions(df.sparkSession), _MAX_WRITERS_PER_FOLDER)
    return df.repartition(*partition_cols, pmod(xxhash64(salt), lit(num_writers)))


def _resolve_start_position(
    spark: SparkSession, data_dir: str, root: str, joined_at: datetime
) -> int | None:
    position_file = SharedPath(spark, root) / "start_position.json"
    if not position_file.exists():
        feed = read_feed(spark, data_dir, HEARTBEAT_FEED)
        earlier_messages = feed.filter(col("arrived_at") < at(joined_at))
        position_file.create_text(
            json.dumps(earlier_messages.agg(F.max("seq")).first()[0])
        )
    return json.loads(position_file.read_text())


JOBS = (
    route_feed_by_topic,
    tap_topic_stream,
    subscribe_new_heartbeats,
    archive_log_files,
)
