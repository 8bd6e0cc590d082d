"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sitesync.catalog import TableSpec
from sitesync.sources.files import SharedPath

ACK_FEED = "ack_feed"
CHANGE_FEED = "change_feed"
DEVICE_OUTBOX = "device_outbox"
HEARTBEAT_FEED = "heartbeat_feed"
LOG_FILES = "log_files"

ENVELOPE_COLUMNS = ["seq", "topic", "source_site", "arrived_at", "payload"]
FEED_SCHEMAS = {
    CHANGE_FEED: (
        "seq bigint, topic string, source_site bigint, arrived_at timestamp_ntz, payload string"
    ),
    ACK_FEED: "ack_id bigint, source_site bigint, received_at timestamp_ntz, payload string",
    DEVICE_OUTBOX: (
        "send_id bigint, source_site bigint, topic string, record_id bigint, site string,"
        " sent_at timestamp_ntz"
    ),
    HEARTBEAT_FEED: "seq bigint, arrived_at timestamp_ntz, payload string",
    LOG_FILES: (
        "file_id bigint, source_site bigint, file_name string, picked_up_at timestamp_ntz,"
        " file_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def site_table_name(table: TableSpec) -> str:
    return f"site_{table.name}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_site_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table's combined rows from all sites, inferring the schema."""
    return spark.read.parquet(table_path(data_dir, site_table_name(table)))


def read_central_table(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Read the central table's initial snapshot, taken before the change feed began."""
    return spark.read.schema(table.schema).parquet(
        table_path(data_dir, f"central_{table.name}")
    )


def read_feed(spark: SparkSession, data_dir: str, name: str = CHANGE_FEED) -> DataFrame:
    feed = spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return feed.select(*get_feed_columns(name))


def read_feed_files(
    spark: SparkSession, data_dir: str, uris: Sequence[str]
) -> DataFrame:
    """Read specific change feed files, given their URIs as reported in Spark's file metadata."""
    schema = FEED_SCHEMAS[CHANGE_FEED]
    path = SharedPath(spark, table_path(data_dir, CHANGE_FEED))
    if not uris:
        return create_empty_df(spark, schema)
    reader = spark.read if path.is_file() else spark.read.option("basePath", str(path))
    files = [escape_glob(unquote(uri)) for uri in uris]
    return reader.schema(schema).parquet(*files).select(*ENVELOPE_COLUMNS)


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers expand wildcards."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, *, max_bytes: int | None = None
) -> DataFrame:
    """Read a feed as a file stream, with at most ``max_bytes`` per trigger."""
    path = SharedPath(spark, table_path(data_dir, name))
    reader = create_file_stream_reader(spark, max_bytes).schema(FEED_SCHEMAS[name])
    # The file source requires a folder or a glob, so a single file is addressed with a glob.
    location = table_path(data_dir, f"{{{name}}}") if path.is_file() else str(path)
    return reader.parquet(location).select(*get_feed_columns(name))


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int | None
) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default Spark skips those a week late."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def get_feed_columns(feed_name: str) -> list[str]:
    return [field.split()[0] for field in FEED_SCHEMAS[feed_name].split(",")]
