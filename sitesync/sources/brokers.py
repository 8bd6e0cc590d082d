"""Message transport between the sites and the centre: Kafka, or Parquet files in a shared folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from sitesync.catalog import TABLES
from sitesync.functions.times import at
from sitesync.operators.joins import union_by_name
from sitesync.operators.ordered import with_preceding_aggregates
from sitesync.sources.files import SharedPath, find_last_path_number
from sitesync.sources.tables import (
    CHANGE_FEED,
    ENVELOPE_COLUMNS,
    FEED_SCHEMAS,
    create_empty_df,
    table_path,
)
from sitesync.sources.workspace import materialize

_FIRST_SEQ_FILE = "_first_seq"
_SITE_HEADER = "source_site"
_UNKNOWN_SITE = 0
_MAX_KAFKA_PARTITIONS = 1 << 16
# Kafka keeps one log per topic and partition.
_MAX_KAFKA_TOPIC_PARTITIONS = 64 * _MAX_KAFKA_PARTITIONS


class Broker(Protocol):
    def publish(self, topic: str, messages: DataFrame) -> None:
        """Deliver rows of ``source_site``, ``key`` and ``payload`` at least once, or raise.

        Implementations must preserve row order within each partition.
        """


class FolderBroker:
    """A broker that stores topics as append-only folders, which jobs can read as a change feed.

    Each publish writes a new segment of its topic. ``seq`` increases monotonically, with gaps,
    within a topic, and preserves the publisher's row order within each partition.
    """

    def __init__(self, spark: SparkSession, root: str, arrival_time: datetime) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._clock = arrival_time
        self._published: list[str] = []

    def publish(self, topic: str, messages: DataFrame) -> None:
        last_segment_no = find_last_path_number(
            lambda segment_no: self._segment(topic, segment_no) / _FIRST_SEQ_FILE
        )
        first_seq = (
            self._seq_after(self._segment(topic, last_segment_no))
            if last_segment_no
            else 0
        )
        segment = self._segment(topic, last_segment_no + 1)
        (segment / _FIRST_SEQ_FILE).create_text(str(first_seq))
        metadata_columns = {
            "seq": monotonically_increasing_id() + first_seq,
            "arrived_at": at(self._clock),
        }
        messages.withColumns(metadata_columns).write.mode("append").parquet(
            str(segment)
        )
        self._published.append(str(segment))

    def publish_once(self, topic: str, messages: DataFrame, segment_no: int) -> None:
        """Idempotently write messages to a segment, keeping their ``seq``; skip a complete segment."""
        segment = self._segment(topic, segment_no)
        if not (segment / "_SUCCESS").exists():
            if segment.exists():
                messages = messages.join(self._scan([str(segment)]), "seq", "left_anti")
            timestamped = messages.withColumn("arrived_at", at(self._clock))
            timestamped.write.mode("append").parquet(str(segment))

    def read(self) -> DataFrame:
        """Read all messages from all topics."""
        return self._scan(
            [self._root] if SharedPath(self._spark, self._root).exists() else []
        )

    def read_published(self) -> DataFrame:
        """Read the messages written by this instance's ``publish`` calls."""
        return self._scan(self._published)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = FEED_SCHEMAS[CHANGE_FEED]
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._root)
        return reader.parquet(*folders).select(*ENVELOPE_COLUMNS)

    def _segment(self, topic: str, segment_no: int) -> SharedPath:
        return SharedPath(
            self._spark, f"{self._root}/topic={topic}/segment={segment_no}"
        )

    def _seq_after(self, segment: SharedPath) -> int:
        last_seq = self._scan([str(segment)]).agg(F.max("seq")).first()[0]
        return (
            int((segment / _FIRST_SEQ_FILE).read_text())
            if last_seq is None
            else last_seq + 1
        )


class RecordingRelay:
    """Forwards messages to a write-only broker and records them so they can be read back."""

    def __init__(self, spark: SparkSession, broker: Broker) -> None:
        self._broker = broker
        self._published = [create_empty_df(spark, FEED_SCHEMAS[CHANGE_FEED])]

    def publish(self, topic: str, messages: DataFrame) -> None:
        self._broker.publish(topic, messages)
        self._published.append(messages.withColumn("topic", lit(topic)))

    def read_published(self) -> DataFrame:
        return union_by_name(self._published).select(*ENVELOPE_COLUMNS)


def open_broker(
    spark: SparkSession,
    broker: Broker | None,
    folder: str,
    arrival_time: datetime,
    feed: str = CHANGE_FEED,
) -> FolderBroker | RecordingRelay:
    """Wrap ``broker`` in a ``RecordingRelay``, or default to a ``FolderBroker`` under ``folder``."""
    return (
        RecordingRelay(spark, broker)
        if broker
        else FolderBroker(spark, table_path(folder, feed), arrival_time)
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. The session needs the ``spark-sql-kafka-0-10`` package.

    ``options``, such as security settings, are passed to the connector unchanged.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, topic: str, messages: DataFrame) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(
            **{"kafka.acks": "all", **self._connection()}, topic=topic
        ).save()

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        max_messages: int,
        starting_offsets: str = "earliest",
    ) -> DataFrame:
        """Stream the topics as a feed. ``starting_offsets`` is ignored once offsets are checkpointed."""
        reader = spark.readStream.format("kafka").options(
            **self._connection(),
            subscribe=",".join(topics),
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=max_messages,
            includeHeaders=True,
        )
        return from_kafka_records(reader.load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the source site and any ``seq`` as headers.

    Consumers can use ``seq`` to deduplicate.
    """
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in (_SITE_HEADER, "seq")
        if name in messages.columns
    ]
    return messages.select(
        col("key").cast("binary"),
        col("payload").cast("binary").alias("value"),
        array(*headers).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the change feed schema.

    ``seq`` is unique across the tables' topics and increases within a partition, which orders the
    changes of each row because they share a key. To compare it across partitions, apply
    ``renumber_by_arrival``. Records without a valid site header default to site 0.
    """
    site_header = get(
        F.filter("headers", lambda header: header["key"] == _SITE_HEADER), 0
    )
    site = site_header["value"].cast("string").try_cast("bigint")
    topic_no = array_position(lit([table.topic for table in TABLES]), col("topic"))
    topic_partition_id = topic_no * _MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(
        (col("offset") * _MAX_KAFKA_TOPIC_PARTITIONS + topic_partition_id).alias("seq"),
        "topic",
        coalesce(site, lit(_UNKNOWN_SITE)).alias("source_site"),
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def renumber_by_arrival(messages: DataFrame, first_seq: int) -> DataFrame:
    """Renumber a Kafka batch by broker timestamp, preserving offset order within each partition.

    A record with an out-of-order timestamp is sorted by the running maximum of its partition.
    """
    timestamps = messages.select(
        "seq", "arrived_at", (col("seq") % _MAX_KAFKA_TOPIC_PARTITIONS).alias("log")
    )
    timestamps = with_preceding_aggregates(
        timestamps, ["log"], ["seq"], {"ahead": (F.max, col("arrived_at"))}
    )
    effective_times = materialize(
        timestamps.select("seq", greatest("ahead", "arrived_at").alias("time"))
    )
    ranks = with_preceding_aggregates(
        effective_times, [], ["time", "seq"], {"before": (F.sum, lit(1))}
    )
    new_seq = coalesce("before", lit(0)) + first_seq
    return (
        messages.join(ranks, "seq").withColumn("seq", new_seq).select(*messages.columns)
    )
