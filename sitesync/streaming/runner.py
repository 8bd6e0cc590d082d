"""Run streaming queries with exactly-once batch processing.

None of these jobs sets a watermark. Sites resend rows days later, and dropping a late message
would leave an incorrect row in the central tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sitesync.catalog import HEARTBEAT_TOPIC, TABLES, TableSpec
from sitesync.functions.times import epoch_micros
from sitesync.operators.decode import is_in_topics
from sitesync.sources.brokers import KafkaBroker, renumber_by_arrival
from sitesync.sources.files import SharedPath
from sitesync.sources.store import AppendSource, TableStore
from sitesync.sources.tables import (
    CHANGE_FEED,
    FEED_SCHEMAS,
    HEARTBEAT_FEED,
    create_empty_df,
    get_feed_columns,
    create_file_stream_reader,
    stream_feed,
)
from sitesync.sources.workspace import scratch_table
from sitesync.streaming.backlog import arrival_ranges, message_places

# Chunks of a micro-batch, each paired with the stream position update to commit with it.
BatchChunks = Iterator[tuple[DataFrame, Mapping[str, Any]]]

_LOG_POLL_INTERVAL = "200 milliseconds"


@dataclass(frozen=True)
class StreamOptions:
    """Source, batch size and trigger settings for a streaming job.

    By default a job processes all available data and returns. With ``trigger_seconds`` it keeps
    running and polls for new data at that interval. With ``kafka`` it reads topics from that
    cluster instead of the feed's files. A batch includes at least one file, even if that file
    exceeds ``max_batch_bytes``.
    """

    max_batch_messages: int = 200_000_000
    max_batch_bytes: int = 8 << 30
    trigger_seconds: float | None = None
    kafka: KafkaBroker | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class Batch:
    """A batch of stream rows. Committing saves the stream position atomically with the data."""

    rows: DataFrame
    store: TableStore
    position: Mapping[str, Any]

    @property
    def ends_trigger(self) -> bool:
        """Whether this is the last batch of the current trigger."""
        return self.position.get("trigger_seq") is None

    def commit(
        self,
        append: Mapping[str, AppendSource] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        self.store.commit(append, replace, {**self.position, **(progress or {})})


@dataclass(frozen=True)
class PeriodicTask:
    """A time-based task that runs whether or not messages arrive.

    An available-now job runs it once with ``final_time`` after processing the backlog. A
    long-running job runs it with the current time at every trigger interval.
    """

    run: Callable[[datetime], None]
    final_time: datetime


def read_change_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Stream the given change feed topics (all by default) in bounded, unordered batches."""
    if options.kafka:
        selected_topics = topics or [table.topic for table in TABLES]
        return options.kafka.subscribe(
            spark, selected_topics, options.max_batch_messages
        )
    feed_df = stream_feed(
        spark, data_dir, CHANGE_FEED, max_bytes=options.max_batch_bytes
    )
    return feed_df.filter(col("topic").isin(*topics)) if topics else feed_df


def read_heartbeat_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions,
    kafka_start: str = "earliest",
) -> DataFrame:
    """Stream the heartbeat feed in bounded, unordered batches."""
    if options.kafka:
        max_messages = options.max_batch_messages
        heartbeats_df = options.kafka.subscribe(
            spark, [HEARTBEAT_TOPIC], max_messages, kafka_start
        )
        return heartbeats_df.select(*get_feed_columns(HEARTBEAT_FEED))
    return stream_feed(
        spark, data_dir, HEARTBEAT_FEED, max_bytes=options.max_batch_bytes
    )


def repartition_for_parsing(messages_df: DataFrame) -> DataFrame:
    """Repartition a batch's messages so that all tasks share the parsing work.

    Regardless of feed size, a bounded batch has far fewer row groups or Kafka partitions than a
    cluster has cores, and shuffling a payload is much cheaper than parsing it.
    """
    return messages_df.repartition("seq")


def append_to_folder(
    rows: DataFrame,
    root: str,
    name: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
    on_tick: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Append a stream to a Parquet directory exactly once and return the directory's contents."""
    output_path = f"{root}/{name}"
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", output_path)
    )
    _run_query(writer, root, options, on_tick)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(output_path)
        .select(*rows.columns)
    )


def consume(
    rows: DataFrame,
    store: TableStore,
    apply: Callable[[Batch], None],
    options: StreamOptions,
    periodic_task: PeriodicTask | None = None,
) -> None:
    """Call ``apply`` on each batch's new or updated rows. It must not depend on row order."""
    _IdempotentSink(store, apply, rows.schema.simpleString()).run(
        rows, options, periodic_task
    )


def consume_in_order(
    data_dir: str,
    tables: Sequence[TableSpec] | None,
    store: TableStore,
    apply: Callable[[Batch], None],
    options: StreamOptions,
    periodic_task: PeriodicTask | None = None,
) -> None:
    """Call ``apply`` on bounded batches of the tables' messages (all if None), in arrival order.

    The file source orders files by modification time, which need not match message order. The
    stream therefore only indexes which ``seq`` values each new file contains. Each batch then
    reads one ``seq`` range, scanning only the files that overlap it.
    """
    if options.kafka:
        topics = [table.topic for table in tables or TABLES]
        stream_df = read_change_stream(store.spark, data_dir, options, topics)
        split_batch = partial(_renumber_kafka_batch, store)
    else:
        topic_filter = is_in_topics(tables) if tables else lit(True)
        stream_df = message_places(
            stream_feed(store.spark, data_dir, CHANGE_FEED).filter(topic_filter)
        )
        limits = options.max_batch_messages, options.max_batch_bytes

        def split_batch(file_index_df: DataFrame) -> BatchChunks:
            for messages_df, last_seq in arrival_ranges(
                file_index_df, store.spark, data_dir, *limits
            ):
                yield messages_df.filter(topic_filter), {"trigger_seq": last_seq}

    _IdempotentSink(store, apply, FEED_SCHEMAS[CHANGE_FEED], split_batch).run(
        stream_df, options, periodic_task
    )


def consume_with_state(
    data_dir: str,
    tables: Sequence[TableSpec],
    store: TableStore,
    options: StreamOptions,
    *,
    reduce: Callable[[DataFrame], DataFrame],
    track: Callable[[DataFrame], DataFrame],
    apply: Callable[[Batch], None],
    output_mode: str = "update",
    periodic_task: PeriodicTask | None = None,
) -> None:
    """Run the stateful query ``track`` on the tables' messages in order, and ``apply`` its output.

    Spark's stateful operators receive a batch's rows unordered. One query therefore reads ordered
    batches, condenses each with ``reduce`` and appends the result to a staging log, which ``track``
    consumes before the next batch starts. A batch may be replayed after a restart, so ``track``
    must deduplicate its input first. The store's ``progress["latest_arrival"]`` holds the latest
    arrival time of earlier batches, in epoch microseconds.
    """
    log_path = SharedPath(store.spark, f"{store.root}/reduced")
    log_path.make_folder()
    schema = reduce(create_empty_df(store.spark, FEED_SCHEMAS[CHANGE_FEED])).schema
    stateful_df = track(
        create_file_stream_reader(store.spark, None)
        .schema(schema)
        .parquet(str(log_path))
    )
    sink = _IdempotentSink(
        store, apply, stateful_df.schema.simpleString(), name="state_trigger"
    )
    writer = stateful_df.writeStream.outputMode(output_mode).foreachBatch(
        sink.on_trigger
    )

    with _managed_query(
        writer.trigger(processingTime=_LOG_POLL_INTERVAL), f"{store.root}/state"
    ) as query:

        def forward_batch(batch: Batch) -> None:
            reduce(repartition_for_parsing(batch.rows)).write.mode("append").parquet(
                str(log_path)
            )
            query.processAllAvailable()
            sink.create_tables()
            previous_arrival = lit(store.progress.get("latest_arrival"))
            latest_arrival = greatest(
                epoch_micros(F.max("arrived_at")), previous_arrival
            )
            batch.commit(
                progress={"latest_arrival": batch.rows.agg(latest_arrival).first()[0]}
            )

        query.processAllAvailable()
        consume_in_order(data_dir, tables, store, forward_batch, options, periodic_task)


def _as_single_chunk(rows: DataFrame) -> BatchChunks:
    yield rows, {}


def _renumber_kafka_batch(store: TableStore, records: DataFrame) -> BatchChunks:
    """Fetch a Kafka batch once and number its messages, continuing from the previous batch."""
    previous_count = store.progress.get("messages", 0)
    with scratch_table(records) as fetched_df:
        with scratch_table(
            renumber_by_arrival(fetched_df, previous_count), ["topic"]
        ) as numbered_df:
            yield numbered_df, {"messages": previous_count + fetched_df.count()}


@dataclass(frozen=True)
class _IdempotentSink:
    """Applies each micro-batch chunk exactly once, tracking its position in the store's progress."""

    store: TableStore
    apply: Callable[[Batch], None]
    schema: str
    cut: Callable[[DataFrame], BatchChunks] = _as_single_chunk
    name: str = "trigger"
    _writing: Lock = field(default_factory=Lock)

    def on_trigger(self, rows: DataFrame, batch_id: int) -> None:
        # On restart Spark replays the last micro-batch, which may be partly or fully committed.
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        trigger_id = f"{query_id}/{batch_id}"
        last_seq_key = f"{self.name}_seq"
        if self.store.progress.get(self.name) == trigger_id:
            if self.store.progress[last_seq_key] is None:
                # A stateful plan must still be executed so that Spark can commit its state.
                rows.write.format("noop").mode("append").save()
                return
            rows = rows.filter(col("seq") > self.store.progress[last_seq_key])
        for chunk_df, position in self.cut(rows):
            with self._writing:
                self.apply(
                    Batch(
                        chunk_df,
                        self.store,
                        {self.name: trigger_id, last_seq_key: None, **position},
                    )
                )

    def create_tables(self) -> None:
        """Apply an empty batch if no data has arrived yet, so that the tables exist for readers."""
        if self.name not in self.store.progress:
            empty_df = create_empty_df(self.store.spark, self.schema)
            self.apply(Batch(empty_df, self.store, {self.name: None}))

    def run(
        self,
        stream_df: DataFrame,
        options: StreamOptions,
        periodic_task: PeriodicTask | None,
    ) -> None:
        def on_tick() -> None:
            with self._writing:
                if periodic_task and self.name in self.store.progress:
                    periodic_task.run(datetime.now())

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            self.on_trigger
        )
        _run_query(writer, self.store.root, options, on_tick)
        self.create_tables()
        if periodic_task and options.trigger_seconds is None:
            periodic_task.run(periodic_task.final_time)


def _run_query(
    writer: DataStreamWriter,
    root: str,
    options: StreamOptions,
    on_tick: Callable[[], None],
) -> None:
    if options.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.trigger_seconds} seconds")
    with _managed_query(writer, f"{root}/stream_position") as query:
        while query.isActive:
            query.awaitTermination(options.trigger_seconds)
            if query.isActive:
                on_tick()
        query.awaitTermination()


@contextmanager
def _managed_query(
    writer: DataStreamWriter, checkpoint: str
) -> Iterator[StreamingQuery]:
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        yield query
    finally:
        query.stop()
