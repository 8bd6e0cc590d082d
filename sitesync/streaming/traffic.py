"""Monitor the change stream for throughput and for duplicate, invalid and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, window

from sitesync.catalog import GUARDED_TABLES, TABLES
from sitesync.functions.text import digest
from sitesync.functions.times import at, seconds
from sitesync.operators.joins import broadcast_if_small, union_by_name
from sitesync.operators.merge import COMMIT_NO, LatestWins
from sitesync.operators.ordered import with_preceding_aggregates, with_previous_row
from sitesync.operators.validate import (
    RECORD_KEY,
    get_applicable_messages,
    without_table_rules,
    validate_messages,
)
from sitesync.sources.store import TableStore, open_store
from sitesync.sources.workspace import materialize, scratch_table
from sitesync.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    StreamOptions,
    read_change_stream,
    consume,
    consume_in_order,
    repartition_for_parsing,
)

_SITE_WINDOW_KEY = ["window_start", "source_site"]
_DEDUP_KEY = ["topic", "source_site", "digest"]


def stream_feed_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count messages, topics and payload bytes per site in hourly tumbling windows of arrival time.

    Windows are stored per topic, so counting distinct topics does not require a set in the state.
    """
    key_cols = [*_SITE_WINDOW_KEY, "topic"]
    store = open_store(
        spark, output_dir, "throughput", {"windows": LatestWins(key_cols, COMMIT_NO)}
    )
    payload_size = coalesce(octet_length("payload"), lit(0)).cast("bigint")
    windows_df = (
        read_change_stream(spark, data_dir, options)
        .groupBy(
            window("arrived_at", "1 hour")["start"].alias("window_start"), *key_cols[1:]
        )
        .agg(
            count("*").alias("messages"),
            F.sum(payload_size).alias("bytes"),
            F.max(payload_size).alias("largest"),
        )
    )
    consume(
        windows_df,
        store,
        lambda batch: batch.commit(append={"windows": batch.rows}),
        options,
    )
    return (
        store.read("windows")
        .groupBy(*_SITE_WINDOW_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("topics"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("largest_payload_bytes"),
        )
    )


def stream_bad_message_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold_percent: float = 5,
) -> DataFrame:
    """Return the one-hour sliding windows where a site's invalid message rate meets the threshold.

    The ``alerts`` table gets one row per window, written when it first reaches the threshold. The
    result contains the windows currently at or above it, with their latest counts.
    """
    upserts = {"windows": LatestWins(_SITE_WINDOW_KEY, COMMIT_NO)}
    store = open_store(spark, output_dir, "alerts", upserts)
    validated_df = validate_messages(
        read_change_stream(spark, data_dir, options), without_table_rules(TABLES)
    )
    sliding_window = window("arrived_at", "1 hour", "15 minutes")
    windows_df = (
        validated_df.groupBy(
            sliding_window["start"].alias("window_start"), "source_site"
        )
        .agg(count("*").alias("messages"), count("reason").alias("bad_messages"))
        .withColumn("bad_share", col("bad_messages") / col("messages"))
    )
    meets_threshold = col("bad_messages") * 100 >= col("messages") * threshold_percent

    def process_batch(batch: Batch) -> None:
        with scratch_table(batch.rows) as updated_df:
            new_alerts_df = store.unseen(
                "alerts", updated_df.filter(meets_threshold), _SITE_WINDOW_KEY
            )
            batch.commit(append={"windows": updated_df, "alerts": new_alerts_df})

    consume(windows_df, store, process_batch, options)
    return store.read("windows").filter(meets_threshold)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    quiet_seconds: float = 3600,
) -> DataFrame:
    """Deduplicate the change stream by dropping redeliveries of recently seen messages.

    Dropped duplicates also count as occurrences, so a repeating message stays suppressed until a
    gap longer than ``quiet_seconds``. Duplicates are matched by digest; payloads are not compared.
    """
    store = open_store(spark, output_dir, "deduplicated-feed")

    def process_batch(batch: Batch) -> None:
        occurrences_df = materialize(
            batch.rows.withColumn("digest", digest("payload")).drop("payload")
        )
        timeline_df = occurrences_df
        if "sightings" in store:
            timeline_df = union_by_name(
                [
                    occurrences_df,
                    _get_last_occurrences(store, occurrences_df, quiet_seconds),
                ]
            )
        is_duplicate = col("arrived_at") <= col("previous.arrived_at") + seconds(
            quiet_seconds
        )
        duplicates_df = with_previous_row(
            timeline_df, _DEDUP_KEY, "seq", ["arrived_at"]
        ).filter(is_duplicate)
        duplicate_keys_df = broadcast_if_small(duplicates_df.select("seq", "topic"))
        deduplicated_df = batch.rows.join(
            duplicate_keys_df, ["seq", "topic"], "left_anti"
        )
        batch.commit(append={"messages": deduplicated_df, "sightings": occurrences_df})

    consume_in_order(data_dir, None, store, process_batch, options)
    return store.read("messages").drop("payload")


def stream_late_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    tolerance_seconds: float = 3600,
) -> DataFrame:
    """Copy late order and result changes to a side table.

    A change is late if its ``modified_date`` is more than ``tolerance_seconds`` behind the latest
    one already seen for the same topic and site.
    """
    key_cols = ["topic", "location_id"]
    modified_date = col("modified_date")
    store = open_store(spark, output_dir, "late-changes")

    def process_batch(batch: Batch) -> None:
        messages_df = get_applicable_messages(
            repartition_for_parsing(batch.rows), GUARDED_TABLES, ["modified_date"]
        )
        changes_df = messages_df.select("seq", *RECORD_KEY, "modified_date").dropna()
        if "newest" in store:
            changes_df = union_by_name([changes_df, store.read("newest")])
        changes_df = materialize(changes_df)
        running_max_df = with_preceding_aggregates(
            changes_df, key_cols, ["seq"], {"newest_seen": (F.max, modified_date)}
        )
        late_df = running_max_df.filter(
            modified_date < col("newest_seen") - seconds(tolerance_seconds)
        )
        batch.commit(
            append={
                "late_changes": batch.rows.join(
                    broadcast_if_small(late_df), ["seq", "topic"]
                )
            },
            replace={
                "newest": changes_df.groupBy(*key_cols).agg(
                    F.max(modified_date).alias("modified_date")
                )
            },
        )

    consume_in_order(data_dir, GUARDED_TABLES, store, process_batch, options)
    return store.read("late_changes").drop("source_site", "arrived_at", "payload")


def _get_last_occurrences(
    store: TableStore, batch_df: DataFrame, quiet_seconds: float
) -> DataFrame:
    """Return each message's last stored occurrence, if recent enough to affect ``batch_df``.

    Arrival times are not monotonic, so the cutoff uses ``seq``: all rows from the first recent
    occurrence onward are read. Both filters use file statistics to skip older files.
    """
    earliest_arrival = batch_df.agg(F.min("arrived_at")).first()[0]
    history_df = store.read("sightings")
    min_recent_seq = None
    if earliest_arrival is not None:
        recent_df = history_df.filter(
            col("arrived_at") >= at(earliest_arrival) - seconds(quiet_seconds)
        )
        min_recent_seq = recent_df.agg(F.min("seq")).first()[0]
    return (
        LatestWins(_DEDUP_KEY)
        .resolve(history_df.filter(col("seq") >= lit(min_recent_seq)))
        .drop("seq")
    )


JOBS = (
    stream_feed_throughput,
    stream_bad_message_alerts,
    stream_drop_redeliveries,
    stream_late_changes,
)
