"""Tests for the folder-based broker and conversion to and from Kafka records."""

from datetime import datetime

from pyspark.sql.functions import current_timestamp, lit, timestamp_seconds

from sitesync.catalog import ORDERS, RESULTS
from sitesync.sources.brokers import (
    FolderBroker,
    from_kafka_records,
    renumber_by_arrival,
    to_kafka_records,
)
from sitesync.sources.tables import ENVELOPE_COLUMNS
from tests.tables import collect_tuples


def messages(spark, *payloads):
    rows = [(7, "7:1", payload) for payload in payloads]
    return spark.createDataFrame(rows, "source_site bigint, key string, payload string")


def test_seq_increases_across_published_batches(spark, tmp_path):
    for payloads in (["a", "a", "a"], [], ["b", "b"], ["c"]):
        broker = FolderBroker(spark, str(tmp_path), datetime(2025, 3, 10))
        broker.publish("topic", messages(spark, *payloads))
    stored_rows = collect_tuples(broker.read(), "seq", "payload")
    assert "".join(payload for _, payload in stored_rows) == "aaabbc"
    assert len({seq for seq, _ in stored_rows}) == len(stored_rows)
    assert collect_tuples(broker.read_published(), "payload") == [("c",)]


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = to_kafka_records(messages(spark, '{"Name": "Zoë 🧪"}'))
    metadata_columns = {"topic": lit("t"), "timestamp": current_timestamp()}
    with_headers_df = sent_df.withColumns(
        {**metadata_columns, "partition": lit(9), "offset": lit(1).cast("bigint")}
    )
    null_headers = lit(None).cast(sent_df.schema["headers"].dataType)
    without_headers_df = with_headers_df.withColumns(
        {"headers": null_headers, "offset": lit(2)}
    )
    received_df = from_kafka_records(with_headers_df.unionByName(without_headers_df))
    assert received_df.columns == ENVELOPE_COLUMNS
    assert [
        row[1:] for row in collect_tuples(received_df, "seq", "source_site", "payload")
    ] == [
        (7, '{"Name": "Zoë 🧪"}'),
        (0, '{"Name": "Zoë 🧪"}'),
    ]


def test_kafka_records_sort_by_timestamp_and_preserve_partition_offset_order(spark):
    rows = [
        ("a", ORDERS.topic, 0, 900, 1),
        ("b", RESULTS.topic, 0, 900, 2),
        ("c", ORDERS.topic, 1, 5, 4),
        ("d", ORDERS.topic, 1, 6, 0),
        ("e", ORDERS.topic, 0, 901, 5),
    ]
    input_df = spark.createDataFrame(
        rows[::-1], ["value", "topic", "partition", "offset", "second"]
    )
    headers = lit(None).cast("array<struct<key: string, value: binary>>")
    records_df = input_df.withColumns(
        {"timestamp": timestamp_seconds("second"), "headers": headers}
    )
    ordered_df = renumber_by_arrival(from_kafka_records(records_df), first_seq=10)
    assert collect_tuples(ordered_df, "seq", "payload") == list(enumerate("abcde", 10))


def test_seq_is_written_to_kafka_headers_when_present(spark):
    record = to_kafka_records(messages(spark, "{}").withColumn("seq", lit(42))).first()
    assert dict(record.headers) == {"source_site": b"7", "seq": b"42"}
