"""Tests for the side outputs and runtime behaviour of the streaming jobs."""

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from sitesync.catalog import MACHINES
from sitesync.plans.messages import audit_missing_fields, quarantine_rejected_messages
from sitesync.sources.store import TableStore
from sitesync.streaming.landing import (
    archive_log_files,
    route_feed_by_topic,
    subscribe_new_heartbeats,
)
from sitesync.streaming.replication import (
    replicate_clinical_stream,
    replicate_device_stream,
)
from tests.tables import message, collect_tuples

NOON = datetime(2025, 3, 10, 12)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


def machine_message(seq, **fields):
    return message(seq, MACHINES, {"ID": seq, "LocationID": 1, **fields})


def heartbeat_row(seq, producer_id, sent_at, arrived_at=NOON):
    payload = {
        "producer_id": producer_id,
        "location_id": 7,
        "timestamp": sent_at.isoformat(),
    }
    return {"seq": seq, "arrived_at": arrived_at, "payload": json.dumps(payload)}


def read_report(spark, output_dir):
    store = TableStore(spark, output_dir)
    if "report" not in store.progress:
        return {}
    lines = spark.read.text(f"{output_dir}/{store.progress['report']}").collect()
    return {
        producer_id: entry
        for line in lines
        for producer_id, entry in json.loads(line.value).items()
    }


def test_empty_feed_directory_produces_empty_tables(spark, tmp_path):
    (tmp_path / "change_feed.parquet").mkdir()
    assert replicate_device_stream(spark, str(tmp_path)).isEmpty()
    assert route_feed_by_topic(spark, str(tmp_path)).isEmpty()


def test_uploaded_log_files_are_archived_exactly_once(spark, tmp_path, output_dir):
    site_folder = tmp_path / "uploads" / "101"
    site_folder.mkdir(parents=True)
    initial_files = {
        "run [1+2].log": "a\r\n\r\nb\n",
        "notes.txt": "c",
        "app.log": "first",
    }
    for files in (initial_files, {"app.log": "é", "empty.log": ""}, {}):
        for name, text in files.items():
            (site_folder / name).write_bytes(text.encode())
        lines_df = archive_log_files(
            spark, "", output_dir=output_dir, log_dir=str(site_folder.parent)
        )
    named_lines_df = lines_df.withColumn(
        "name", substring_index("archived_name", "_", 1)
    )
    assert collect_tuples(
        named_lines_df, "name", "source_site", "line_no", "line_text"
    ) == [
        ("app", 101, 1, "first"),
        ("app", 101, 1, "é"),
        ("empty", 101, 0, None),
        ("run [1+2]", 101, 1, "a"),
        ("run [1+2]", 101, 2, ""),
        ("run [1+2]", 101, 3, "b"),
    ]
