"""Delivery checks for site messages with late or missing acknowledgements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from sitesync.defaults import SNAPSHOT_TIME
from sitesync.functions.payload import ColumnSpec, parse_fields
from sitesync.functions.times import at, epoch_micros, seconds
from sitesync.operators.joins import union_by_name
from sitesync.operators.ordered import with_preceding_aggregates
from sitesync.sources.tables import ACK_FEED, DEVICE_OUTBOX, read_feed
from sitesync.sources.workspace import materialize

_ACK_READINGS = {
    "topic": ColumnSpec("string", "table"),
    "record_id": ColumnSpec("bigint", "record_id"),
    "site": ColumnSpec("string", "site"),
}
_ACK_KEY = ["source_site", *_ACK_READINGS]


def unacknowledged_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    check_time: datetime = SNAPSHOT_TIME,
    timeout_seconds: float = 60,
) -> DataFrame:
    """Return the device records sent by a site that were not acknowledged within the timeout.

    An ack identifies a record, so it covers every earlier send of that record. Scanning each
    record's sends and acks in reverse time order finds the next ack without a join. The ``finding``
    is ``late`` if an ack arrived by ``check_time``, and ``missing`` otherwise.
    """
    deadline = col("sent_at") + seconds(timeout_seconds)
    sends = read_feed(spark, data_dir, DEVICE_OUTBOX).filter(deadline <= at(check_time))
    raw_acks = read_feed(spark, data_dir, ACK_FEED).filter(
        col("received_at") <= at(check_time)
    )
    acks = (
        parse_fields(raw_acks, _ACK_READINGS).select(*_ACK_KEY, "received_at").dropna()
    )

    # Acks have a null send_id, so they sort before sends with the same timestamp.
    reverse_time = -epoch_micros(coalesce("sent_at", "received_at"))
    timeline = materialize(
        union_by_name([sends, acks.distinct()]).withColumn("backwards", reverse_time)
    )
    aggregates = {"acknowledged_at": (F.min, col("received_at"))}
    with_next_ack = with_preceding_aggregates(
        timeline, _ACK_KEY, ["backwards", "send_id"], aggregates
    )
    acknowledged_at = col("acknowledged_at")
    finding = when(acknowledged_at.isNull(), "missing").when(
        acknowledged_at > deadline, "late"
    )
    classified = with_next_ack.select(
        *sends.columns, acknowledged_at, finding.alias("finding")
    )
    return classified.dropna(subset=["send_id", "finding"])


JOBS = (unacknowledged_messages,)
