"""Long-running site agent that runs sequential capture cycles and sends periodic heartbeats."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from itertools import count
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sitesync.catalog import HEARTBEAT_TOPIC, LOCATIONS
from sitesync.defaults import HEARTBEAT_INTERVAL_SECONDS, SNAPSHOT_TIME
from sitesync.functions.times import at
from sitesync.operators.capture import EXPORTED_CAPTURES, CaptureOptions
from sitesync.operators.heartbeats import encode_beats
from sitesync.plans.capture import raise_failures, run_cycle
from sitesync.sources.brokers import Broker, open_broker
from sitesync.sources.sites import ExportedSites
from sitesync.sources.store import TableStore
from sitesync.sources.tables import HEARTBEAT_FEED
from sitesync.sources.workspace import (
    new_scratch_folder,
    resolve_output_folder,
    materialize_as_parquet,
)

_log = logging.getLogger(__name__)


@contextmanager
def beating(
    producers: DataFrame,
    broker: Broker | None,
    folder: str,
    interval_seconds: float = HEARTBEAT_INTERVAL_SECONDS,
) -> Iterator[None]:
    """Publish a heartbeat per producer on entry and at every interval until the block exits.

    Heartbeats stop when the process dies, which is how the central system detects the outage.
    A failed publish is logged and not retried.
    """
    spark = producers.sparkSession
    first_attempt_done = Event()

    def publish_heartbeats(batch_df: DataFrame, batch_id: int) -> None:
        now = datetime.now()
        try:
            publisher = open_broker(spark, broker, folder, now, HEARTBEAT_FEED)
            publisher.publish(
                HEARTBEAT_TOPIC, encode_beats(producers.withColumn("sent_at", at(now)))
            )
        except Exception:
            _log.exception("heartbeat %d failed", batch_id)
        first_attempt_done.set()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.trigger(
        processingTime=f"{interval_seconds} seconds"
    )
    query = writer.foreachBatch(publish_heartbeats).start(
        checkpointLocation=new_scratch_folder(spark, "ticks")
    )
    try:
        while not first_attempt_done.is_set():
            if query.awaitTermination(0.1):
                raise RuntimeError("the heartbeats were stopped before the first one")
        yield
    finally:
        query.stop()


def run_site_agent(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    broker: Broker | None = None,
    captures: Sequence[CaptureOptions] = EXPORTED_CAPTURES,
    cycles: int = 2,
    pause_seconds: float = 5,
    heartbeat_seconds: float = HEARTBEAT_INTERVAL_SECONDS,
    start_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Capture again and again while every registered site sends heartbeats; count what was sent.

    With ``cycles`` 0 it runs until stopped. Look-backs follow a clock that starts at
    ``start_time``, heartbeats the real one. A table that fails is tried again in the next cycle,
    and makes the job raise only if it failed in the last. Gives the messages per cycle, topic and
    site.
    """
    folder = resolve_output_folder(spark, output_dir, "site-agent")
    sites = ExportedSites(spark, data_dir, folder)
    store = TableStore(spark, f"{folder}/agent")
    clock_offset = start_time - datetime.now()
    with beating(
        materialize_as_parquet(_read_producers(sites)),
        broker,
        folder,
        heartbeat_seconds,
    ):
        for cycle in count(1):
            now = datetime.now() + clock_offset
            publisher = open_broker(spark, broker, folder, now)
            is_due = partial(CaptureOptions.is_due, cycle_time=now)
            failures = run_cycle(sites, publisher, captures, is_due)
            cycle_no = lit(store.version + 1).alias("cycle_no")
            sent_groups = publisher.read_published().groupBy(
                cycle_no, "topic", "source_site"
            )
            store.commit(
                append={"sent": sent_groups.agg(F.count("*").alias("messages"))}
            )
            if cycle == cycles:
                break
            time.sleep(pause_seconds)
    raise_failures(failures)
    return store.read("sent")


def _read_producers(sites: ExportedSites) -> DataFrame:
    return sites.read(LOCATIONS).selectExpr(
        "concat('site-', location_id) AS producer_id",
        "location_name AS producer_name",
        "string(location_id) AS location_id",
    )


JOBS = (run_site_agent,)
