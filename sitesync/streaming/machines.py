"""Sessionize streaming machine faults into one alert per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesync.catalog import LOG_EXCEPTIONS
from sitesync.operators.joins import lookup_join
from sitesync.operators.merge import FirstWins
from sitesync.operators.sessions import Sessions
from sitesync.operators.validate import get_table_changes
from sitesync.plans.faults import get_machine_names
from sitesync.sources.store import open_store
from sitesync.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    consume_with_state,
)


def stream_machine_fault_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    gap_seconds: float = 300,
) -> DataFrame:
    """Sessionize each machine's faults into bursts, splitting on gaps longer than ``gap_seconds``.

    Faults are deduplicated by key. A late-arriving fault may extend a burst or merge two bursts.
    """
    machine_key = ["location_id", "machine_fid"]
    fault_key = LOG_EXCEPTIONS.key
    session_rule = Sessions(machine_key, gap_seconds)
    store = open_store(spark, output_dir, "fault-bursts", {"bursts": session_rule})

    def deduplicate_faults(messages: DataFrame) -> DataFrame:
        faults = get_table_changes(
            messages, LOG_EXCEPTIONS, ["machine_fid", "logged_at"]
        )
        return FirstWins(fault_key).resolve(faults)

    consume_with_state(
        data_dir,
        [LOG_EXCEPTIONS],
        store,
        options,
        reduce=deduplicate_faults,
        track=lambda faults: faults.dropDuplicates(fault_key),
        apply=lambda batch: batch.commit(
            {"bursts": session_rule.spans(batch.rows.dropna(), "logged_at")}
        ),
    )
    machine_names = get_machine_names(spark, data_dir).withColumnRenamed(
        "source_site", "location_id"
    )
    return lookup_join(store.read("bursts"), machine_names, machine_key).selectExpr(
        *machine_key,
        "first_at AS first_fault_at",
        "last_at AS last_fault_at",
        "events AS faults",
        "machine_name",
    )


JOBS = (stream_machine_fault_bursts,)
