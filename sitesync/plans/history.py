"""Change history and point-in-time views of the central tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lead, lit, struct, when

from sitesync.catalog import (
    CLINICAL_TABLES,
    GUARDED_TABLES,
    MACHINE_MAPPINGS,
    ORDERS,
    PATIENTS,
    RESULTS,
)
from sitesync.defaults import SNAPSHOT_TIME
from sitesync.functions.times import at
from sitesync.operators.decode import STATUS_SENT_READINGS, is_in_topics
from sitesync.operators.history import classify_actions, get_applied_versions
from sitesync.operators.merge import union_stored_and_changes, get_merge_rule
from sitesync.operators.ordered import with_preceding_aggregates, with_previous_row
from sitesync.operators.validate import (
    RECORD_KEY,
    get_applicable_messages,
    get_table_changes,
)
from sitesync.plans.replicas import (
    union_with_stored,
    read_stored_statuses,
    get_table_versions,
)
from sitesync.sources.store import save_table
from sitesync.sources.tables import read_feed
from sitesync.sources.workspace import materialize

_PATIENT_DETAIL_COLUMNS = (
    "patient_id",
    "patient_name",
    "dob",
    "gender",
    "pat_location_id",
    "pat_location_name",
)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid clinical message as an insert, an update, stale or rejected."""
    feed = read_feed(spark, data_dir)
    messages = get_applicable_messages(
        feed, CLINICAL_TABLES, ["db_status"], STATUS_SENT_READINGS
    )
    changes = messages.select("seq", *RECORD_KEY, "db_status", "status_sent")
    versions = union_stored_and_changes(read_stored_statuses(spark, data_dir), changes)
    classified = classify_actions(
        materialize(versions), RECORD_KEY, guarded=is_in_topics(GUARDED_TABLES)
    )
    return classified.select("seq", *RECORD_KEY, "action", "status_before")


def order_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every applied version of the central orders with its validity period (SCD Type 2)."""
    versions = get_table_versions(spark, data_dir, ORDERS, ["db_status", "arrived_at"])
    version_window = Window.partitionBy(*ORDERS.key).orderBy("version_no")
    history = get_applied_versions(versions, ORDERS.key).select(
        *ORDERS.key,
        "version_no",
        "db_status",
        "seq",
        col("arrived_at").alias("valid_from"),
        lead("arrived_at").over(version_window).alias("valid_to"),
        lead("version_no").over(version_window).isNull().alias("is_current"),
    )
    return save_table(history, output_dir, "order_history")


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = SNAPSHOT_TIME - timedelta(days=4),
) -> DataFrame:
    """Reconstruct the central orders as of ``moment``, based on message arrival time."""
    messages = read_feed(spark, data_dir).filter(col("arrived_at") <= at(moment))
    versions = union_with_stored(get_table_changes(messages, ORDERS), data_dir, ORDERS)
    return get_merge_rule(ORDERS).resolve(versions).drop("seq")


def patient_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the patient fields that each update filled, changed or cleared."""
    changes = get_table_changes(
        read_feed(spark, data_dir), PATIENTS, _PATIENT_DETAIL_COLUMNS
    )
    updates = with_previous_row(
        materialize(changes), PATIENTS.key, "seq", _PATIENT_DETAIL_COLUMNS
    )
    comparisons = [
        struct(
            lit(PATIENTS.field(column).name).alias("field_name"),
            col("previous")[column].alias("old_value"),
            col(column).alias("new_value"),
        )
        for column in _PATIENT_DETAIL_COLUMNS
    ]
    old, new = col("old_value"), col("new_value")
    change_kind = (
        when(old.isNull(), "filled").when(new.isNull(), "wiped").otherwise("changed")
    )
    return (
        updates.filter(col("previous").isNotNull())
        .select("seq", *PATIENTS.key, inline(array(*comparisons)))
        .filter(~old.eqNullSafe(new))
        .select(
            "seq",
            "field_name",
            *PATIENTS.key,
            old,
            new,
            change_kind.alias("change_kind"),
        )
    )


def results_with_mapping_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result message with the latest prior mapping for its machine and parameter.

    This is an as-of lookup over one timeline of results and mappings per machine and parameter.
    It needs no join, so a frequently revised mapping does not cause row fan-out.
    """
    key = ["location_id", "machine_fid", "parameter_code"]
    columns = [*key, "test", "expression", "decimal_places"]
    messages = get_applicable_messages(
        read_feed(spark, data_dir), [RESULTS, MACHINE_MAPPINGS], columns
    )
    mapping = struct(col("seq").alias("mapping_seq"), "expression", "decimal_places")
    timeline = messages.withColumn(
        "parameter_code", coalesce("parameter_code", "test")
    ).select(
        "seq",
        col("record_id").alias("result_id"),
        *key,
        when(is_in_topics([MACHINE_MAPPINGS]), mapping).alias("mapping"),
    )
    latest_mapping = {"in_force": (F.max, col("mapping"))}
    enriched = with_preceding_aggregates(
        materialize(timeline.dropna(subset=key)), key, ["seq"], latest_mapping
    )
    return enriched.filter(col("mapping").isNull()).select(
        "seq", "result_id", *key, "in_force.*"
    )


JOBS = (
    classify_changes,
    order_status_history,
    orders_as_of,
    patient_field_changes,
    results_with_mapping_in_force,
)
