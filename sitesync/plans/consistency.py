"""Consistency checks that detect drift between centre and sites, and the merge rule causing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from sitesync import catalog
from sitesync.catalog import GUARDED_TABLES, MACHINE_MAPPINGS, ORDERS, RESULTS
from sitesync.operators.capture import RESULT_CAPTURE
from sitesync.operators.decode import is_in_topics
from sitesync.operators.joins import lookup_join
from sitesync.operators.merge import (
    StatusOnlyRises,
    union_stored_and_changes,
    get_merge_rule,
)
from sitesync.operators.ordered import with_previous_row
from sitesync.operators.validate import (
    RECORD_KEY,
    get_applicable_messages,
    is_applicable,
    validate_messages,
)
from sitesync.plans.replicas import (
    build_merged_table,
    read_stored_statuses,
    get_table_versions,
)
from sitesync.sources.tables import read_feed, read_site_table
from sitesync.sources.workspace import materialize

# Tables merged last-write-wins by arrival order, even though every row has a ModifiedDate.
_OVERWRITTEN_TABLES = (
    catalog.PATIENTS,
    catalog.UTILITY_EXCEPTIONS,
    catalog.LOCATIONS,
    catalog.PRODUCT_LICENCES,
    catalog.TEST_CODES,
    catalog.LOG_EXCEPTIONS,
    catalog.MACHINES,
)


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results that differ between the site's latest version and the centre's merged copy.

    Drafts and archived results are excluded because capture never sends them.
    """
    site_results = (
        read_site_table(spark, data_dir, RESULTS)
        .filter(col("result_id").isNotNull())
        .groupBy("result_id", col("source_site").alias("location_id"))
        .agg(F.max(struct("modified_date", "db_status", "result_text")).alias("site"))
    )
    centre_results = build_merged_table(
        spark, data_dir, RESULTS, ["result_text"]
    ).select(*RESULTS.key, struct("db_status", "result_text").alias("centre"))
    site, centre = col("site"), col("centre")
    finding = (
        when(site.isNull(), "only_at_centre")
        .when(centre.isNull(), "only_at_site")
        .when(~site["db_status"].eqNullSafe(centre["db_status"]), "status_differs")
        .when(~site["result_text"].eqNullSafe(centre["result_text"]), "value_differs")
    )
    joined = site_results.join(centre_results, RESULTS.key, "full").withColumn(
        "db_status", site["db_status"]
    )
    comparable = joined.filter(site.isNull() | RESULT_CAPTURE.has_sendable_status())
    return comparable.filter(finding.isNotNull()).select(
        *RESULTS.key,
        finding.alias("finding"),
        site["db_status"].alias("site_status"),
        centre["db_status"].alias("centre_status"),
        site["result_text"].alias("site_result"),
        centre["result_text"].alias("centre_result"),
    )


def lost_result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result corrections that the centre ignored because the status did not increase."""
    columns = ["db_status", "result_text", "modified_date"]
    versions = get_table_versions(spark, data_dir, RESULTS, columns)
    version = struct("modified_date", "seq", "result_text")
    by_status = versions.groupBy(*RESULTS.key, "db_status").agg(
        min_by(version, struct("seq")).alias("first"),
        F.max(when(col("seq").isNotNull(), version)).alias("last_edit"),
    )
    stored = get_merge_rule(RESULTS).resolve(
        by_status.select(*RESULTS.key, "db_status", "first.*", "last_edit")
    )
    last_edit = col("last_edit")
    is_newer = last_edit["modified_date"] > col("modified_date")
    value_differs = ~last_edit["result_text"].eqNullSafe(col("result_text"))
    return stored.filter(
        col("db_status").isNotNull() & is_newer & value_differs
    ).select(
        *RESULTS.key,
        "db_status",
        col("result_text").alias("stored_result"),
        last_edit["result_text"].alias("corrected_result"),
        last_edit["modified_date"].alias("corrected_at"),
        last_edit["seq"].alias("seq"),
    )


def ignored_status_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and results that a site rolled back to a lower status.

    The centre never applies a rollback, so it may show a withdrawn result as released. A record is
    reported if its latest edit (ties go to the last arrival) is newer than the stored row and has a
    lower status.
    """
    feed = read_feed(spark, data_dir)
    messages = get_applicable_messages(
        feed, GUARDED_TABLES, ["db_status", "modified_date"]
    )
    changes = messages.select(*RECORD_KEY, "seq", "db_status", "modified_date")
    versions = union_stored_and_changes(read_stored_statuses(spark, data_dir), changes)
    stored_and_latest = versions.groupBy(*RECORD_KEY).agg(
        StatusOnlyRises(RECORD_KEY).winner(versions).alias("held"),
        F.max(struct("modified_date", "seq", "db_status")).alias("edit"),
    )
    is_newer = col("edit.modified_date") > col("held.modified_date")
    return stored_and_latest.filter(
        is_newer & (col("edit.db_status") < col("held.db_status"))
    ).select(
        *RECORD_KEY,
        col("held.db_status").alias("centre_status"),
        col("edit.db_status").alias("site_status"),
        col("edit.modified_date").alias("rolled_back_at"),
        col("edit.seq").alias("seq"),
    )


def frozen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and results first stored with a null status, which blocks all later updates."""
    messages = get_applicable_messages(
        read_feed(spark, data_dir), GUARDED_TABLES, ["db_status"]
    )
    changes = messages.select(*RECORD_KEY, "seq", "db_status")
    status = col("db_status")
    # Stored rows have a null seq and sort first. A numeric sort key keeps this a hash aggregation.
    arrival_order = coalesce("seq", lit(-(2**63)))
    return (
        union_stored_and_changes(read_stored_statuses(spark, data_dir), changes)
        .groupBy(*RECORD_KEY)
        .agg(
            min_by(status.isNull(), arrival_order).alias("frozen"),
            min_by("seq", arrival_order).alias("frozen_seq"),
            (count("*") - 1).alias("blocked_messages"),
            F.max(status).alias("highest_blocked_status"),
        )
        .filter("frozen")
        .drop("frozen")
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where a late-arriving message overwrote a more recently modified version."""
    feed = read_feed(spark, data_dir)
    messages = get_applicable_messages(feed, _OVERWRITTEN_TABLES, ["modified_date"])
    latest = F.max(struct("modified_date", "seq"))
    versions = messages.groupBy(*RECORD_KEY).agg(
        F.max("seq").alias("stored_seq"),
        max_by("modified_date", "seq").alias("stored_modified"),
        latest["seq"].alias("newest_seq"),
        latest["modified_date"].alias("newest_modified"),
    )
    return versions.filter(col("stored_modified") < col("newest_modified"))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each site's order ids, which indicate orders that never reached the centre."""
    orders = with_previous_row(
        materialize(_get_known_order_keys(spark, data_dir)), ["location_id"], "order_id"
    )
    gap_from = col("previous.order_id") + 1
    return orders.filter(gap_from < col("order_id")).select(
        "location_id",
        gap_from.alias("gap_from"),
        (col("order_id") - 1).alias("gap_to"),
        try_subtract("order_id", gap_from).alias("missing_ids"),
    )


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return central results whose order id is null or matches no order known to the centre."""
    results = build_merged_table(spark, data_dir, RESULTS, ["order_id", "created_date"])
    orphans = lookup_join(
        results, _get_known_order_keys(spark, data_dir), ORDERS.key, "left_anti"
    )
    reason = when(col("order_id").isNull(), "no_order_id").otherwise("unknown_order")
    return orphans.select(
        *RESULTS.key, "order_id", "db_status", "created_date", reason.alias("reason")
    )


def undeleted_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mappings deleted at a site but still active at the centre, which skips soft deletes."""
    key = MACHINE_MAPPINGS.key
    messages = read_feed(spark, data_dir).filter(is_in_topics([MACHINE_MAPPINGS]))
    valid_messages = validate_messages(messages, [MACHINE_MAPPINGS]).filter(
        col("reason").isNull()
    )
    valid_messages = materialize(valid_messages.drop("payload"))
    active_mappings = (
        valid_messages.filter(is_applicable())
        .groupBy(*key)
        .agg(
            min_by("record_id", "seq").alias("stored_id"),
            F.max("seq").alias("applied_seq"),
        )
    )
    return (
        lookup_join(
            valid_messages.filter(col("is_deleted") == 1), active_mappings, key, "inner"
        )
        .filter(col("seq") > col("applied_seq"))
        .groupBy(*key, "stored_id", "applied_seq")
        .agg(
            F.min("seq").alias("delete_seq"),
            min_by("arrived_at", "seq").alias("deleted_at"),
        )
    )


def _get_known_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        get_table_versions(spark, data_dir, ORDERS, []).select(*ORDERS.key).distinct()
    )


JOBS = (
    reconcile_results,
    lost_result_corrections,
    ignored_status_rollbacks,
    frozen_rows,
    stale_overwrites,
    order_id_gaps,
    orphan_results,
    undeleted_mappings,
)
