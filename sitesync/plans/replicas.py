"""Batch jobs that merge the change feed into the central tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitesync.catalog import (
    GUARDED_TABLES,
    LOCATIONS,
    MACHINE_MAPPINGS,
    ORDERS,
    PATIENTS,
    QC_RECORDS,
    RESULTS,
    TABLES,
    VERSION_LOG,
    ConflictPolicy,
    TableSpec,
)
from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.operators.merge import (
    LatestWins,
    StatusOnlyRises,
    union_stored_and_changes,
    get_merge_rule,
)
from sitesync.operators.validate import (
    RECORD_KEY,
    get_applicable_messages,
    get_table_changes,
)
from sitesync.session import get_shuffle_partitions
from sitesync.sources.store import TableStore, open_store, save_table
from sitesync.sources.tables import (
    ENVELOPE_COLUMNS,
    read_central_table,
    read_feed,
    read_site_table,
)


def open_replica_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open the replica store in ``output_dir``, configured with each table's merge rule."""
    merge_rules = {table.name: get_merge_rule(table) for table in TABLES}
    return open_store(spark, output_dir, "replicas", merge_rules)


def union_with_stored(changes: DataFrame, data_dir: str, table: TableSpec) -> DataFrame:
    """Union changes with the central rows that predate the feed; only orders and results have any."""
    if table not in GUARDED_TABLES:
        return changes
    return union_stored_and_changes(
        read_central_table(changes.sparkSession, data_dir, table), changes
    )


def get_table_versions(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return all row versions of a table, from both the stored central rows and the change feed."""
    changes = get_table_changes(read_feed(spark, data_dir), table, columns)
    return union_with_stored(changes, data_dir, table)


def build_merged_table(
    spark: SparkSession, data_dir: str, table: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of a central table after applying the whole feed."""
    if table in GUARDED_TABLES:
        columns = [*columns, "db_status"]
    return (
        get_merge_rule(table)
        .resolve(get_table_versions(spark, data_dir, table, columns))
        .drop("seq")
    )


def read_stored_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, status and modification time of the orders and results that predate the feed."""
    return union_by_name(
        read_central_table(spark, data_dir, table).select(
            lit(table.topic).alias("topic"),
            col(table.id_column).alias("record_id"),
            "location_id",
            "db_status",
            "modified_date",
        )
        for table in GUARDED_TABLES
    )


def merge_into_replica(
    spark: SparkSession, data_dir: str, table: TableSpec, output_dir: str | None = None
) -> DataFrame:
    """Upsert a table's messages into its stored replica and return the replica.

    Later runs on the same ``output_dir`` update the replica incrementally. The merge is idempotent,
    so their feeds may overlap with earlier ones.
    """
    store = open_replica_store(spark, output_dir)
    versions = get_table_changes(read_feed(spark, data_dir), table)
    if table.name not in store:
        versions = union_with_stored(versions, data_dir, table)
    store.commit(append={table.name: versions})
    return store.read(table.name)


def merge_patients_latest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert patients from all sites. The latest message replaces the whole row, including nulls."""
    return merge_into_replica(spark, data_dir, PATIENTS, output_dir)


def merge_results_status_guarded(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge result changes into the stored results, allowing a status only to increase."""
    return merge_into_replica(spark, data_dir, RESULTS, output_dir)


def merge_version_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert unsynced installation records by id and centre code, storing them as synced."""
    return merge_into_replica(spark, data_dir, VERSION_LOG, output_dir)


def merge_machine_mappings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert mappings by machine, parameter and site, preserving the first id and creation time."""
    return merge_into_replica(spark, data_dir, MACHINE_MAPPINGS, output_dir).drop("seq")


def merge_qc_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the machines' quality-control records and return their main columns."""
    return merge_into_replica(spark, data_dir, QC_RECORDS, output_dir).select(
        *QC_RECORDS.key,
        "seq",
        "machine_fid",
        "parameter_code",
        "lot_id",
        "control_level",
        "result_value",
        "unit",
        "db_status",
        "date_time_of_result",
        "modified_date",
    )


def compact_change_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write only the messages needed to rebuild all replicas from scratch, partitioned by topic."""
    feed = read_feed(spark, data_dir)

    def get_policy_messages(
        policy: ConflictPolicy, columns: Sequence[str] = ()
    ) -> DataFrame:
        tables = [table for table in TABLES if table.policy is policy]
        return get_applicable_messages(feed, tables, columns)

    retained_messages = [
        LatestWins(["topic", "record_id", "site"]).resolve(
            get_policy_messages(ConflictPolicy.LATEST_WINS)
        ),
        StatusOnlyRises(RECORD_KEY).resolve(
            get_policy_messages(ConflictPolicy.STATUS_ONLY_RISES, ["db_status"])
        ),
        get_merge_rule(MACHINE_MAPPINGS).contenders(
            get_policy_messages(ConflictPolicy.KEEP_FIRST_IDENTITY)
        ),
    ]
    compacted = union_by_name(
        messages.select(*ENVELOPE_COLUMNS) for messages in retained_messages
    )
    stored = save_table(compacted, output_dir, "compacted_feed", partition_by=["topic"])
    return stored.select("seq", "topic", "payload")


def consolidated_results(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all results enriched with order, patient and site details, partitioned by site."""
    result_columns = ["order_id", "parameter_code", "result_text", "db_status"]
    results = build_merged_table(
        spark, data_dir, RESULTS, [*result_columns, "patient_master_id"]
    )
    orders = build_merged_table(spark, data_dir, ORDERS, ["barcode_no"])
    patients = build_merged_table(
        spark, data_dir, PATIENTS, ["patient_id", "patient_name"]
    )
    sites = read_site_table(spark, data_dir, LOCATIONS).select(
        "location_id", "location_name"
    )

    joined = lookup_join(
        results, orders.withColumnRenamed("db_status", "order_status"), ORDERS.key
    )
    joined = lookup_join(
        lookup_join(joined, patients, PATIENTS.key), sites, ["location_id"]
    )
    lookup_columns = [
        "barcode_no",
        "order_status",
        "patient_id",
        "patient_name",
        "location_name",
    ]
    enriched = joined.select(*RESULTS.key, *result_columns, *lookup_columns)
    # Range partitioning writes one file for a small site and spreads a large one over many tasks.
    repartitioned = enriched.repartitionByRange(
        get_shuffle_partitions(spark), "location_id", "result_id"
    )
    return save_table(
        repartitioned, output_dir, "consolidated_results", partition_by=["location_id"]
    )


JOBS = (
    merge_patients_latest,
    merge_results_status_guarded,
    merge_version_log,
    merge_machine_mappings,
    merge_qc_records,
    compact_change_feed,
    consolidated_results,
)
