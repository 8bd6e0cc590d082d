"""Replicate the change stream into the central tables and quarantine invalid messages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from sitesync.catalog import (
    CLINICAL_TABLES,
    GUARDED_TABLES,
    LOG_EXCEPTIONS,
    MACHINES,
    TableSpec,
)
from sitesync.functions.payload import ColumnSpec
from sitesync.operators.audit import (
    AUDIT_READINGS,
    TRACE_READINGS,
    find_missing_critical_fields,
)
from sitesync.operators.decode import STATUS_SENT_READINGS, is_in_topics
from sitesync.operators.history import (
    REJECT,
    classify_actions,
    find_null_status_rejections,
)
from sitesync.operators.joins import broadcast_if_small, union_by_name
from sitesync.operators.merge import union_stored_and_changes
from sitesync.operators.validate import (
    NULL_STATUS,
    RECORD_KEY,
    to_row_versions,
    rejected_messages,
    validate_messages,
    drop_accepted_payloads,
)
from sitesync.parallel import run_concurrently
from sitesync.plans.replicas import (
    union_with_stored,
    open_replica_store,
    read_stored_statuses,
)
from sitesync.sources.databases import CentralDatabase
from sitesync.sources.store import TableStore
from sitesync.sources.workspace import materialize, scratch_table
from sitesync.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    StreamOptions,
    consume_in_order,
    repartition_for_parsing,
)

_SENT_TRACE_READINGS = {
    f"sent_{column}": spec for column, spec in TRACE_READINGS.items()
}


def replicate(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[TableSpec],
    output_dir: str | None,
    options: StreamOptions,
    *,
    audit: bool = False,
    journal: bool = False,
) -> TableStore:
    """Merge each table's topic into its replica and return the replica store.

    Each batch is parsed once. A single atomic commit writes the replica rows, the stream offset,
    invalid messages (``quarantine``), valid messages rejected because of a null status
    (``refusals``) and, if enabled, the ``audit`` and ``journal`` rows.
    """
    store = open_replica_store(spark, output_dir)
    guarded_tables = [table for table in tables if table in GUARDED_TABLES]
    readings = {
        **(AUDIT_READINGS if audit else {}),
        **(_SENT_TRACE_READINGS if journal else {}),
    }

    def build_row_versions(validated_df: DataFrame, table: TableSpec) -> DataFrame:
        changes = to_row_versions(validated_df, table, table.columns)
        return (
            changes
            if table.name in store
            else union_with_stored(changes, data_dir, table)
        )

    def build_rejections(
        messages: DataFrame, validated_by_table: Mapping[TableSpec, DataFrame]
    ) -> DataFrame:
        valid_df = _get_valid_changes(
            [validated_by_table[table] for table in guarded_tables]
        )
        # A message can only be rejected if some version of its row has a null status.
        stored_dfs = (
            _with_record_key(store.versions(t.name), t)
            for t in guarded_tables
            if t.name in store
        )
        null_status_df = union_by_name([valid_df, *stored_dfs]).filter(
            "db_status IS NULL"
        )
        rejections = find_null_status_rejections(
            valid_df, _held(store, data_dir, guarded_tables, null_status_df)
        )
        messages = messages.filter(is_in_topics(guarded_tables))
        rejected_df = messages.join(
            broadcast_if_small(rejections), ["topic", "seq"], "left_semi"
        )
        return rejected_messages(rejected_df.withColumn("reason", lit(NULL_STATUS)))

    def process_batch(batch: Batch) -> None:
        with _validate_by_topic(batch.rows, tables, readings) as validated_by_table:
            writes = {
                table.name: build_row_versions(df, table)
                for table, df in validated_by_table.items()
            }
            writes["quarantine"] = union_by_name(
                map(rejected_messages, validated_by_table.values())
            )
            if guarded_tables:
                writes["refusals"] = partial(
                    build_rejections, batch.rows, validated_by_table
                )
            if audit:
                writes["audit"] = find_missing_critical_fields(
                    _union_validated(validated_by_table, AUDIT_READINGS)
                )
            if journal:
                valid_df = _get_valid_changes(list(validated_by_table.values()))
                stored_df = _held(store, data_dir, tables, valid_df)
                writes["journal"] = _build_journal(
                    _union_validated(validated_by_table, _SENT_TRACE_READINGS),
                    union_stored_and_changes(stored_df, valid_df),
                )
            batch.commit(append=writes)

    consume_in_order(data_dir, tables, store, process_batch, options)
    return store


def replicate_into_database(
    central_db: CentralDatabase,
    data_dir: str,
    tables: Sequence[TableSpec],
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> TableStore:
    """Merge each table's topic into a central SQL database, one transaction per batch.

    The returned store holds the ``quarantine`` table and the stream offset. The offset is saved
    after the database commit, so a failure in between replays the batch. The merge is idempotent.
    """
    store = TableStore(central_db.spark, output_dir)

    def process_batch(batch: Batch) -> None:
        with _validate_by_topic(batch.rows, tables, {}) as validated_by_table:
            central_db.merge(
                {
                    t: to_row_versions(validated_by_table[t], t, t.columns)
                    for t in tables
                },
                {},
            )
            batch.commit(
                append={
                    "quarantine": union_by_name(
                        map(rejected_messages, validated_by_table.values())
                    )
                }
            )

    consume_in_order(data_dir, tables, store, process_batch, options)
    return store


def replicate_clinical_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replicate and audit the nine clinical tables; return each row with its source ``seq``."""
    store = replicate(spark, data_dir, CLINICAL_TABLES, output_dir, options, audit=True)
    return _union_replicas(
        store, CLINICAL_TABLES, ["db_status", "modified_date", "seq"]
    )


def journal_clinical_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replicate the clinical tables and return a journal of each message's outcome and trace fields.

    The ``outcome`` is a rejection reason, ``null_status``, ``insert``, ``update`` or ``skip``.
    """
    output_flags = {"audit": True, "journal": True}
    store = replicate(
        spark, data_dir, CLINICAL_TABLES, output_dir, options, **output_flags
    )
    return store.read("journal")


def replicate_device_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Replicate the machine and fault tables and return the rows of both."""
    tables = (LOG_EXCEPTIONS, MACHINES)
    store = replicate(spark, data_dir, tables, output_dir, options)
    fault_cols = ["message_string", "error_code", "logged_at"]
    machine_cols = ["machine_name", "qc_status", "is_deleted"]
    return _union_replicas(
        store, tables, ["seq", "modified_date", *fault_cols, *machine_cols]
    )


@contextmanager
def _validate_by_topic(
    messages: DataFrame, tables: Sequence[TableSpec], readings: Mapping[str, ColumnSpec]
) -> Iterator[dict[TableSpec, DataFrame]]:
    """Yield each table's validated messages, parsed with its own schema and materialized for reuse."""
    with ExitStack() as stack:

        def validate_table(table: TableSpec) -> DataFrame:
            extra_specs = {
                **readings,
                **(STATUS_SENT_READINGS if table in GUARDED_TABLES else {}),
            }
            table_messages = repartition_for_parsing(
                messages.filter(is_in_topics([table]))
            )
            validated_df = validate_messages(
                table_messages, [table], table.columns, extra_specs
            )
            return stack.enter_context(
                scratch_table(drop_accepted_payloads(validated_df))
            )

        yield dict(
            zip(
                tables,
                run_concurrently(messages.sparkSession, validate_table, tables),
                strict=True,
            )
        )


def _union_validated(
    validated_by_table: Mapping[TableSpec, DataFrame], columns: Iterable[str]
) -> DataFrame:
    common_cols = ["seq", "topic", "well_formed", "reason", *columns]
    return union_by_name(
        df.selectExpr(*common_cols) for df in validated_by_table.values()
    )


def _get_valid_changes(validated_dfs: Sequence[DataFrame]) -> DataFrame:
    valid_df = union_by_name(validated_dfs).filter("reason IS NULL")
    return valid_df.select("seq", *RECORD_KEY, "db_status", "status_sent")


def _held(
    store: TableStore, data_dir: str, tables: Sequence[TableSpec], changes: DataFrame
) -> DataFrame:
    """Look up the keys and statuses of the stored rows that ``changes`` apply to."""
    if tables[0].name not in store:
        return read_stored_statuses(store.spark, data_dir)

    def read_matching_rows(table: TableSpec) -> DataFrame:
        table_changes = changes.filter(is_in_topics([table])).withColumn(
            table.id_column, col("record_id")
        )
        return _with_record_key(
            store.read(table.name, only=table_changes.select(*table.key)), table
        )

    return union_by_name(map(read_matching_rows, tables)).select(
        *RECORD_KEY, "db_status"
    )


def _with_record_key(df: DataFrame, table: TableSpec) -> DataFrame:
    return df.withColumns(
        {"topic": lit(table.topic), "record_id": col(table.id_column)}
    )


def _build_journal(validated_df: DataFrame, versions: DataFrame) -> DataFrame:
    actions = classify_actions(
        materialize(versions), RECORD_KEY, guarded=is_in_topics(GUARDED_TABLES)
    )
    outcomes = actions.select("seq", "topic", "action").replace(
        REJECT, NULL_STATUS, "action"
    )
    return validated_df.join(outcomes, ["seq", "topic"], "left").select(
        "seq",
        "topic",
        coalesce("reason", "action").alias("outcome"),
        *(
            col(sent_column).alias(column)
            for sent_column, column in zip(
                _SENT_TRACE_READINGS, TRACE_READINGS, strict=True
            )
        ),
    )


def _union_replicas(
    store: TableStore, tables: Sequence[TableSpec], columns: Sequence[str]
) -> DataFrame:
    """Union several replicas into one DataFrame, filling missing columns with null."""

    def read_replica(table: TableSpec) -> DataFrame:
        replica = store.read(table.name).withColumnRenamed(
            "updated_at", "modified_date"
        )
        return replica.select(
            lit(table.topic).alias("topic"),
            col(table.id_column).alias("record_id"),
            "location_id",
            *(column for column in columns if column in replica.columns),
        )

    return union_by_name(map(read_replica, tables)).select(
        "topic", "record_id", "location_id", *columns
    )


JOBS = (replicate_clinical_stream, journal_clinical_stream, replicate_device_stream)
