"""Validation rules that decide which messages the centre applies, skips or rejects."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from sitesync.catalog import TableSpec
from sitesync.functions.payload import ColumnSpec
from sitesync.operators.decode import decode, is_in_topics

MALFORMED_JSON = "malformed_json"
UNKNOWN_TABLE = "unknown_table"
MISSING_LOCATION = "missing_location"
MISSING_KEY = "missing_key"
NULL_STATUS = "null_status"

RECORD_KEY = ["topic", "record_id", "location_id"]


def validate_messages(
    messages: DataFrame,
    tables: Sequence[TableSpec],
    columns: Sequence[str] = (),
    extra_columns: Mapping[str, ColumnSpec] | None = None,
) -> DataFrame:
    """Decode ``record_id``, the keys and ``columns``, and validate every message.

    ``reason`` is the first failed check, or null. ``skipped`` flags a valid message that its table
    ignores because it is already synced or is a soft delete. ``site`` is the table's own site field
    as a string, which is a number for most tables but a centre code for the version log.
    """
    required_columns = ["record_id"]
    for table in tables:
        required_columns += [table.site_column, *table.business_key]
        required_columns += ["is_sync"] if table.unsynced_only else []
        required_columns += ["is_deleted"] if table.skips_deleted else []
    decoded = decode(messages, tables, [*required_columns, *columns], extra_columns)
    is_skipped = _is_skipped(tables)
    reason = (
        when(~col("well_formed"), MALFORMED_JSON)
        .when(~is_in_topics(tables), UNKNOWN_TABLE)
        .when(_is_missing_site(tables), MISSING_LOCATION)
        .when(
            col("record_id").isNull()
            | (~is_skipped & _is_missing_business_key(tables)),
            MISSING_KEY,
        )
    )
    return decoded.withColumns(
        {"site": _site_id(tables), "skipped": is_skipped, "reason": reason}
    )


def without_table_rules(tables: Sequence[TableSpec]) -> list[TableSpec]:
    """Return the specs without table-specific rules, so only a null id or site rejects a message."""
    overrides = {
        "zero_site_allowed": True,
        "unsynced_only": False,
        "skips_deleted": False,
    }
    return [replace(table, business_key=(), **overrides) for table in tables]


def is_applicable() -> Column:
    return expr("reason IS NULL AND NOT skipped")


def get_applicable_messages(
    messages: DataFrame,
    tables: Sequence[TableSpec],
    columns: Sequence[str] = (),
    extra_columns: Mapping[str, ColumnSpec] | None = None,
) -> DataFrame:
    """Return the decoded messages of ``tables`` that are neither rejected nor skipped."""
    validated = validate_messages(
        messages.filter(is_in_topics(tables)), tables, columns, extra_columns
    )
    return validated.filter(is_applicable()).drop("well_formed", "skipped", "reason")


def get_table_changes(
    messages: DataFrame, table: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one table's applicable messages as row versions: its key, ``columns`` and ``seq``.

    All of the table's columns are read by default. ``columns`` may also include envelope columns.
    """
    output_columns = (
        table.columns
        if columns is None
        else list(dict.fromkeys([*table.key, *columns]))
    )
    payload_columns = [
        column for column in output_columns if column not in messages.columns
    ]
    validated = validate_messages(
        messages.filter(is_in_topics([table])), [table], payload_columns
    )
    return to_row_versions(validated, table, output_columns)


def to_row_versions(
    judged: DataFrame, table: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Filter validated messages to one table's applicable rows, in the form the centre stores."""
    versions = judged.filter(is_in_topics([table]) & is_applicable()).selectExpr(
        *columns, "seq"
    )
    if table.stored_as_synced and "is_sync" in columns:
        return versions.withColumn("is_sync", lit(1))
    return versions


def drop_accepted_payloads(judged: DataFrame) -> DataFrame:
    """Null out payloads not needed for quarantine, so validated messages are cheap to persist."""
    return judged.withColumn("payload", when(col("reason").isNotNull(), col("payload")))


def rejected_messages(judged: DataFrame) -> DataFrame:
    """Return the rejected messages, unchanged, with their rejection reason."""
    rejected = judged.filter(col("reason").isNotNull())
    return rejected.select(
        "seq", "topic", "source_site", "arrived_at", "payload", "reason"
    )


def _site_id(tables: Sequence[TableSpec]) -> Column:
    return coalesce(
        *(
            when(is_in_topics(column_tables), col(column).cast("string"))
            for column, column_tables in _group_by_site_column(tables).items()
        )
    )


def _group_by_site_column(tables: Sequence[TableSpec]) -> dict[str, list[TableSpec]]:
    tables_by_column = defaultdict(list)
    for table in tables:
        tables_by_column[table.site_column].append(table)
    return tables_by_column


def _is_missing_site(tables: Sequence[TableSpec]) -> Column:
    is_missing = lit(False)
    for column, column_tables in _group_by_site_column(tables).items():
        is_missing |= is_in_topics(column_tables) & col(column).isNull()
        if nonzero_site_tables := [
            table for table in column_tables if not table.zero_site_allowed
        ]:
            is_missing |= is_in_topics(nonzero_site_tables) & (col(column) == 0)
    return is_missing


def _is_missing_business_key(tables: Sequence[TableSpec]) -> Column:
    is_missing = lit(False)
    for table in tables:
        for column in table.business_key:
            is_missing |= is_in_topics([table]) & col(column).isNull()
    return is_missing


def _is_skipped(tables: Sequence[TableSpec]) -> Column:
    is_skipped = lit(False)
    if unsynced_only_tables := [table for table in tables if table.unsynced_only]:
        is_skipped |= is_in_topics(unsynced_only_tables) & ~col("is_sync").eqNullSafe(0)
    if skip_deleted_tables := [table for table in tables if table.skips_deleted]:
        is_skipped |= is_in_topics(skip_deleted_tables) & col("is_deleted").eqNullSafe(
            1
        )
    return is_skipped
