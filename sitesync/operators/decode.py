"""Decode raw messages into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sitesync.catalog import TableSpec
from sitesync.functions.payload import PRESENCE, ColumnSpec, parse_fields

# Distinguishes an absent status (skipped as stale) from an explicit null (rejected).
STATUS_SENT_READINGS = {"status_sent": ColumnSpec(PRESENCE, "DbStatus")}


def is_in_topics(tables: Sequence[TableSpec]) -> Column:
    topics = ", ".join(f"'{table.topic}'" for table in tables)
    return expr(f"topic IN ({topics})")


def get_column_readings(
    tables: Sequence[TableSpec], columns: Sequence[str]
) -> dict[str, ColumnSpec]:
    """Map each column to its payload field in each table. Columns a table lacks are read as null."""
    column_specs = {}
    for column in dict.fromkeys(columns):
        fields = {
            table.topic: table.field(column) for table in tables if table.field(column)
        }
        types = {field.type for field in fields.values()}
        if len(types) != 1:
            raise ValueError(
                f"{column} needs one type in these tables, not {sorted(types)}"
            )
        names_by_topic = {topic: field.name for topic, field in fields.items()}
        unique_names = set(names_by_topic.values())
        has_common_name = len(names_by_topic) == len(tables) and len(unique_names) == 1
        column_specs[column] = ColumnSpec(
            types.pop(), unique_names.pop() if has_common_name else names_by_topic
        )
    return column_specs


def decode(
    messages: DataFrame,
    tables: Sequence[TableSpec],
    columns: Sequence[str],
    extra_specs: Mapping[str, ColumnSpec] | None = None,
) -> DataFrame:
    """Add ``well_formed`` and the typed ``columns`` to messages from any mix of tables.

    Each payload is parsed once, extracting only the requested fields. No message is dropped.
    """
    return parse_fields(
        messages, {**get_column_readings(tables, columns), **(extra_specs or {})}
    )
