"""Test helpers for writing small input tables and comparing results with reference SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sitesync.catalog import GUARDED_TABLES, TableSpec

Row = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _build_arrow_schema(table: TableSpec, *extra_columns: str) -> pa.Schema:
    fields = [(field.column, _ARROW_TYPES[field.type]) for field in table.fields]
    return pa.schema([*fields, *((column, pa.int64()) for column in extra_columns)])


def message(
    seq: int, table: TableSpec | str, payload: Row | str | None, **envelope: Any
) -> Row:
    return {
        "seq": seq,
        "topic": table if isinstance(table, str) else table.topic,
        "source_site": 1,
        "arrived_at": datetime(2025, 3, 9, 12),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **envelope,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return explain_plan(df)


def assert_has_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    assert collect_tuples(df) == [tuple(map(_approx_if_float, row)) for row in expected]


def _approx_if_float(value: Any) -> Any:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
