"""Unoptimized reference SQL that defines the expected output of each job.

A job's reference query is stored next to it as ``sql/<job>.sql``, written in the DuckDB dialect
against views named after the input tables. The tests compare each job with its reference query. A
first line ``-- uses: a, b`` prepends this package's ``sql/a.sql`` and ``sql/b.sql`` as CTEs.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"


def build_job_sql(job: Callable[..., object]) -> str | None:
    """Build a job's self-contained reference query; None if its output is not exactly specified."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_sql_dependencies(query).items()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def _resolve_sql_dependencies(query: str) -> dict[str, str]:
    """Return a query's transitive CTE dependencies by name, in topological order."""
    ctes: dict[str, str] = {}
    first_line = query.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for name in map(str.strip, first_line.removeprefix(_USES_DIRECTIVE).split(",")):
            sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= {**_resolve_sql_dependencies(sql), name: sql}
    return ctes
