"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert to the session zone,
which shifts local times around a daylight-saving transition. These helpers use intervals instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)


def at(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds(num_seconds: float) -> Column:
    """Return an interval literal with microsecond precision."""
    return expr(f"INTERVAL '{num_seconds:.6f}' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    elapsed = (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")
    return (elapsed * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / (60 * MICROS_PER_SECOND)


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(at(_EPOCH), timestamp)


def floor_time(timestamp: Column | str, step_seconds: float) -> Column:
    """Round ``timestamp`` down to the start of its ``step_seconds`` bucket."""
    remainder = pmod(
        epoch_micros(timestamp), lit(round(step_seconds * MICROS_PER_SECOND))
    )
    return _to_column(timestamp) - seconds(1 / MICROS_PER_SECOND) * remainder


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
