"""Skew-tolerant join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from sitesync.sources.workspace import materialize

BROADCAST_ROW_LIMIT = 1_000_000

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle,
    which is not the case for a table just aggregated on the same keys. Adding a hash of the keys
    to the join forces a separate shuffle on each side.
    """
    left_types = dict(df.dtypes)
    right_types = dict(table.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"join keys differ in type: {mismatched_keys}")
    key_hash = xxhash64(*keys)
    left = df.withColumn(_KEY_HASH, key_hash)
    right = table.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def broadcast_if_within_limit(narrow_df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count upper bound is within the limit."""
    return broadcast(narrow_df) if max_row_count <= BROADCAST_ROW_LIMIT else narrow_df


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame, adding a broadcast hint if it is small enough.

    AQE would also switch to a broadcast join, but only after shuffling the other side, which is
    expensive when that side contains payloads.
    """
    materialized = materialize(narrow_df)
    return broadcast_if_within_limit(materialized, materialized.count())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
