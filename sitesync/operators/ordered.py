"""Order-dependent calculations per key that stay parallel under data skew.

A plain window sends all rows of a key to one task. These operators first run a counting pass to
detect hot keys. Hot keys are range-partitioned at quantiles of the order column and processed per
range, and only one summary row per range is combined across the key. The range boundaries are
approximate, but they only affect how work is distributed; all results are exact.

These operators scan their input several times, so materialize it first if it is costly to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from sitesync.functions.times import epoch_micros
from sitesync.operators.joins import lookup_join
from sitesync.session import get_shuffle_partitions

RANGE_NO = "range_no"

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 8192
_BUCKETS_PER_RANGE = 8
# Above this, distinct integers can round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53

Aggregate = tuple[Callable[[str], Column], Column]


def with_range_no(
    df: DataFrame, num_ranges: int, sort_key: Column, tie_breaker: Column | None = None
) -> DataFrame:
    """Add ``range_no``, which splits the rows into roughly equal ranges by numeric ``sort_key``.

    Range numbers increase with the sort key, nulls first. A value shared by more rows than fit in
    one range is split further by the numeric ``tie_breaker``.
    """
    sort_key = sort_key.cast("double")
    probabilities = [step / num_ranges for step in range(1, num_ranges)]
    quantiles = df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.1 / num_ranges
    )
    hot_values = {
        low
        for low, high in pairwise(quantiles)
        if low == high and abs(low) < _MAX_EXACT_DOUBLE_INT
    }
    boundaries = sorted(
        {*quantiles, *(nextafter(value, inf) for value in hot_values)}
    ) or [0.0]

    input_df = df
    range_no = coalesce(col("_bucket").cast("int") + 1, lit(0))
    if hot_values and tie_breaker is not None:
        input_df = with_range_no(
            df, num_ranges, when(sort_key.isin(*hot_values), tie_breaker)
        )
        range_no = range_no * (num_ranges + 1) + col(RANGE_NO)
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="_place", outputCol="_bucket"
    )
    bucketed = bucketizer.transform(input_df.withColumn("_place", sort_key))
    return bucketed.select(*df.columns, range_no.alias(RANGE_NO))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Split keys that are too large for one task into ranges of ``order_by``.

    Returns the rows with ``range_no`` added, and a predicate that matches the rows of hot keys.
    """
    num_ranges = min(
        get_shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION, _MAX_RANGES
    )
    is_hot = _build_hot_key_predicate(df, keys, num_ranges) if keys else lit(True)
    if is_hot is None:
        return df.withColumn(RANGE_NO, lit(0)), lit(False)
    is_timestamp = {column: dtype == "timestamp_ntz" for column, dtype in df.dtypes}
    sort_keys = [
        epoch_micros(column) if is_timestamp[column] else col(column)
        for column in order_by[:2]
    ]
    return (
        with_range_no(
            df, num_ranges, *(when(is_hot, sort_key) for sort_key in sort_keys)
        ),
        is_hot,
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key; null for a key's first row.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with the expression to apply it to.
    ``order_by`` names numeric or timestamp columns that together are unique within a key. The first
    two are used to split hot keys.
    """
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    ranged_df, is_hot = split_hot_keys(df, keys, order_by)
    ranged_df = ranged_df.withColumns(
        {name: expr for name, (_, expr) in aggregates.items()}
    )

    def aggregate_preceding(
        input_df: DataFrame,
        partition_columns: Sequence[str],
        sort_columns: Sequence[str],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )

    summary_exprs = [expr.alias(name) for name, expr in agg_exprs.items()]
    range_summaries = (
        ranged_df.filter(is_hot).groupBy(*keys, RANGE_NO).agg(*summary_exprs)
    )
    # Seed each range with one extra row that aggregates all preceding ranges and sorts first.
    seed_rows = aggregate_preceding(range_summaries, keys, [RANGE_NO])
    seeded_df = ranged_df.withColumn("_real", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    aggregated_df = aggregate_preceding(
        seeded_df, [*keys, RANGE_NO], ["_real", *order_by]
    )
    return aggregated_df.filter("_real").drop("_real", RANGE_NO)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``columns`` from the key's preceding row."""
    return with_preceding_aggregates(
        df, keys, [order_by], {"previous": (F.max, struct(order_by, *columns))}
    )


def with_position(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``position``, a zero-based global row number ordered by the unique column ``order_by``."""
    numbered_df = with_preceding_aggregates(
        df, [], [order_by], {"position": (F.sum, lit(1))}
    )
    return numbered_df.fillna({"position": 0})


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return, per key, the value at ascending rank ``ceil(p * n / 100)`` for each named ``p``.

    Row counts per range identify which ranges of a hot key contain the target ranks, and only those
    are sorted. Keys and values must not be null.
    """
    ranged_df, _ = split_hot_keys(df.select(*keys, column), keys, [column])
    contains_rank = {
        name: F.expr(
            f"({percent} * _total + 99) DIV 100 BETWEEN _before + 1 AND _before + count"
        )
        for name, percent in percentiles.items()
    }
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("count").over(key_window.orderBy(RANGE_NO)) - col("count")
    target_ranges = (
        ranged_df.groupBy(*keys, RANGE_NO)
        .count()
        .withColumns(
            {"_total": F.sum("count").over(key_window), "_before": preceding_count}
        )
        .filter(greatest(lit(False), *contains_rank.values()))
        .drop("count")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, RANGE_NO).orderBy(column)
    )
    percentile_exprs = [
        F.max(when(condition, col(column))).alias(name)
        for name, condition in contains_rank.items()
    ]
    return (
        lookup_join(ranged_df, target_ranges, [*keys, RANGE_NO], "inner")
        .groupBy(*keys, RANGE_NO, "_total", "_before", column)
        .count()
        .withColumn("_before", col("_before") + running_count - col("count"))
        .groupBy(*keys)
        .agg(*percentile_exprs)
    )


def _build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], num_ranges: int
) -> Column | None:
    """Return a predicate for keys that may have more rows than fit in a range, or None if none do.

    Keys are counted in a fixed number of hash buckets, so very little is shuffled or collected.
    A small key that shares a bucket with a hot key is also split, which is harmless.
    """
    bucket_expr = (
        f"pmod(xxhash64({', '.join(keys)}), {num_ranges * _BUCKETS_PER_RANGE})"
    )
    bucket_sizes = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    rows_per_range = sum(bucket_sizes.values()) / num_ranges
    hot_buckets = ", ".join(
        str(bucket) for bucket, size in bucket_sizes.items() if size > rows_per_range
    )
    return F.expr(f"{bucket_expr} IN ({hot_buckets})") if hot_buckets else None
