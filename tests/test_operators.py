"""Tests that compare the skew-resistant operators with naive reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, row_number

from sitesync.operators import joins
from sitesync.operators.components import connected_components
from sitesync.operators.near_matches import find_near_matches
from sitesync.operators.ordered import (
    RANGE_NO,
    exact_percentiles,
    split_hot_keys,
    with_position,
    with_preceding_aggregates,
    with_previous_row,
    with_range_no,
)
from sitesync.operators.sessions import Sessions
from tests.tables import executed_plan, collect_tuples

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: key 0 on half the rows, some null keys and a few ``seq`` outliers."""
    return spark.range(4000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 301 END AS key",
        "IF(id > 3990, id * 1000000000000, id) AS seq",
        "nullif(hash(id) % 50, 7) AS value",
    )


def test_ranges_split_hot_key_evenly(skewed):
    range_sizes_df = (
        with_range_no(skewed, 16, col("seq")).groupBy("key", RANGE_NO).count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] <= 1.25 * 2000 / 16


def test_only_hot_keys_are_split(skewed):
    split_df, _ = split_hot_keys(skewed, ["key"], ["seq"])
    range_counts = dict(split_df.groupBy("key").agg(count_distinct(RANGE_NO)).collect())
    assert range_counts[0] == 8
    assert sum(count > 1 for count in range_counts.values()) < len(range_counts) / 10


def test_preceding_aggregates_match_window_aggregates(skewed):
    aggregates = {
        agg_func.__name__: (agg_func, col("value"))
        for agg_func in (F.sum, F.min, F.max)
    }
    window = (
        Window.partitionBy("key")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        name: agg_func(column).over(window)
        for name, (agg_func, column) in aggregates.items()
    }
    actual_df = with_preceding_aggregates(skewed, ["key"], ["seq"], aggregates)
    assert collect_tuples(actual_df) == collect_tuples(
        skewed.withColumns(expected_columns)
    )


def test_tied_rows_are_split_by_second_order_column(skewed):
    tied_df = skewed.selectExpr("*", "IF(seq % 5 > 0, 0, hash(seq) % 9) AS clock")
    split_df, _ = split_hot_keys(tied_df, ["key"], ["clock", "seq"])
    assert (
        split_df.filter("key = 0")
        .groupBy(RANGE_NO)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000 / 4
    )

    counts_df = with_preceding_aggregates(
        tied_df, ["key"], ["clock", "seq"], {"before": (F.sum, lit(1))}
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("clock", "seq"))
    assert collect_tuples(counts_df.fillna(0), "seq", "before") == collect_tuples(
        tied_df.select("seq", rank - 1)
    )


def test_previous_row_matches_lag(skewed):
    lag = F.lag("value").over(Window.partitionBy("key").orderBy("seq"))
    actual_df = with_previous_row(skewed, ["key"], "seq", ["value"])
    assert collect_tuples(actual_df, "seq", "previous.value") == collect_tuples(
        skewed.select("seq", lag)
    )


def test_positions_are_consecutive_in_global_order(skewed):
    numbered_rows = collect_tuples(with_position(skewed, "seq"), "seq", "position")
    assert [position for _, position in numbered_rows] == list(range(4000))


@few_examples
@given(st.lists(st.tuples(st.sampled_from("aaab"), st.integers(-5, 40)), max_size=300))
def test_percentiles_match_nearest_rank_method(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    values_by_key = defaultdict(list)
    for key, value in sorted(rows):
        values_by_key[key].append(value)
    expected = [
        (
            key,
            *(
                values[ceil(percent * len(values) / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    assert (
        collect_tuples(exact_percentiles(df, ["key"], "value", percentiles)) == expected
    )


@few_examples
@given(st.lists(st.tuples(st.integers(-60, 60), st.booleans()), max_size=40))
def test_sessions_are_independent_of_late_arrival(spark, events):
    rows = [
        (datetime(1970, 1, 1) + timedelta(seconds=offset), is_late)
        for offset, is_late in events
    ]
    expected = []
    for event_time, _ in sorted(rows):
        if expected and event_time - expected[-1][1] <= timedelta(seconds=5):
            expected[-1] = (expected[-1][0], event_time, expected[-1][2] + 1)
        else:
            expected.append((event_time, event_time, 1))

    rule = Sessions(["key"], gap_seconds=5)
    df = spark.createDataFrame(rows, "at timestamp_ntz, late boolean").withColumn(
        "key", lit(1)
    )
    on_time_df, late_df = (
        rule.resolve(rule.spans(df.filter(predicate), "at"))
        for predicate in ("NOT late", "late")
    )
    assert (
        collect_tuples(rule.resolve(on_time_df.unionByName(late_df)).drop("key"))
        == expected
    )


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)], "a int, b int"
    )
    by_component = connected_components(edges_df).groupBy("component")
    sizes_df = by_component.agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    assert collect_tuples(sizes_df, "lowest", "size") == [
        (0, 301),
        (1000, 200),
        (2000, 2),
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    "crowd", [0, 5, 10_000], ids=["all crowded", "mixed", "none crowded"]
)
def test_near_matches_equal_brute_force_comparison(spark, crowd):
    rng = random.Random(3)
    short_names = {
        "".join(chars)
        for length in range(1, 5)
        for chars in product("a🧪", repeat=length)
    }
    long_names = {"".join(rng.choices("abé", k=rng.randint(5, 10))) for _ in range(250)}
    names = sorted(short_names | long_names)
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(names, 2))
    expected = [("x", *pair) for pair in distances if pair[2] <= 2]

    rows = [("x", name) for name in names] + [("y", names[0])]
    df = spark.createDataFrame(rows, "dob string, name string")
    assert collect_tuples(find_near_matches(df, "dob", "name", crowd)) == expected


def test_near_matches_are_exact_for_large_block_of_long_names(spark):
    # All names share the same middle substring. Generating every two-character deletion
    # would produce 150 million rows.
    rng = random.Random(4)
    middle = "".join(rng.choices("abcdefgh", k=960))
    names = [
        f"{rng.getrandbits(80):020x}{middle}{rng.getrandbits(80):020x}"
        for _ in range(300)
    ]
    variants = {
        names[0]: (f"X{names[0][1:-1]}Y", 2),
        names[1]: (f"{names[1][:500]}Z{names[1][500:]}", 1),
        names[2]: (names[2][2:], 2),
    }
    rows = [
        ("x", name)
        for name in [
            *names,
            *(variant for variant, _ in variants.values()),
            names[3][3:],
        ]
    ]
    matches_df = find_near_matches(
        spark.createDataFrame(rows, "dob string, name string"), "dob", "name"
    )
    expected = [
        ("x", *sorted([name, variant]), distance)
        for name, (variant, distance) in variants.items()
    ]
    assert collect_tuples(matches_df) == sorted(expected)


def test_lookup_join_allows_aqe_skew_handling(spark):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "uuid() AS text"
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined_df)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, size, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        joins.broadcast_if_small(session.range(size)), "id"
    )
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
