"""Tests that compare the set-based merge rules with applying messages sequentially."""

from functools import reduce
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from sitesync.operators.history import classify_actions, get_applied_versions
from sitesync.operators.merge import (
    FirstWins,
    KeepFirstIdentity,
    LatestWins,
    StatusOnlyRises,
)
from tests.tables import sort_rows, collect_tuples

MAX_HISTORY_LENGTH = 5
HISTORIES = [
    [(key, seq, status, f"v{seq}") for seq, status in enumerate(statuses)]
    for key, statuses in enumerate(
        statuses
        for length in range(1, MAX_HISTORY_LENGTH + 1)
        for statuses in product([None, -(2**31), 1, 2], repeat=length)
    )
]


def is_status_increase(current, incoming):
    return (
        current[2] is not None and incoming[2] is not None and incoming[2] > current[2]
    )


REFERENCE_REDUCERS = {
    LatestWins(("key",)): lambda current, incoming: incoming,
    FirstWins(("key",)): lambda current, incoming: current,
    StatusOnlyRises(("key",)): lambda current, incoming: (
        incoming if is_status_increase(current, incoming) else current
    ),
    KeepFirstIdentity(("key",), ("db_status",)): lambda current, incoming: (
        *incoming[:2],
        current[2],
        incoming[3],
    ),
}


def merge_sequentially(rule):
    return sort_rows(reduce(REFERENCE_REDUCERS[rule], history) for history in HISTORIES)


@pytest.fixture(scope="module")
def versions(spark):
    """Return every sequence of up to five statuses, with a distinct key per sequence."""
    rows = [version for history in HISTORIES for version in reversed(history)]
    return spark.createDataFrame(
        rows, "key int, seq bigint, db_status int, body string"
    ).cache()


@pytest.mark.parametrize(
    "rule", REFERENCE_REDUCERS, ids=lambda rule: type(rule).__name__
)
def test_rule_matches_sequential_merge(versions, rule):
    assert collect_tuples(rule.resolve(versions)) == merge_sequentially(rule)


@pytest.mark.parametrize("cut", [1, 2, 3])
@pytest.mark.parametrize(
    "rule", REFERENCE_REDUCERS, ids=lambda rule: type(rule).__name__
)
def test_merge_is_independent_of_batch_boundaries(versions, rule, cut):
    stored_df = rule.resolve(versions.filter(col("seq") < cut))
    batch_df = rule.contenders(versions.filter(col("seq") >= cut))
    assert collect_tuples(
        rule.resolve(stored_df.unionByName(batch_df))
    ) == merge_sequentially(rule)


def test_stored_row_is_ordered_before_all_messages(spark):
    rows = [
        (1, None, None, "stored"),
        (1, -5, 9, "sent"),
        (2, None, 3, "stored"),
        (2, -5, 3, "sent"),
    ]
    versions_df = spark.createDataFrame(
        rows, "key int, seq bigint, db_status int, body string"
    )
    assert (
        collect_tuples(StatusOnlyRises(["key"]).resolve(versions_df), "body")
        == [("stored",)] * 2
    )
    assert (
        collect_tuples(LatestWins(["key"]).resolve(versions_df), "body")
        == [("sent",)] * 2
    )


def effects():
    for current, *later_versions in HISTORIES:
        yield *current[:2], "insert", None
        for incoming in later_versions:
            is_rejected = current[2] is None or incoming[2] is None
            action = (
                "reject"
                if is_rejected
                else "update" if is_status_increase(current, incoming) else "skip"
            )
            yield *incoming[:2], action, current[2]
            current = incoming if action == "update" else current


def test_each_message_is_classified_against_current_row(versions):
    classified_df = classify_actions(
        versions.withColumn("status_sent", lit(True)), ["key"], lit(True)
    )
    assert collect_tuples(
        classified_df, "key", "seq", "action", "status_before"
    ) == sort_rows(effects())


def test_history_contains_exactly_the_applied_versions(versions):
    expected = [effect[:2] for effect in effects() if effect[2] in ("insert", "update")]
    assert (
        collect_tuples(get_applied_versions(versions, ["key"]), "key", "seq")
        == expected
    )
