"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from sitesync.catalog import CLINICAL_TABLES, ORDERS, RESULTS
from sitesync.operators.validate import get_applicable_messages
from sitesync.plans.faults import orders_hit_by_exceptions, top_error_codes
from sitesync.plans.history import orders_as_of
from sitesync.plans.replicas import build_merged_table
from sitesync.sources.tables import read_feed
from tests.tables import explain_plan, collect_tuples


@pytest.fixture(scope="module")
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", "2000")
    return verbose_session


def test_topic_and_time_filters_are_pushed_down_to_feed_scan(session, small_dir):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", explain_plan(orders_as_of(session, small_dir)))
    )
    assert (
        f"EqualTo(topic,{ORDERS.topic})" in pushed_filters
        and "LessThanOrEqual(arrived_at" in pushed_filters
    )


def test_filters_do_not_duplicate_json_parsing(session, small_dir):
    valid_df = get_applicable_messages(
        read_feed(session, small_dir), CLINICAL_TABLES, ["db_status"]
    )
    plan = explain_plan(valid_df.filter("db_status > 1 AND record_id > 5"))
    # Every message is parsed once. A second, conditional parse handles messages with a value
    # that the first parse reformatted.
    assert plan.count("from_json(") == 2
    assert "Python" not in plan


def test_merge_parses_only_required_fields_and_aggregates_before_shuffle(
    session, small_dir
):
    plan = explain_plan(build_merged_table(session, small_dir, RESULTS, ["order_id"]))
    assert "MacDataGuid" not in plan and "mac_data_guid" not in plan
    assert "partial_min_by" in plan and "Window" not in plan and "Join" not in plan


def test_top_n_limit_is_applied_before_shuffle(session, small_dir):
    assert "row_number(), 3, Partial" in explain_plan(
        top_error_codes(session, small_dir)
    )
