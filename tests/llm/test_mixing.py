"""Tests for weighted source targets and unbiased document sampling with the cube method."""

import random
from collections import Counter

import numpy as np
import pytest

from sitesync.llm.mixing import (
    LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    mix_documents,
    plan_mix,
    assign_round_robin_weights,
)
from tests.llm.corpus import to_multiset, create_test_df, edge_case_rows, split_words

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(40)
    sizes = rng.integers(0, 9, 40) ** 3
    trials = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng.random(40)) for _ in range(2000)]
    )
    assert trials.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert trials @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert np.count_nonzero(trials % 1, axis=1).max() <= LANDING_UNITS
    assert trials.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_landing_phase_minimizes_rounding_error():
    assert run_landing_phase(
        np.array([0.5, 0.5, 0.5, 1]), np.array([70, 30, 41, 5])
    ).tolist() in (
        [1, 0, 0, 1],
        [0, 1, 1, 1],
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    docs = create_test_df(
        spark,
        [(1, "", source) for source in reversed(sources * 2)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    assert dict(assign_round_robin_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, (3, 1, 2) * 3)
    )


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 10, "b": 40, "c": 100, "unlisted": 10}
    docs = create_test_df(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENT_SCHEMA,
    )
    plan = plan_mix(docs, create_weights_df(spark, a=3, b=2, c=1), total_share=1.25)
    assert dict(
        plan.filter("target > 0").select("size", "target").collect()
    ) == pytest.approx({10: 20, 40: 80, 100: 100})


@pytest.mark.parametrize("cell_units", [50_000, 60], ids=["one cell", "pooled cells"])
def test_plan_is_deterministic_and_approximates_word_and_document_targets(
    spark, cell_units
):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randint(0, 300), rng.choice("aaab")) for n in range(1200)]
    docs = create_test_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    weights = create_weights_df(spark, a=3, b=2)
    plan = plan_mix(docs, weights, cell_units=cell_units).collect()
    assert to_multiset(plan) == to_multiset(
        plan_mix(docs.repartition(5), weights, cell_units=cell_units).collect()
    )
    for target, source_size in {(row.target, row.source_size) for row in plan}:
        source_rows, rate = [
            row for row in plan if row.target == target
        ], target / source_size
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=15
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=2
        )


def test_edge_case_rows_are_planned_individually_and_sampled_intact(spark):
    rows = [(*row, None) for row in edge_case_rows()] + [
        (1, "one two", "repeats")
    ] * 100
    docs = create_test_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    weights = spark.createDataFrame(
        [(None, 30_361.0), ("repeats", 200.0)], ["source", "weight"]
    )
    plan = plan_mix(docs, weights, total_share=1.5).collect()
    assert to_multiset((r.doc_id, r.size) for r in plan) == to_multiset(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert Counter(row.copies for row in plan if row.doc_id == 1) == {1: 50, 2: 50}
    mixed = mix_documents(docs, weights, total_share=1.5).collect()
    assert set(mixed) == set(docs.collect())
    assert len(mixed) == sum(row.copies for row in plan)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]], ids=["empty", "no words"])
def test_input_without_words_plans_zero_copies(spark, rows):
    docs = create_test_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan = plan_mix(docs, assign_round_robin_weights(docs, [1])).select(
        "target", "copies"
    )
    assert plan.collect() == [(0.0, 0)] * len(rows)
