"""Tests for quality metrics against a Python reference, and for compression ratio filtering."""

import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from sitesync.llm.documents import read_table
from sitesync.llm.quality import PROSE_RULES, filter_quality, fit_bands, measure_quality
from tests.llm.corpus import (
    to_multiset,
    create_test_df,
    edge_case_rows,
    generate_text,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def generate_noise(n_words):
    rng = random.Random(n_words)
    alphabet = string.ascii_letters + string.digits + string.punctuation
    return " ".join("".join(rng.choices(alphabet, k=11)) for _ in range(n_words))


def generate_padding(n_words):
    return " ".join(f"{'-' * 30}{i}" for i in range(n_words))


def varied_length_rows():
    return [(i, generate_text(i, int(100 * 2 ** (i / 200)))) for i in range(1000)]


def test_counts_match_python_reference(spark):
    distinct_words = [f"w{i}" for i in range(76)]
    rows = [
        (1, "a b\na b\n \n \na b\r\n#*$%&|<> é😀\na b"),
        (2, "x x x x"),
        (3, "x x"),
        (4, "x"),
        (5, " ".join(distinct_words[:49])),
        (6, " ".join(distinct_words[:50])),
        (7, " ".join(distinct_words[:75] + distinct_words[:25])),
        (8, " ".join(distinct_words[:74] + distinct_words[:25])),
        *edge_case_rows(),
    ]
    metrics_df = measure_quality(create_test_df(spark, rows)).select(
        *COUNT_COLUMNS, "base_failed"
    )
    assert to_multiset(metrics_df.collect()) == to_multiset(
        expected_quality_counts(*row) for row in rows
    )


def test_reports_rejection_reason_for_each_rule(spark):
    rows = [
        (1, generate_text(1, 150)),
        (2, generate_text(2, 20)),
        (3, generate_text(3, 40) * 3),
        (4, generate_padding(200)),
        (5, generate_noise(400)),
        (6, f"{generate_noise(500)} {generate_padding(150)}"),
        (None, None),
    ]
    docs = create_test_df(spark, rows)
    assert dict(measure_quality(docs).select("doc_id", "reason").collect()) == {
        1: None,
        2: "too_short",
        3: "repeated_words",
        4: "repetitive",
        5: "incompressible",
        6: "outlying_chunks",
        None: "too_short",
    }
    assert filter_quality(docs).collect() == docs.filter("doc_id = 1").collect()


def test_default_bands_keep_all_samples_labelled_clean(spark, medium_dir):
    clean_labels_df = read_table(spark, medium_dir, "labels").filter("quality = 1")
    metrics_df = measure_quality(read_table(spark, medium_dir)).join(
        clean_labels_df, "doc_id"
    )
    assert {row.kept for row in metrics_df.filter("NOT base_failed").collect()} == {
        True
    }


def test_fitted_bands_reject_symbol_padding_missed_by_fixed_bands(spark):
    padded = (-1, " ".join(f"{word}$$$" for word in generate_text(-1, 400).split()))
    docs = create_test_df(spark, [*varied_length_rows(), padded])
    lenient_rules = replace(PROSE_RULES, bands=((1, 0.1, 0.9),))
    assert measure_quality(docs, lenient_rules).filter("NOT kept").isEmpty()
    rejected_df = measure_quality(docs, fit_bands(docs, lenient_rules)).filter(
        "NOT kept"
    )
    assert rejected_df.select("doc_id", "reason").collect() == [(-1, "repetitive")]


@pytest.mark.parametrize("every", [1, 5], ids=["sparse tail", "all classes sparse"])
def test_sparse_length_buckets_reject_padded_texts_and_keep_long_prose(spark, every):
    lengths = (3000, 5000, 8000)
    # Synthetic test data: prose deliberately padded with symbols.
    padded = [
        (-n, " ".join(f"{word}$$$" for word in generate_text(-n, n).split()))
        for n in lengths
    ]
    clean = [(n, generate_text(n, n)) for n in (*lengths, 30_000)]
    docs = create_test_df(spark, [*varied_length_rows()[::every], *clean, *padded])
    lenient_rules = replace(PROSE_RULES, bands=((1, 0.1, 0.9),))
    rejected_df = measure_quality(docs, fit_bands(docs, lenient_rules)).filter(
        "NOT kept"
    )
    reasons = dict(rejected_df.select("doc_id", "reason").collect())
    assert reasons == {-n: "repetitive" for n in lengths}


def test_near_duplicates_of_longest_text_do_not_skew_fitted_bands(spark):
    clean = [*varied_length_rows(), (-1, generate_text(-1, 7000))]
    noisy_text = f"{generate_text(-2, 6000)} {generate_noise(750)}"
    rules = fit_bands(
        create_test_df(spark, clean + [(-2, f"{noisy_text} {i}") for i in range(100)])
    )
    assert filter_quality(create_test_df(spark, clean), rules).count() == len(clean)


def test_large_duplicate_clusters_do_not_skew_fitted_bands(spark):
    clean = varied_length_rows()
    noisy_texts = [
        f"{generate_text(length, length)} {generate_noise(length // 8)}"
        for length in (200, 280, 400, 560)
    ]
    exact_duplicates = [(-1, text) for text in noisy_texts] * 1000
    near_duplicates = [(-2, f"{noisy_texts[1]} {i}") for i in range(2000)]
    rules = fit_bands(create_test_df(spark, clean + exact_duplicates + near_duplicates))
    assert filter_quality(create_test_df(spark, clean), rules).count() == len(clean)


def test_fitted_bands_keep_clean_samples_and_reject_at_least_a_third_of_low_quality(
    spark, medium_dir
):
    docs = read_table(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    metrics_df = (
        measure_quality(docs, fit_bands(docs))
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = to_multiset(metrics_df.select("quality", "kept").collect())
    assert confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False]
        >= (confusion_matrix[0, False] + confusion_matrix[0, True]) / 3
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_fitting_on_too_few_texts_keeps_default_bands(spark, rows):
    lengths = np.arange(0, 100_000, 7)
    fitted_rules = fit_bands(create_test_df(spark, rows))
    np.testing.assert_allclose(
        fitted_rules.band_at(lengths), PROSE_RULES.band_at(lengths)
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_test_df(spark, [])
    assert measure_quality(docs).collect() == filter_quality(docs).collect() == []
