"""Tests that byte- and word-level substring deduplication match a brute-force window search."""

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitesync.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    CoverMatcher,
    remove_repeated_passages,
)
from sitesync.llm.suffix_array import build_permuted_lcp, build_suffix_array
from sitesync.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    to_multiset,
    create_test_df,
    edge_case_rows,
    generate_text,
    split_words,
)


def reference_remove_repeats(rows, tokenize, window_size, *, within_document):
    """Yield the ID, token count, removed spans and retained tokens for each row."""

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - window_size + 1):
            sort_key = (doc_id is None, doc_id or 0, start * within_document)
            yield start, tokens[start : start + window_size], sort_key

    first_occurrence = {}
    for doc_id, text in rows:
        for _, content, sort_key in iter_windows(doc_id, tokenize(text)):
            first_occurrence[content] = min(
                sort_key, first_occurrence.get(content, sort_key)
            )
    for doc_id, text in rows:
        tokens = tokenize(text)
        removal_mask = [False] * len(tokens)
        for start, content, sort_key in iter_windows(doc_id, tokens):
            if first_occurrence[content] < sort_key:
                removal_mask[start : start + window_size] = [True] * window_size
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), kept_tokens


def expected_bytes(rows, window_size):
    results = reference_remove_repeats(
        rows, lambda text: (text or "").encode(), window_size, within_document=True
    )
    return to_multiset((*fields, bytes(kept_bytes)) for *fields, kept_bytes in results)


def expected_words(rows, window_size):
    results = reference_remove_repeats(
        rows, lambda text: tuple(split_words(text)), window_size, within_document=False
    )
    return to_multiset(
        (*fields, " ".join(kept_words)) for *fields, kept_words in results
    )


def collect_results(df):
    return to_multiset(
        (*row[:2], tuple(map(tuple, row.removed)), row[3]) for row in df.collect()
    )


def overlapping_repeat_rows():
    """Return rows with duplicates, shifted passages, a shared line, periodic text and edge cases."""
    passage = generate_text(1, 80)
    line = generate_text(2, 24)
    rng = random.Random(0)
    rows = [(doc_id, generate_text(3, 120)) for doc_id in range(100, 140)]
    rows += [
        (n, f"{generate_text(n, n - 200)} {passage} {generate_text(-n, 9)}")
        for n in range(200, 262)
    ]
    rows += [
        (n, f"{generate_text(n, 40)} {line}\n{generate_text(n + 50, 40)}")
        for n in range(300, 340)
    ]
    rows += [(n, " ".join(rng.choices("ab", (30, 1), k=150))) for n in range(400, 420)]
    rows += [
        (500, "é" * 20_000),
        (501, "ha " * 18_000),
        (502, "ha " * 60),
        (None, passage),
    ]
    return [
        *rows,
        (503, generate_text(4, 60) * 2),
        (950, generate_text(904, 17_000)),
        *edge_case_rows(),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=300).map(str.encode),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)]
    assert build_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_vectorized_path_matches_naive_sort():
    text = (generate_text(1, 900) * 2 + generate_text(2, 900)).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=12, max_size=40), min_size=1, max_size=9),
    st.integers(1, 12),
)
def test_anchor_extension_finds_all_windows_seen_in_earlier_texts(texts, window_size):
    indices = list(range(len(texts)))
    shard = pa.record_batch(
        {"rank": indices, "start": indices, "text": [*map(" ".join, texts)]}
    )
    expected = [
        len(substring := text[start : start + window_size]) == window_size
        and any(substring in earlier_text for earlier_text in texts[:i])
        for i, text in enumerate(texts)
        for start in range(len(text))
    ]
    assert CoverMatcher(window_size).repeats(shard)[0].tolist() == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000], ids=["whole", "split"])
def test_removes_repeated_bytes_regardless_of_shard_size(spark, shard_bytes):
    result = remove_repeated_bytes(
        create_test_df(spark, overlapping_repeat_rows()), shard_bytes=shard_bytes
    )
    assert collect_results(result) == expected_bytes(overlapping_repeat_rows(), 100)


@pytest.mark.parametrize("shard_bytes", [1 << 22, 2000], ids=["whole", "split"])
def test_removes_repeated_passages_regardless_of_shard_size(spark, shard_bytes):
    result = remove_repeated_passages(
        create_test_df(spark, overlapping_repeat_rows()), shard_bytes=shard_bytes
    )
    assert collect_results(result) == expected_words(overlapping_repeat_rows(), 50)


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "cdefg"),
        (4, "+abcd+"),
        (5, "-abcde-"),
        (6, "x" * 7),
    ]
    result = remove_repeated_bytes(create_test_df(spark, rows), min_bytes=5).orderBy(
        "doc_id"
    )
    kept_bytes = [row.kept for row in result.collect()]
    assert kept_bytes == [b"abcde", b"fghij", b"cdefg", b"+abcd+", b"--", b"x"]


def test_passage_matching_ignores_whitespace_and_is_case_sensitive(spark):
    rows = [(1, "a b c a b c"), (2, "x a\n b\tc y"), (3, "A b c"), (4, "a b")]
    result = remove_repeated_passages(create_test_df(spark, rows), min_words=3).orderBy(
        "doc_id"
    )
    assert [row.text for row in result.collect()] == [
        "a b c a b c",
        "x y",
        "A b c",
        "a b",
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "null"])
def test_handles_empty_and_null_input(spark, remove, rows):
    actual = remove(create_test_df(spark, rows)).collect()
    assert [row[:3] for row in actual] == [(None, 0, [])] * len(rows)
