"""Tests that each report matches its SQL or Python reference on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitesync.llm.documents import read_table
from sitesync.llm.queries import (
    exact_copies_report,
    near_copies_report,
    packing_report,
    repeated_bytes_report,
    repeated_passages_report,
    source_mix_report,
)
from sitesync.llm.recipe import word_encoding
from tests.llm.corpus import to_multiset, run_reference_sql, split_words
from tests.llm.test_repeats import expected_bytes

QUERIES_WITH_SQL_DEFINITION = [
    exact_copies_report,
    repeated_passages_report,
    near_copies_report,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL_DEFINITION)
def test_report_matches_reference_sql(spark, small_dir, query):
    assert to_multiset(query(spark, small_dir).collect()) == run_reference_sql(
        query, small_dir
    )


@pytest.fixture(scope="module")
def samples(spark, small_dir):
    return read_table(spark, small_dir).select("doc_id", "text", "source").collect()


def test_repeated_bytes_report_matches_reference_counts_and_hashes(
    spark, small_dir, samples
):
    assert to_multiset(
        repeated_bytes_report(spark, small_dir).collect()
    ) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in expected_bytes(
            [row[:2] for row in samples], 100
        )
    )


def test_packing_report_matches_checksums_and_fills_sequences(
    spark, small_dir, samples
):
    tokenizer = Tokenizer.from_file(word_encoding().path)
    expected = []
    for doc_id, text, _ in samples:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    packed = packing_report(spark, small_dir).collect()
    assert to_multiset(row[:5] for row in packed) == to_multiset(expected)
    assert (
        len({row.sequence_id for row in packed})
        < sum(row.length for row in packed) / 2048 + 2
    )


def test_source_mix_report_meets_source_targets(spark, small_dir, samples):
    sizes = Counter()
    source_by_doc_id = {row.doc_id: row.source for row in samples}
    for row in samples:
        sizes[row.source] += len(split_words(row.text))
    weights = dict(zip(sorted(sizes), cycle((3, 1, 2))))
    low, high = 0, 2 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {name: min(scale * weights[name], 2 * sizes[name]) for name in sizes}
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )

    sampled_words = Counter()
    for row in source_mix_report(spark, small_dir).collect():
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    # The tolerance is wide because each source has only ten documents and none is truncated.
    assert sampled_words == pytest.approx(targets, rel=0.1)
