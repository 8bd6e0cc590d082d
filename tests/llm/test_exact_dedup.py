"""Test merge-tree exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sitesync.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    to_multiset,
    create_test_df,
    edge_case_rows,
    generate_text,
    split_words,
)

ROWS = [
    *(
        (doc_id, generate_text(doc_id % 40, 9) + " " * (doc_id % 3))
        for doc_id in range(300)
    ),
    *((doc_id, "the same again") for doc_id in range(300, 500)),
    (501, "a b"),
    (500, "ab "),
    (502, "Ab"),
    (503, "a\xa0b"),
    (None, "a\nb"),
    *edge_case_rows(),
]
OUTPUT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "digest"]


def expected():
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).digest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    ("partitions", "rounds_per_exchange"), [(1, 4), (7, 1), (19, 2)]
)
def test_groups_are_independent_of_merge_tree_shape(
    spark, partitions, rounds_per_exchange
):
    docs_df = create_test_df(spark, ROWS).repartition(partitions)
    result_df = find_exact_duplicates(docs_df, rounds_per_exchange=rounds_per_exchange)
    assert to_multiset(result_df.select(OUTPUT_COLUMNS).collect()) == to_multiset(
        expected()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("00" * 32))
    result_df = find_exact_duplicates(create_test_df(spark, ROWS)).select(
        OUTPUT_COLUMNS[:-1]
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        row[:-1] for row in expected()
    )


def test_whitespace_is_significant_when_ignore_spacing_is_false(spark):
    docs_df = create_test_df(spark, [(3, "a b"), (2, "a b"), (1, "ab")])
    result_df = find_exact_duplicates(docs_df, ignore_spacing=False).select(
        "doc_id", "keep_id"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 2, 3: 2}


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = create_test_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        row[:1] for row in expected() if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_test_df(spark, [])).collect() == []
