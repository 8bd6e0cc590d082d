"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitesync.llm.minhash import CirculantMinHash
from sitesync.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from sitesync.llm.words import Words
from tests.llm.corpus import (
    to_multiset,
    create_test_df,
    edge_case_rows,
    generate_text,
    split_words,
)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def shingles(text):
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return to_multiset(
        (rows[i][0], len(shingle_sets[i]), rows[root][0], i == root)
        for i, root in enumerate(labels)
    )


def borderline_rows():
    """Return clusters with many pairs near the Jaccard threshold, plus a long transitive chain."""
    rng, rows = random.Random(1), []
    for doc_id in range(120):
        words = numbered_words("w", 0, 100).split()
        for position in rng.sample(range(0, 100, 9), rng.randint(2, 5)):
            words[position] = rng.choice("xy")
        rows.append((doc_id, " ".join(words)))
    rows += [(200 + n, numbered_words("c", 10 * n, 10 * n + 84)) for n in range(25)]
    rows += [
        (300 + n, f"{numbered_words('b', 0, 60)} {generate_text(n, 5 + n)}")
        for n in range(40)
    ]
    rows += [(400 + n, generate_text(400, 30)) for n in range(30)]
    rows += enumerate(["Two words", "two\nWORDS ", "two words more", "É", "é"], 500)
    return rows + edge_case_rows()


@pytest.mark.parametrize("tile_shingles", [100_000, 700], ids=["whole", "tiled"])
def test_components_match_brute_force(spark, tile_shingles):
    components_df = find_near_duplicates(
        create_test_df(spark, borderline_rows()), tile_shingles=tile_shingles
    )
    actual_df = components_df.select("doc_id", "n_shingles", "component_id", "kept")
    assert to_multiset(actual_df.collect()) == brute_force_dedup(borderline_rows())


def test_jaccard_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    rows = [(1, numbered_words("a", 0, 104)), (2, numbered_words("a", 0, 79))]
    rows += [
        (3, numbered_words("b", 0, 104)),
        (4, numbered_words("b", 0, 78)),
        (3, numbered_words("b", 0, 104)),
    ]
    docs = create_test_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, sorted(row.doc_id for row in deduped_df.collect())) == (
        docs.columns,
        [1, 3, 4],
    )


def test_texts_sharing_only_boilerplate_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr("sitesync.llm.near_dedup._around_majorities")
    rows = [
        (n, f"{numbered_words('b', 0, 60)} {numbered_words(f'own{n}-', 0, 12)}")
        for n in range(3000)
    ]
    assert find_near_duplicates(create_test_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        numbered_words(f"t{pair}-", start, start + 144)
        for pair in range(200)
        for start in (0, 20)
    ]
    minhash = CirculantMinHash()
    sizes, signatures = minhash.sign(Words.of(pa.array(texts)))
    buckets = minhash.buckets(signatures)
    assert set(sizes) == {140}
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.01)
    assert np.mean(buckets[::2] == buckets[1::2]) == pytest.approx(0.75**4, abs=0.02)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_test_df(spark, [])).collect() == []
