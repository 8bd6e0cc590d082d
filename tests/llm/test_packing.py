"""Tests that bin packing is optimal on small inputs and packed sequences preserve every token."""

import random
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitesync.llm import tokenizing
from sitesync.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from sitesync.llm.packing import assemble_sequences, pack_pieces
from sitesync.llm.recipe import word_encoding
from sitesync.llm.tokenizing import Encoding, tokenize_documents, resolve_tokenizer_path
from tests.llm.corpus import to_multiset, create_test_df, edge_case_rows, generate_text


def optimal_bin_packing(sizes, capacity):
    """Return the minimum bin count, using bitmask DP over (bin count, last bin fill) states."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = (
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best.append(
            min(
                (b, f + s) if f + s <= capacity else (b + 1, s)
                for b, f, s in prev_states
            )
        )
    return best[-1][0]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 14), max_size=11)
)
def test_bin_completion_is_optimal(sizes):
    bins = pack_sizes(sizes, 30, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert lower_bound(sizes, 30) <= len(bins) == optimal_bin_packing(sizes, 30)


def test_bin_completion_beats_best_fit_and_falls_back_without_step_budget():
    sizes = random.Random(0).choices(range(300, 1000), k=3000)
    best_fit_bins = best_fit_decreasing(sizes, 2048)
    completion_bins = pack_sizes(sizes, 2048, max_steps=60_000)
    assert len(completion_bins) < (len(best_fit_bins) + lower_bound(sizes, 2048)) / 2
    assert sorted(chain(*completion_bins)) == sorted(sizes)
    assert pack_sizes(sizes, 2048, max_steps=0) == best_fit_bins


@pytest.mark.parametrize("by_word", [True, False])
def test_sequences_contain_every_document_piece(spark, by_word):
    bpe_encoding = Encoding(
        resolve_tokenizer_path("byte_bpe_50k.json"), end_id=50256, id_bytes=2
    )
    encoding, id_dtype = (word_encoding(), "<u4") if by_word else (bpe_encoding, "<u2")
    rows = [(i, generate_text(i, i)) for i in range(90)] + edge_case_rows()
    rows += [(100 + n, "a " * n) for n in (62, 63, 64, 127)]
    rows.append((99, "IT'S e\u0301 \u0301 ΟΔΟΣ İ <|endoftext|>x \u3000 ' s 12,5"))
    tokenizer, expected = Tokenizer.from_file(encoding.path), []
    for doc_id, text in rows:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            encoding.end_id,
        )
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed = pack_pieces(
        tokenize_documents(create_test_df(spark, rows), encoding, 64),
        64,
        shard_pieces=500,
    )
    sequences = {
        r[0]: np.frombuffer(r.ids, id_dtype)
        for r in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(piece[-1]) for piece in expected
    )
    assert to_multiset(expected) == to_multiset(
        (*row[:3], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in packed.collect()
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(word_encoding().path)
    encoder = tokenizing._CachingWordEncoder(tokenizer)
    for text in (generate_text(seed, 200) for seed in range(5)):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="spacing"):
        tokenizing._CachingWordEncoder(
            Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
        )


def test_passes_through_other_columns_and_rejects_oversized_pieces(spark):
    pieces = create_test_df(
        spark, [(3, 9), (3, 9), (6, None)], "length int, offset int"
    )
    packed = pack_pieces(pieces, 6)
    assert packed.columns == [*pieces.drop("offset").columns, "sequence_id", "offset"]
    assert to_multiset(packed.select("length", "offset").collect()) == to_multiset(
        [(3, 0), (3, 3), (6, 0)]
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 5)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_documents(create_test_df(spark, []), word_encoding(), 8), 8
        ).collect()
        == []
    )
