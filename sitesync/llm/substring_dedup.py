"""Cross-document passage deduplication using anchors sampled at difference-cover positions.

A difference cover is a set of residues modulo a period whose differences yield every residue. For
any shift between two copies of a passage, each period has an offset that is sampled in both copies.
See Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking" (2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sitesync.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from sitesync.llm.batches import Columns, map_batches
from sitesync.llm.documents import keyed, text_or_empty
from sitesync.llm.repeat_search import (
    SPANS_TYPE,
    Anchors,
    compute_removal_mask,
    with_repeated_spans,
)
from sitesync.llm.words import Words

# Singer's perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, shard_bytes: int = 1 << 22
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Only short n-grams at cover positions are hashed, about a fifth of all positions for 50 words.
    The text around shared anchors is shuffled into shards of about ``shard_bytes``, where each
    anchor is extended word by word in both directions. Passages are matched against the original
    input, and repeats within a single document are kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (the merged word spans, as
    ``start`` and exclusive ``end``) and ``text`` (the remaining words, joined by single spaces).

    Null text is treated as empty, and null ids sort last. Rows with the same id, identical or not,
    are not deduplicated against each other. Other columns are ignored, and empty input produces
    empty output. Texts are never truncated.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = keyed(docs.select("doc_id", "text"), text_or_empty())
    texts_with_spans = with_repeated_spans(texts, CoverMatcher(min_words), shard_bytes)
    schema = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, text string"
    return map_batches(texts_with_spans, _remove_spans, schema)


@dataclass(frozen=True)
class CoverMatcher:
    """Matches word windows using the aligned anchor that any two equal windows share."""

    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span at least a third of a window, to stay selective."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (period - 1) <= 2 * self.window
        )

    def anchors(self, texts: pa.Array, whole: bool) -> Anchors:
        words = Words.of(texts)
        start_offsets = np.zeros(len(texts), np.int64)
        row, position, hashes = self._sample(
            words, start_offsets, 1 if whole else self.period
        )
        word_index = position - words.offsets[row]
        first = word_index if whole else np.maximum(word_index - self.period + 1, 0)
        count = np.minimum(word_index, words.counts[row] - self.window) - first + 1
        return Anchors(row, first, count, hashes, np.ones(len(row), np.int32))

    def _sample(
        self, words: Words, start_offsets: np.ndarray, period: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's row, position and hash, numbering words from ``start_offsets``."""
        anchor_length = self.window - period + 1
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        position = np.flatnonzero(
            in_cover[concat_ranges(start_offsets, words.counts) % period]
        )
        row = segment_ids(words.offsets)[position]
        in_bounds = (position + anchor_length <= words.offsets[row + 1]) & (
            words.counts[row] >= self.window
        )
        row = row[in_bounds]
        position = position[in_bounds]
        word_hashes = words.hashes()
        hashes = np.zeros(len(row), np.uint64)
        for offset in range(anchor_length):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[offset:][position]
        return row, position, hashes

    def cut(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        words, sizes = Words.of(texts), ends - starts
        selected = words.values.take(concat_ranges(words.offsets[rows] + starts, sizes))
        return Words(selected, sizes_to_offsets(sizes)).joined()

    def repeats(self, shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(shard["text"])
        row, position, hashes = self._sample(
            words, shard["start"].to_numpy(), self.period
        )

        # Terminate each segment with a unique sentinel so that no match crosses a boundary.
        sentinels = -1 - np.arange(len(words.offsets), dtype=np.int32)
        ids = np.pad(
            np.insert(words.ids, words.offsets, sentinels),
            self.window,
            constant_values=-1,
        )
        rank = shard["rank"].to_numpy()[row]
        is_repeat = self._extend(ids, position + row + 1 + self.window, rank, hashes)
        return is_repeat[ids >= 0], words.offsets

    def _extend(
        self, ids: np.ndarray, position: np.ndarray, rank: np.ndarray, group: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions whose window equals a window of lower rank.

        Each anchor covers the windows that start ``min_shift`` to ``max_shift`` words before it. It
        is extended against the lowest-ranked anchor in its group, which resolves the windows inside
        that match. Its remaining windows contain the mismatched word, so they can only equal
        windows of anchors with the same mismatch. Those anchors form the next iteration's groups.
        """
        is_repeat = np.zeros(len(ids), bool)
        windows = sliding_window_view(ids, self.window)
        min_shift = np.zeros(len(position), int)
        max_shift = np.full(len(position), self.period - 1)
        mismatch_key = np.zeros(len(position), int)
        while len(position):
            order = np.lexsort((rank, mismatch_key, group))
            group_offsets = run_offsets(group[order], mismatch_key[order])
            group = segment_ids(group_offsets)
            leader = order[group_offsets[group]]
            is_follower = order != leader
            member, leader, group = (
                order[is_follower],
                leader[is_follower],
                group[is_follower],
            )
            member_pos, leader_pos, is_later = (
                position[member],
                position[leader],
                rank[member] > rank[leader],
            )
            rank, min_shift, max_shift = (
                rank[member],
                min_shift[member],
                max_shift[member],
            )

            right_len = _count_leading_matches(
                windows[member_pos] == windows[leader_pos]
            )
            left_equal = (
                windows[member_pos - self.window] == windows[leader_pos - self.window]
            )
            left_len = _count_leading_matches(left_equal[:, ::-1])
            max_matched_shift = np.minimum(max_shift, left_len)
            n_matched = np.maximum(
                max_matched_shift - np.maximum(min_shift, self.window - right_len) + 1,
                0,
            )
            is_repeat[
                concat_ranges(member_pos - max_matched_shift, n_matched * is_later)
            ] = True

            min_shift = np.append(np.maximum(min_shift, left_len + 1), min_shift)
            max_shift = np.append(
                max_shift, np.minimum(max_matched_shift, self.window - right_len - 1)
            )
            mismatch_offset, pending = (
                np.append(-left_len - 1, right_len),
                min_shift <= max_shift,
            )
            position, rank, group = (
                np.tile(column, 2)[pending] for column in (member_pos, rank, group)
            )
            min_shift = min_shift[pending]
            max_shift = max_shift[pending]
            mismatch_offset = mismatch_offset[pending]
            mismatch_key = (mismatch_offset << 32) + ids[position + mismatch_offset]
        return is_repeat


def _count_leading_matches(is_equal: np.ndarray) -> np.ndarray:
    return np.where(is_equal.all(axis=1), is_equal.shape[1], is_equal.argmin(axis=1))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    removed, keep_mask = compute_removal_mask(batch["spans"], words.offsets)
    kept_words = Words(
        words.values.filter(keep_mask),
        sizes_to_offsets(segment_sums(keep_mask, words.offsets)),
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "removed": removed,
        "text": kept_words.joined(),
    }
