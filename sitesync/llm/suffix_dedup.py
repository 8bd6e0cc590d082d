"""Byte-level exact substring deduplication using one suffix array per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitesync.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix,
    sizes_to_offsets,
    reduce_windows,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    window_hashes,
)
from sitesync.llm.batches import Columns, map_batches
from sitesync.llm.documents import KEY, keyed, text_or_empty
from sitesync.llm.repeat_search import (
    BLOCK_SIZE,
    SPANS_TYPE,
    Anchors,
    compute_removal_mask,
    with_repeated_spans,
)
from sitesync.llm.suffix_array import build_permuted_lcp, build_suffix_array

_BYTE_HASHES = mix(np.arange(1, 257))
_NO_WINDOW = np.iinfo(np.int64).max
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur earlier in the corpus.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in
    the same document. Texts are compared as UTF-8 bytes, matches never cross documents, and
    substrings are matched against the original input. Candidate duplicates are shuffled into shards
    of about ``shard_bytes``. In a shard's suffix array, equal substrings are adjacent entries with
    a long common prefix, and only the earliest is kept.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the merged byte spans, as
    ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes; a removal may split a
    multi-byte character).

    Null text is treated as empty, and null ids sort last. Duplicate rows count as one document and
    get the same result; distinct rows with the same id are ordered by hash. Other columns are
    ignored, and empty input produces empty output. Texts are never truncated.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = keyed(
        docs.select("doc_id", "text"), text_or_empty().cast("binary").alias("text")
    )
    texts_with_spans = with_repeated_spans(texts, SuffixMatcher(min_bytes), shard_bytes)
    schema = f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary"
    return map_batches(texts_with_spans, _remove_spans, schema)


@dataclass(frozen=True)
class SuffixMatcher:
    """Anchors each byte window by its minimizer: the lowest-hash substring a third of its length."""

    window: int

    def anchors(self, texts: pa.Array, whole: bool) -> Anchors:
        data, offsets = flatten_bytes(texts)
        anchor_length = self.window if whole else -(-self.window // 3)
        blocks = [
            self._minimizers(
                data[start : start + BLOCK_SIZE + self.window - 1], anchor_length
            )
            for start in range(0, len(data) + 1, BLOCK_SIZE)
        ]
        counts, hashes = map(np.concatenate, zip(*blocks, strict=True))

        # Split the runs at text boundaries and after each text's last full window.
        run_bounds = sizes_to_offsets(counts)
        window_ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([run_bounds, offsets, window_ends]))
        row = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        is_valid = (boundaries[:-1] < boundaries[1:]) & (
            boundaries[:-1] < window_ends[row]
        )
        row = row[is_valid]
        starts = boundaries[:-1][is_valid]
        counts = np.diff(boundaries)[is_valid]
        hashes = hashes[np.searchsorted(run_bounds, starts, "right") - 1]

        # Merge adjacent runs with the same minimizer hash, which are common in periodic text.
        merged = run_offsets(row, hashes, starts // BLOCK_SIZE)
        row = row[merged[:-1]]
        starts = starts[merged[:-1]]
        hashes = hashes[merged[:-1]]
        return Anchors(
            row,
            starts - offsets[row],
            segment_sums(counts, merged),
            hashes,
            np.diff(merged),
        )

    def _minimizers(
        self, data: np.ndarray, anchor_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each minimizer's run length in windows and its hash. Ties pick the leftmost."""
        hashes = window_hashes(_BYTE_HASHES.take(data), anchor_length)
        packed_keys = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = reduce_windows(
            packed_keys, self.window - anchor_length + 1, np.minimum
        )
        run_bounds = run_offsets(min_keys)
        return np.diff(run_bounds), hashes[min_keys[run_bounds[:-1]] & _LOW_32_MASK]

    def cut(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        sizes = ends - starts
        return to_binary_array(
            data[concat_ranges(offsets[rows] + starts, sizes)], sizes_to_offsets(sizes)
        )

    def repeats(self, shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(shard["text"])
        doc_index = segment_ids(run_offsets(*(shard[name].to_numpy() for name in KEY)))
        position_key = concat_ranges(
            doc_index << 32 | shard["start"].to_numpy(), np.diff(offsets)
        )
        tail_lengths = np.full(len(shard), self.window - 1)
        position_key[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
            _NO_WINDOW
        )

        suffix_array = build_suffix_array(data)
        is_run_start = build_permuted_lcp(data, suffix_array) < self.window
        run_starts = np.flatnonzero(is_run_start[suffix_array])
        position_key = position_key[suffix_array]
        earliest = np.repeat(
            np.minimum.reduceat(position_key, run_starts),
            np.diff(run_starts, append=len(data)),
        )
        is_repeat = np.zeros(len(data), bool)
        is_repeat[suffix_array] = (position_key > earliest) & (
            position_key != _NO_WINDOW
        )
        return is_repeat, offsets


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    removed, keep_mask = compute_removal_mask(batch["spans"], offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": removed,
        "kept": to_binary_array(
            data[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))
        ),
    }
