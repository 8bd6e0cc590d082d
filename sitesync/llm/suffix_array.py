"""Suffix array (SA-IS) and longest common prefix (LCP) array construction for a single shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

from __future__ import annotations

import numpy as np

from sitesync.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums

_EMPTY = -1
# A vectorized step induces from up to 2**_STEP_BITS slots. Below _SHORT_STEP, a loop is faster.
_STEP_BITS = 15
_SHORT_STEP = 48
_WORD_CHUNK_SIZE = 1 << 17


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order for small non-negative integers."""
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same byte, the length is one less than at the previous text
    position. Only the remaining, irreducible lengths are computed by comparing bytes.
    """
    positions = np.arange(len(data))
    predecessor = np.full(len(data), len(data))
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (positions > 0)
        & (predecessor > 0)
        & (np.roll(data, 1) == data[predecessor - 1])
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_end = np.zeros(len(data), np.int64)
    match_end[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_end) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. ``symbols`` must end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    if not len(lms_starts):
        return np.zeros(1, np.int64)

    by_symbol = (
        np.sort(symbols[lms_starts].astype(np.int64) << 32 | lms_starts) & 0xFFFFFFFF
    )
    by_substring = _induced_sort(symbols, is_s_type, by_symbol)
    sorted_lms = by_substring[is_lms[by_substring]]
    ranks = _rank_lms_substrings(
        symbols, lms_starts, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if ranks.max() + 1 < len(lms_starts):
        sorted_lms = lms_starts[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols shares one type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted order."""
    lengths = (np.diff(starts, append=starts[-1]) + 1)[order]
    starts = starts[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_length]
    left = concat_ranges(starts[same_length], sizes)
    right = left + np.repeat(starts[same_length + 1] - starts[same_length], sizes)
    is_new = np.ones(len(starts), bool)
    is_new[same_length + 1] = (
        segment_sums(symbols[left] != symbols[right], sizes_to_offsets(sizes)) > 0
    )
    ranks = np.empty(len(starts), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the LMS seeds, then the S-type suffixes from the L-type.

    The second pass scans right to left, implemented as the same scan over the reversed alphabet.
    """
    ascending = _induce(symbols, ~is_s_type, seeds)
    unplaced = np.append(is_s_type[:-1], False)
    return _induce(
        symbols.max() - symbols, unplaced, ascending[~unplaced[ascending]][::-1]
    )[::-1]


def _induce(
    buckets: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the suffixes in ``induce_mask`` from sorted ``seeds`` placed at the bucket tails.

    For each scanned suffix, the suffix one position to its left goes into the first free slot of
    its own bucket. All slots before the next empty one are final, so they are processed in one
    vectorized step.
    """
    seed_buckets = buckets[seeds]
    alphabet_size = buckets.max() + 1
    induced_counts = np.bincount(buckets, induce_mask, alphabet_size).astype(np.int64)
    bucket_heads = sizes_to_offsets(
        induced_counts + np.bincount(seed_buckets, minlength=alphabet_size)
    )
    slots = np.full(bucket_heads[-1], _EMPTY)
    slots[np.arange(len(seeds)) + induced_counts.cumsum()[seed_buckets]] = seeds
    target_buckets = np.append(
        np.int32(_EMPTY), (buckets[:-1] + 1) * induce_mask[:-1] + _EMPTY
    )

    cursor, lookahead = 0, 1 << _STEP_BITS
    while cursor < len(slots):
        ready = slots[cursor : cursor + lookahead]
        if ready[first_empty := ready.argmin()] == _EMPTY:
            ready = ready[:first_empty]
        if len(ready) < _SHORT_STEP:
            ready = slots[cursor : cursor + 4 * _SHORT_STEP]
            _place_sequential(
                ready.data, target_buckets.data, bucket_heads.data, slots.data
            )
        else:
            _place_vectorized(ready, target_buckets, bucket_heads, slots)
        cursor = cursor + len(ready)
        lookahead = min(4 * len(ready), 1 << _STEP_BITS)
    return slots


def _place_sequential(
    suffixes: memoryview,
    target_buckets: memoryview,
    bucket_heads: memoryview,
    slots: memoryview,
) -> None:
    for suffix in suffixes:
        if (bucket := target_buckets[suffix]) != _EMPTY:
            slots[bucket_heads[bucket]] = suffix - 1
            bucket_heads[bucket] += 1


def _place_vectorized(
    suffixes: np.ndarray,
    target_buckets: np.ndarray,
    bucket_heads: np.ndarray,
    slots: np.ndarray,
) -> None:
    buckets = target_buckets[suffixes]
    (indices,) = (buckets != _EMPTY).nonzero()
    sort_keys = buckets[indices].astype(np.int64) << _STEP_BITS | indices
    sort_keys.sort()
    buckets = sort_keys >> _STEP_BITS
    indices = sort_keys & ((1 << _STEP_BITS) - 1)
    position = np.arange(len(sort_keys))
    bucket_start = position.copy()
    bucket_start[1:] *= buckets[1:] != buckets[:-1]
    slots[bucket_heads[buckets] + position - np.maximum.accumulate(bucket_start)] = (
        suffixes[indices] - 1
    )
    np.add.at(bucket_heads, buckets, 1)


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes by comparing 8-byte words."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pending = np.flatnonzero(max_lengths)
    width = 1
    while len(pending):
        offsets = lengths[pending, None] + 8 * np.arange(width)
        diff = words.take(left[pending, None] + offsets, mode="clip")
        diff ^= words.take(right[pending, None] + offsets, mode="clip")
        first_mismatch = (diff != 0).argmax(axis=1)
        diff_bits = diff[np.arange(len(pending)), first_mismatch]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lengths[pending] += np.where(
            diff_bits, 8 * first_mismatch + equal_bytes, 8 * width
        )
        pending = pending[(diff_bits == 0) & (lengths[pending] < max_lengths[pending])]
        width = min(2 * width, 1 + _WORD_CHUNK_SIZE // (len(pending) + 1))
    return np.minimum(lengths, max_lengths)
