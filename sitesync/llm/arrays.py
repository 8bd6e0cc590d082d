"""Vectorized operations on ragged arrays, stored as flat values plus segment offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> _LAST_SHIFT
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Booleans are summed as integers."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per group, returning sorted groups, starts and ends."""
    if not len(groups):
        return groups, starts, ends
    stride = int(ends.max()) + 1
    group_offsets = groups.astype(np.int64) * stride
    starts = np.sort(starts + group_offsets)
    ends = np.sort(ends + group_offsets)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return starts // stride, starts % stride, ends % stride


def reduce_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The combined sub-windows may overlap."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of 64-bit hashes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift, multiplier = _MIX_STEPS[0]
        combined = left >> shift
        combined ^= left
        combined *= multiplier
        combined += right
        return combined

    return reduce_windows(hashes, window_size, combine_hashes)


def window_ids(ids: np.ndarray, window_size: int) -> np.ndarray:
    """Dictionary-encode sliding windows of ids. Codes match exactly when the windows are equal."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(
            left.astype(np.int64) << 32 | right
        ).indices.to_numpy()

    return reduce_windows(ids, window_size, encode_pairs)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def numbers(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_binary_array`` into values and offsets, treating nulls as empty."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
