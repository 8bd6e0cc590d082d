"""Exact text deduplication by merging sorted runs of digests in a binomial tree."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from sitesync.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    segment_ids,
    run_offsets,
    segment_sums,
)
from sitesync.llm.batches import Columns, map_batches, map_groups
from sitesync.llm.documents import (
    KEY,
    rank_to_doc_id,
    keyed,
    select_documents,
    text_or_empty,
)
from sitesync.operators.joins import lookup_join
from sitesync.sources.workspace import materialize_as_parquet

# A fingerprint is a SHA-256 digest plus two collision checks: a second hash and the byte length.
_FINGERPRINT_DTYPE = np.dtype("S48")
# Among duplicates, the entry that sorts first by these columns is kept.
_PRIORITY_COLUMNS = ("precedence", *KEY, "row")
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", _FINGERPRINT_DTYPE),
        *((name, np.int64) for name in (*_PRIORITY_COLUMNS, "group_size")),
    ]
)
_RUN_SCHEMA = "cell bigint, entries binary"
_LEAF_RUN_BYTES = 1 << 23
_ENTRIES_PER_CELL = 1 << 19


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignore_spacing: bool = True,
    prefer_longest: bool = True,
    rounds_per_exchange: int = 4,
) -> DataFrame:
    """Group identical texts and mark the row to keep in each group.

    If ``ignore_spacing`` is set, ASCII whitespace is removed before comparison. The row with the
    smallest ``doc_id`` is kept; with ``prefer_longest``, only the rows with the most code points
    are considered.

    Each input partition sorts its fingerprints into runs. In each binomial round, two cells
    (logical partitions) whose ids differ in one bit split their digest range in half and exchange
    runs, so task size and parallelism stay constant. Each shuffle covers ``rounds_per_exchange``
    rounds and is followed by a multiway merge that keeps one entry per text, so a text with
    millions of duplicates is forwarded as one entry per run. Entries are merged only if the digest,
    second hash and length all match.

    Returns one row per input row: its key, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    the SHA-256 ``digest`` of the compared text.

    Null texts are treated as empty, and null ids sort last. Duplicate rows are counted
    individually, and exactly one row per group is ``kept``. Other columns are not compared, texts
    are hashed in full regardless of length, and empty input produces empty output.
    """
    text = text_or_empty()
    normalized_text = _remove_whitespace(text) if ignore_spacing else text
    precedence = -length(text) if prefer_longest else lit(0)
    fingerprints = materialize_as_parquet(
        keyed(
            docs, normalized_text.alias("compared"), precedence.alias("precedence")
        ).select(
            *KEY,
            "precedence",
            _fingerprint(col("compared")).alias("fingerprint"),
            monotonically_increasing_id().alias("row"),
            spark_partition_id().alias("cell"),
        )
    )
    max_cell, n_rows = fingerprints.agg(F.max("cell"), count("*")).first()
    n_rounds = max(max_cell or 1, n_rows // _ENTRIES_PER_CELL).bit_length()
    levels = [
        range(start, min(start + rounds_per_exchange, n_rounds))
        for start in range(0, n_rounds, rounds_per_exchange)
    ]
    runs = map_batches(
        fingerprints, partial(_sort_leaf, levels[0]), _RUN_SCHEMA, _LEAF_RUN_BYTES
    )
    for level in levels[1:]:
        runs = map_groups(
            runs, "cell", partial(_merge_and_exchange, level), _RUN_SCHEMA
        )
    schema = "fingerprint binary, keep_rank bigint, keep_row bigint, group_size bigint"
    duplicate_groups = map_groups(runs, "cell", _build_duplicate_groups, schema)

    return lookup_join(fingerprints, duplicate_groups, ["fingerprint"]).select(
        *KEY,
        rank_to_doc_id("rank").alias("doc_id"),
        rank_to_doc_id(coalesce("keep_rank", "rank")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("keep_row", "row") == col("row")).alias("kept"),
        substring("fingerprint", 1, 32).alias("digest"),
    )


def drop_exact_duplicates(docs: DataFrame, **options: bool | int) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return select_documents(docs, find_exact_duplicates(docs, **options).filter("kept"))


def _remove_whitespace(text: Column) -> Column:
    for char in "\t\n\x0b\x0c\r ":
        text = replace(text, lit(char))
    return text


def _fingerprint(text: Column) -> Column:
    checks = (xxhash64(text), octet_length(text))
    return unhex(concat(sha2(text, 256), *(lpad(F.hex(c), 16, "0") for c in checks)))


def _sort_leaf(rounds: range, batch: pa.RecordBatch) -> Columns:
    entries = np.ones(len(batch), _ENTRY_DTYPE)
    entries["fingerprint"] = flatten_bytes(batch["fingerprint"])[0].view(
        _FINGERPRINT_DTYPE
    )
    for name in _PRIORITY_COLUMNS:
        entries[name] = batch[name]
    cells = batch["cell"].to_numpy()
    runs = [
        _partition_run(rounds, cell, _merge_runs(entries[cells == cell]))
        for cell in np.unique(cells)
    ]
    return {name: pa.concat_arrays(run[name] for run in runs) for name in runs[0]}


def _merge_and_exchange(rounds: range, runs: pa.RecordBatch) -> Columns:
    return _partition_run(
        rounds, runs["cell"][0].as_py(), _merge_runs(_decode_entries(runs))
    )


def _build_duplicate_groups(runs: pa.RecordBatch) -> Columns:
    entries = _merge_runs(_decode_entries(runs))
    entries = entries[entries["group_size"] > 1]
    return {
        "fingerprint": to_binary_array(
            entries["fingerprint"], np.arange(len(entries) + 1)
        ),
        "keep_rank": entries["rank"],
        "keep_row": entries["row"],
        "group_size": entries["group_size"],
    }


def _decode_entries(runs: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(runs["entries"])[0].view(_ENTRY_DTYPE)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge sorted runs into one, keeping the highest-priority entry per fingerprint.

    The stable sort detects presorted runs and merges them.
    """
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    offsets = run_offsets(entries["fingerprint"])
    priority_order = np.lexsort(
        [*(entries[name] for name in reversed(_PRIORITY_COLUMNS)), segment_ids(offsets)]
    )
    merged = entries[priority_order[offsets[:-1]]]
    merged["group_size"] = segment_sums(entries["group_size"], offsets)
    return merged


def _partition_run(rounds: range, cell: int, entries: np.ndarray) -> Columns:
    """Split a run by target cell. Round ``r`` copies bit ``r`` of the digest into the cell id."""
    prefixes = entries["fingerprint"].astype("S4").view(">u4").astype(np.int64)
    target_cells = np.full(len(entries), cell, np.int64)
    for bit in rounds:
        target_cells = target_cells & ~(1 << bit) | (prefixes >> (31 - bit) & 1) << bit
    offsets = run_offsets(target_cells)
    return {
        "cell": pa.array(target_cells[offsets[:-1]]),
        "entries": to_binary_array(entries, offsets),
    }
