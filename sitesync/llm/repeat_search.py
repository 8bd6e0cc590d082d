"""Distributed search for repeated text windows that co-locates equal windows and handles skew.

Equal windows share an anchor, a hash of part of their content. A window whose anchors are unique
cannot be a duplicate and is not shuffled. Each shared anchor is assigned an owner, one of the
locations where it occurs, and windows are partitioned by their anchors' owners. Adjacent windows
usually have the same owner, so they are shuffled as one text segment. Each shard then compares the
actual text.

A skewed owner, whose segments exceed the shard size, is split into parts. Each part finds its local
repeats and forwards the remaining windows. A second and final round anchors those by their full
content and makes the earliest occurrence the owner, so only the owner is replicated to every part.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sitesync.llm.arrays import (
    to_list_array,
    merge_spans,
    segment_ids,
    run_offsets,
    to_struct_array,
)
from sitesync.llm.batches import Columns, map_batches, map_groups
from sitesync.llm.documents import KEY, KEY_SCHEMA, rank_to_doc_id
from sitesync.operators.joins import broadcast_if_within_limit, lookup_join
from sitesync.sources.workspace import materialize_as_parquet, scratch_tables

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Long texts are assigned owners and shuffled in blocks of this many windows.
BLOCK_SIZE = 1 << 14

PersistFn = Callable[[DataFrame], DataFrame]


class Anchors(NamedTuple):
    """Runs of ``count`` windows that share an ``anchor``, starting at ``first`` in text ``row``."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


class Matcher(Protocol):
    """Finds repeats of ``window`` consecutive units, such as bytes or words."""

    window: int

    def anchors(self, texts: pa.Array, whole: bool) -> Anchors:
        """Return anchors shared by equal windows: sparse, or full-window hashes if ``whole``."""

    def cut(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Slice the texts at ``rows`` from ``starts`` to ``ends``, measured in units."""

    def repeats(self, shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the units whose window also occurs earlier, and the segment offsets.

        A shard contains ``text`` segments sorted by document key, each with its ``start`` offset
        in the document.
        """


def with_repeated_spans(
    texts: DataFrame, matcher: Matcher, shard_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and possibly overlapping repeat ``spans`` for keyed ``texts``."""
    with scratch_tables(texts.sparkSession) as persist:
        pieces = texts.withColumns(
            {"start": lit(0), "piece": shiftright(xxhash64(*KEY), 1)}
        )
        results, was_split = _run_search_round(
            pieces, matcher, shard_bytes, persist, last_round=False
        )
        if was_split:
            unresolved = results.filter("NOT repeated").orderBy(*KEY, "start")
            unresolved_pieces = persist(
                unresolved.withColumn("piece", monotonically_increasing_id())
            )
            last_results, _ = _run_search_round(
                unresolved_pieces, matcher, shard_bytes, persist, last_round=True
            )
            results = results.unionByName(last_results)
        spans = collect_set(struct("start", "end")).alias("spans")
        spans_by_doc = materialize_as_parquet(
            results.filter("repeated").groupBy(*KEY).agg(spans)
        )
    return lookup_join(texts, spans_by_doc, KEY).select(
        rank_to_doc_id("rank").alias("doc_id"), "text", "spans"
    )


def compute_removal_mask(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's merged spans and a mask that is true for the units outside them."""
    flat_spans = spans.flatten()
    rows, starts, ends = merge_spans(
        spans.value_parent_indices().to_numpy(),
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
    boundaries = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0, np.diff([0, *boundaries, offsets[-1]])
    )
    merged = to_list_array(
        to_struct_array(start=starts, end=ends),
        np.searchsorted(rows, np.arange(len(offsets))),
    )
    return merged, keep_mask


def _run_search_round(
    pieces: DataFrame,
    matcher: Matcher,
    shard_bytes: int,
    persist: PersistFn,
    *,
    last_round: bool,
) -> tuple[DataFrame, bool]:
    """Return ``repeated`` spans and unresolved ones with their text, and whether an owner was split."""
    segment_schema = f"{KEY_SCHEMA}, start bigint, text {dict(pieces.dtypes)['text']}"
    routes = persist(_route_windows(pieces, matcher, persist, last_round))
    routed = lookup_join(
        pieces.select("piece", *KEY, "start", "text"), routes, ["piece"], "inner"
    )
    schema_with_owner = f"{segment_schema}, owner bigint, is_owner boolean"
    segments = persist(
        map_batches(routed, partial(_extract_segments, matcher), schema_with_owner)
    )

    n_parts = ceil(F.sum(octet_length("text")) / shard_bytes).alias("parts")
    skewed_owners = persist(segments.groupBy("owner").agg(n_parts).filter("parts > 1"))
    n_skewed = skewed_owners.count()
    sharded = (
        lookup_join(
            segments, broadcast_if_within_limit(skewed_owners, n_skewed), ["owner"]
        )
        .withColumn("part", explode(_parts_to_join(last_round)))
        .withColumn("shard", xxhash64("owner", "part"))
        .withColumn("is_final", lit(last_round) | isnull("parts"))
        .select("shard", "is_final", *KEY, "start", "text")
    )
    schema = f"{segment_schema}, end bigint, repeated boolean"
    results = map_groups(
        sharded, "shard", partial(_search_shard, matcher), schema, shard_bytes // 2
    )
    return persist(results), n_skewed > 0


def _route_windows(
    pieces: DataFrame, matcher: Matcher, persist: PersistFn, last_round: bool
) -> DataFrame:
    """Return each piece's runs of windows with a shared anchor, tagged with the anchor's owner."""
    schema = "piece bigint, first int, count int, anchor bigint, occurrences int"
    list_anchors = partial(_list_anchors, matcher, last_round)
    anchors = persist(map_batches(pieces.select("piece", "text"), list_anchors, schema))
    owner = expr("piece" if last_round else f"piece + first DIV {BLOCK_SIZE}")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min(owner).alias("owner"), F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    routes = collect_set(struct("owner", "first", "count")).alias("routes")
    return anchors.join(persist(shared_anchors), "anchor").groupBy("piece").agg(routes)


def _parts_to_join(last_round: bool) -> Column:
    n_parts = coalesce("parts", lit(1))
    hashed_part = array(pmod(xxhash64(*KEY, "start"), n_parts))
    if not last_round:
        return hashed_part
    return when(col("is_owner"), sequence(lit(0), n_parts - 1)).otherwise(hashed_part)


def _list_anchors(matcher: Matcher, whole: bool, batch: pa.RecordBatch) -> Columns:
    anchors = matcher.anchors(batch["text"], whole)
    piece = batch["piece"].take(anchors.row)
    return {
        **anchors._asdict(),
        "piece": piece,
        "anchor": anchors.anchor.view(np.int64),
    }


def _extract_segments(matcher: Matcher, batch: pa.RecordBatch) -> Columns:
    """Merge each piece's adjacent windows by owner into segments, skipping duplicate rows."""
    key_columns = (batch[name].to_numpy() for name in ("piece", *KEY))
    batch = batch.take(run_offsets(*key_columns)[:-1])
    row = batch["routes"].value_parent_indices().to_numpy()
    owner, first, count = (
        field.to_numpy() for field in batch["routes"].flatten().flatten()
    )
    order = np.lexsort((first, owner, row))
    row, owner, first, count = row[order], owner[order], first[order], count[order]
    group_offsets = run_offsets(row, owner, first // BLOCK_SIZE)
    group, starts, ends = merge_spans(segment_ids(group_offsets), first, first + count)
    row, owner = row[group_offsets[group]], owner[group_offsets[group]]
    return {
        **{name: batch[name].take(row) for name in KEY},
        "owner": owner,
        "is_owner": owner == batch["piece"].to_numpy()[row],
        "start": batch["start"].to_numpy()[row] + starts,
        "text": matcher.cut(batch["text"], row, starts, ends + matcher.window - 1),
    }


def _search_shard(matcher: Matcher, shard: pa.RecordBatch) -> Columns:
    shard = shard.sort_by([(name, "ascending") for name in KEY])
    is_repeat, offsets = matcher.repeats(shard)
    boundaries = np.union1d(run_offsets(is_repeat), offsets)
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    starts = boundaries[:-1] - offsets[row]
    ends = (
        np.minimum(boundaries[1:] + matcher.window - 1, offsets[row + 1]) - offsets[row]
    )
    repeated = is_repeat[boundaries[:-1]]
    is_final = np.asarray(shard["is_final"])[row]
    emit_mask = (ends - starts >= matcher.window) & (repeated | ~is_final)
    row, starts, ends, repeated = (
        row[emit_mask],
        starts[emit_mask],
        ends[emit_mask],
        repeated[emit_mask],
    )
    segment_start = shard["start"].to_numpy()[row]
    return {
        **{name: shard[name].take(row) for name in KEY},
        "start": segment_start + starts,
        "end": segment_start + ends,
        "repeated": repeated,
        "text": matcher.cut(
            shard["text"], row, starts, np.where(repeated, starts, ends)
        ),
    }
