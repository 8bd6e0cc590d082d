"""Near-duplicate detection: MinHash LSH finds candidates, exact Jaccard similarity verifies them.

Candidate pairs are never materialized. Each bucket's members are compared with one pivot, which
connects almost every cluster. A bucket is unresolved if its other members still span several
components. Most such buckets are caused by boilerplate and are pruned using shingle counts; the
rest are compared in tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from sitesync.llm.arrays import (
    flatten_bytes,
    to_list_array,
    segment_ids,
    run_offsets,
    segment_sums,
)
from sitesync.llm.batches import BATCH_BYTES, Columns, map_batches, map_groups
from sitesync.llm.documents import (
    KEY,
    KEY_SCHEMA,
    rank_to_doc_id,
    keyed,
    repeat_rows,
    select_documents,
)
from sitesync.llm.minhash import CirculantMinHash
from sitesync.llm.words import Words
from sitesync.operators.components import connected_components
from sitesync.operators.joins import lookup_join
from sitesync.sources.workspace import materialize_as_parquet, scratch_tables

DEFAULT_MINHASH = CirculantMinHash()

PersistFn = Callable[[DataFrame], DataFrame]


def find_near_duplicates(
    docs: DataFrame,
    *,
    min_percent: int = 75,
    minhash: CirculantMinHash = DEFAULT_MINHASH,
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Link texts with Jaccard similarity of at least ``min_percent`` and find connected components.

    Only ASCII letters are lowercased. A text with fewer words than a shingle counts as one shingle.
    Every link is verified on the full shingle sets, and any two similar texts that share a bucket
    end up in the same component, regardless of bucket size. A task holds about twice
    ``tile_shingles`` shingles at a time.

    Returns one row per input row: its key, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its component) and ``kept``.

    A null or blank text has no shingles and is never linked. Null ids sort last. Identical rows
    count as duplicates, and exactly one row per component is ``kept``; sharing an id does not link
    rows. Other columns are ignored in the comparison, texts are never truncated, and empty input
    produces empty output.
    """
    keyed_df = keyed(docs, "text")
    with scratch_tables(docs.sparkSession) as persist:
        schema = f"{KEY_SCHEMA}, size bigint, wording binary, buckets array<bigint>"
        signatures_df = map_batches(
            keyed_df, partial(_compute_signatures, minhash), schema
        )
        signatures_df = persist(
            signatures_df.withColumn("row", monotonically_increasing_id())
        )

        # Collapse texts with identical word sequences into one node, keyed by the smallest row id.
        node_ids_df = (
            signatures_df.filter("size > 0")
            .groupBy("wording")
            .agg(F.min("row").alias("node"))
        )
        nodes_df = persist(
            lookup_join(signatures_df, node_ids_df, ["wording"]).drop("wording")
        )
        members_df = persist(
            _members_of_shared_buckets(nodes_df.filter("node = row"), persist)
        )
        candidates_df = persist(
            members_df.groupBy("node").agg(F.sum("crowd").alias("company"))
        )
        candidate_nodes_df = nodes_df.filter("node = row").join(candidates_df, "node")
        texts = keyed_df.join(candidate_nodes_df.select(*KEY, "node", "size"), KEY)
        texts = persist(texts.drop(*KEY).dropDuplicates(["node"]))

        verify_links = partial(
            _verify_candidate_links, texts, minhash, min_percent, tile_shingles, persist
        )
        non_pivots_df = persist(_with_pivots(members_df, candidates_df))
        components_df = persist(
            connected_components(verify_links(_group_by_pivot(non_pivots_df)))
        )
        initial_label = coalesce("node", "row").alias("component")
        labeled_df = _relabel_components(
            nodes_df.select(*KEY, "row", "size", initial_label), components_df
        )

        unresolved_df = _find_unresolved_members(
            non_pivots_df, components_df, texts, minhash, min_percent, persist
        )
        if not unresolved_df.isEmpty():
            extra_links_df = verify_links(_around_majorities(unresolved_df))
            labeled_df = _relabel_components(
                labeled_df, connected_components(extra_links_df)
            )
        labeled_df = materialize_as_parquet(labeled_df)
    representatives_df = labeled_df.groupBy("component").agg(
        F.min(struct(*KEY, "row")).alias("first")
    )
    return lookup_join(labeled_df, representatives_df, ["component"]).select(
        *KEY,
        rank_to_doc_id("rank").alias("doc_id"),
        col("size").alias("n_shingles"),
        rank_to_doc_id("first.rank").alias("component_id"),
        (col("first.row") == col("row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, **options: int | CirculantMinHash
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps per component, with all its columns."""
    return select_documents(docs, find_near_duplicates(docs, **options).filter("kept"))


def _compute_signatures(minhash: CirculantMinHash, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], lower=True)
    sizes, signatures = minhash.sign(words)
    normalized_bytes, offsets = flatten_bytes(words.joined())
    bucket_offsets = np.arange(len(batch) + 1) * minhash.bands
    return {
        **{name: batch[name] for name in KEY},
        "size": sizes,
        "wording": [
            sha256(normalized_bytes[start:end]).digest()
            for start, end in pairwise(offsets)
        ],
        "buckets": to_list_array(minhash.buckets(signatures).ravel(), bucket_offsets),
    }


def _relabel_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    mapping_df = components_df.selectExpr("node AS component", "component AS new")
    joined_df = lookup_join(df, mapping_df, ["component"])
    return joined_df.withColumn("component", coalesce("new", "component")).drop("new")


def _members_of_shared_buckets(nodes_df: DataFrame, hold: PersistFn) -> DataFrame:
    members_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    bucket_sizes_df = (
        members_df.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return members_df.join(hold(bucket_sizes_df), "bucket")


def _with_pivots(members_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the non-pivot members of each bucket, with the bucket's ``pivot`` attached.

    The pivot is the member whose shared buckets have the largest total size (``company``).
    """
    pivot = max_by("node", struct("company", "node")).alias("pivot")
    pivots_df = members_df.join(candidates_df, "node").groupBy("bucket").agg(pivot)
    return lookup_join(members_df.drop("crowd"), pivots_df, ["bucket"], "inner").filter(
        "node <> pivot"
    )


def _group_by_pivot(non_pivots_df: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, which probes the members of all its buckets."""
    node = explode(array("node", "pivot")).alias("node")
    grouped = non_pivots_df.select(col("pivot").alias("group"), node).distinct()
    return grouped.withColumns(
        {"component": col("node"), "probes": expr("node = group")}
    )


def _find_unresolved_members(
    non_pivots_df: DataFrame,
    components_df: DataFrame,
    texts: DataFrame,
    minhash: CirculantMinHash,
    min_percent: int,
    hold: PersistFn,
) -> DataFrame:
    """Return the bucket members that could still link to a member of another component.

    A text's overlap with a text in another component is bounded by the number of shingles its
    component shares with all other unresolved components. A member is pruned if this upper bound
    cannot reach the threshold, given its own size and the smallest size in the bucket.
    """
    labeled_df = lookup_join(non_pivots_df.drop("pivot"), components_df, ["node"])
    unresolved_df = hold(
        _filter_multi_component_buckets(
            labeled_df.withColumn("component", coalesce("component", "node"))
        )
    )
    if unresolved_df.isEmpty():
        return unresolved_df
    unresolved_texts_df = hold(
        unresolved_df.select("node", "component").distinct().join(texts, "node")
    )

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = minhash.shingle_hashes(Words.of(batch["text"], lower=True))
        component = batch["component"].take(segment_ids(offsets))
        return {"component": component, "shingle": shingles.view(np.int64)}

    schema = "component bigint, shingle bigint"
    shingles_df = map_batches(
        unresolved_texts_df.select("component", "text"), explode_shingles, schema
    ).distinct()
    shingle_counts_df = shingles_df.groupBy("shingle").agg(
        F.min("component").alias("one"), count("*").alias("n")
    )
    unshared_df = shingle_counts_df.filter("n = 1").select("one", lit(-1))
    deltas_df = shingles_df.select("component", lit(1).alias("step")).union(unshared_df)
    shared_counts_df = deltas_df.groupBy("component").agg(
        F.sum("step").alias("in_common")
    )
    max_overlap = col("in_common")
    size = col("size")
    candidates_df = lookup_join(
        unresolved_texts_df.drop("text"), shared_counts_df, ["component"], "inner"
    )
    candidates_df = candidates_df.filter(100 * max_overlap >= min_percent * size)
    members_df = hold(unresolved_df.drop("component").join(candidates_df, "node"))
    min_sizes_df = members_df.groupBy("bucket").agg(F.min("size").alias("smallest"))
    members_df = lookup_join(members_df, min_sizes_df, ["bucket"], "inner")
    members_df = members_df.filter(
        100 * max_overlap >= min_percent * (size + col("smallest") - max_overlap)
    )
    return hold(
        _filter_multi_component_buckets(hold(members_df.select(*unresolved_df.columns)))
    )


def _filter_multi_component_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component."""
    buckets_df = members_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return lookup_join(
        members_df, buckets_df.filter("spans").select("bucket"), ["bucket"], "inner"
    )


def _around_majorities(members_df: DataFrame) -> DataFrame:
    """Group members by their bucket's most frequent component; all other members are probes."""
    majority = max_by("component", struct("count", "component")).alias("group")
    majorities_df = (
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(majority)
    )
    grouped = (
        lookup_join(members_df, majorities_df, ["bucket"], "inner")
        .drop("bucket")
        .distinct()
    )
    return grouped.withColumn("probes", expr("component <> group"))


def _verify_candidate_links(
    texts: DataFrame,
    minhash: CirculantMinHash,
    min_percent: int,
    tile_shingles: int,
    hold: PersistFn,
    grouped: DataFrame,
) -> DataFrame:
    """Compare each probe with its ``group`` and return verified component links (``a``, ``b``).

    A group's probes are hash-partitioned into rows and all its nodes into columns, each of bounded
    size. One task compares a tile: one row against one column.
    """
    sized_df = hold(
        lookup_join(grouped, texts.select("node", "size"), ["node"], "inner")
    )
    grids_df = sized_df.groupBy("group").agg(
        ceil(F.sum(when(col("probes"), col("size"))) / tile_shingles).alias("height"),
        ceil(F.sum("size") / tile_shingles).alias("width"),
    )
    height, width = col("height"), col("width")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node", "group"), width)
    # Replicate each node to every tile in its column, and each probe to every tile in its row too.
    n_replicas = height + when(col("probes"), width).otherwise(0)
    replica_idx = col("copy")
    is_row_replica = replica_idx >= height
    tile_idx = when(is_row_replica, row * width + replica_idx - height).otherwise(
        replica_idx * width + column
    )
    replicas_df = (
        repeat_rows(lookup_join(sized_df, grids_df, ["group"], "inner"), n_replicas)
        .filter(~col("probes") | (replica_idx != row))
        .select("node", "component", xxhash64("group", tile_idx), is_row_replica)
        .toDF("node", "component", "tile", "probes")
    )
    tiled_texts_df = lookup_join(
        replicas_df, texts.select("node", "text"), ["node"], "inner"
    )
    compare = partial(_compare_tiles, minhash, min_percent)
    return map_groups(
        tiled_texts_df, "tile", compare, "a bigint, b bigint", BATCH_BYTES
    )


def _compare_tiles(
    minhash: CirculantMinHash, min_percent: int, batch: pa.RecordBatch
) -> Columns:
    """Within each tile, link each component to the lowest one reachable via verified matches."""
    shingles, offsets = minhash.shingle_sets(Words.of(batch["text"], lower=True))
    sizes = np.diff(offsets)
    is_probe = np.asarray(batch["probes"])
    original_labels = batch["component"].to_numpy()
    labels = original_labels.copy()
    in_probe = np.zeros(shingles.max() + 1, bool)
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
        tile_shingle_ids = shingles[offsets[start] : offsets[end]]
        tile_offsets = offsets[start : end + 1]
        tile_labels = labels[start:end]
        for probe in start + np.flatnonzero(is_probe[start:end]):
            probe_shingle_ids = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingle_ids] = True
            overlap = segment_sums(
                in_probe[tile_shingle_ids], tile_offsets - tile_offsets[0]
            )
            in_probe[probe_shingle_ids] = False
            is_similar = 100 * overlap >= min_percent * (
                sizes[probe] + sizes[start:end] - overlap
            )
            matched_labels = tile_labels[is_similar]
            tile_labels[np.isin(tile_labels, matched_labels)] = matched_labels.min()
    is_relabeled = labels != original_labels
    return {"a": labels[is_relabeled], "b": original_labels[is_relabeled]}
