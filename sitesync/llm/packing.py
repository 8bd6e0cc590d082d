"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from sitesync.llm.arrays import sizes_to_offsets, segment_ids
from sitesync.llm.batches import Columns, map_groups
from sitesync.llm.bin_completion import pack_sizes
from sitesync.sources.workspace import materialize_as_parquet


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    *,
    shard_pieces: int = 20_000,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the
    corpus's length distribution, and the search uses only their lengths. Each shard is packed by
    best fit and then improved by bin completion for ``steps_per_piece`` steps per piece. The step
    budget only limits the search for a better packing: every piece is always placed.

    Every ``length`` must be between 1 and ``capacity``. All columns are passed through, including
    nulls, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows
    are separate pieces, pieces of equal length are interchangeable, and empty input produces empty
    output.
    """
    content = struct("*").alias("content")
    input_df = pieces_df.drop("sequence_id", "offset")
    numbered_df = materialize_as_parquet(
        input_df.select(content, monotonically_increasing_id().alias("row"))
    )
    lengths_df = numbered_df.select(
        "row", col("content.length").cast("bigint").alias("length")
    )
    n_pieces, n_valid = lengths_df.agg(
        count("*"), count_if(lengths_df.length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    shards = max(1, -(-n_pieces // shard_pieces))
    sharded_df = lengths_df.withColumn("shard", pmod(xxhash64("row"), lit(shards)))
    pack = partial(_pack_shard, capacity, steps_per_piece, shards)
    placements_df = map_groups(
        sharded_df, "shard", pack, "row bigint, sequence_id bigint, offset bigint"
    )
    return numbered_df.join(placements_df, "row").select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_shard(
    capacity: int, steps_per_piece: int, shards: int, shard: pa.RecordBatch
) -> Columns:
    shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = pack_sizes(
        shard["length"].to_pylist(), capacity, steps_per_piece * len(shard)
    )
    lengths = np.concatenate(bins)
    bin_offsets = sizes_to_offsets([len(sizes) for sizes in bins])
    bin_ids = segment_ids(bin_offsets)
    piece_offsets = sizes_to_offsets(lengths)
    length_order = np.argsort(lengths, kind="stable")
    return {
        "row": shard["row"],
        "sequence_id": bin_ids[length_order] * shards + shard["shard"].to_numpy(),
        "offset": (piece_offsets[:-1] - piece_offsets[bin_offsets[bin_ids]])[
            length_order
        ],
    }
