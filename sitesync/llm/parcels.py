"""Batched token lookups against a lexicon that is too large to broadcast.

A lookup request is one row per batch of texts, identified by the ``parcel`` column. It lists the
batch's distinct ``tokens``, along with any columns needed to process the response. Spark shuffles
the requests and the lexicon by shard, then shuffles the responses back by request id. Tokens are
deduplicated within a request, so frequent tokens do not skew the shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from sitesync.llm.arrays import (
    to_binary_array,
    to_list_array,
    numbers,
    sizes_to_offsets,
    run_offsets,
)
from sitesync.llm.batches import (
    BATCH_BYTES,
    Columns,
    filled,
    map_groups,
    map_partitions,
)
from sitesync.llm.vocabulary import hash_tokens
from sitesync.operators.joins import union_by_name
from sitesync.session import get_shuffle_partitions

# By default Parquet buffers at least 100 request rows, regardless of their size.
LOOKUP_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
}

_ENTRY_COLUMNS = ("symbol", "count", "start")
_SHARD_BYTES = 1 << 22
# Use several shards per partition to balance partition sizes.
_SHARDS_PER_PARTITION = 4
_SHARDED_SCHEMA = "shard bigint, parcel bigint, tokens string, numbers binary"
_RESPONSE_SCHEMA = "parcel bigint, positions binary, entries binary"


def joined(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each token sequence into a space-delimited string. Tokens never contain spaces."""
    return pc.binary_join(to_list_array(tokens, offsets), pa.scalar(" ", tokens.type))


def with_request_metadata(requests_df: DataFrame) -> DataFrame:
    """Add each request's id and size in bytes. Ids are stable only once the rows are materialized."""
    return requests_df.withColumns(
        {"parcel": monotonically_increasing_id(), "token_bytes": octet_length("tokens")}
    )


def map_with_entries(
    requests_df: DataFrame,
    lexicon: DataFrame,
    transform: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``transform`` on each request with the lexicon entries for its tokens.

    ``requests_df`` must be the materialized output of ``with_request_metadata``. An entry is a row
    of symbol, count and start, all of which are 0 for an unknown token.
    """
    entry_bytes = (octet_length("token") + 8 * len(_ENTRY_COLUMNS)).alias("token_bytes")
    sizes_df = union_by_name(
        [requests_df.select("token_bytes"), lexicon.select(entry_bytes)]
    )
    n_shards = max(
        (sizes_df.agg(F.sum("token_bytes")).first()[0] or 0) // _SHARD_BYTES + 1,
        _SHARDS_PER_PARTITION * get_shuffle_partitions(requests_df.sparkSession),
    )
    request_shards_df = map_partitions(
        requests_df.select("parcel", "tokens"),
        partial(_shard_requests, n_shards),
        _SHARDED_SCHEMA,
    )
    lexicon_shards_df = map_partitions(
        lexicon, partial(_shard_lexicon, n_shards), _SHARDED_SCHEMA
    )
    responses_df = map_groups(
        union_by_name([request_shards_df, lexicon_shards_df]),
        "shard",
        _look_up_entries,
        _RESPONSE_SCHEMA,
        BATCH_BYTES,
    )

    def apply_transform(group: pa.RecordBatch) -> Columns:
        positions, _ = numbers(group["positions"], np.int32)
        entries = np.empty((len(positions), len(_ENTRY_COLUMNS)), np.int64)
        entries[positions] = numbers(group["entries"], np.int64)[0].reshape(
            entries.shape
        )
        return transform(group.filter(group["positions"].is_null()), entries)

    combined_df = union_by_name(
        [requests_df.drop("tokens", "token_bytes"), responses_df]
    )
    return map_groups(combined_df, "parcel", apply_transform, schema)


def _shard_requests(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for request_id, tokens in zip(
            batch["parcel"].to_pylist(), _split_tokens(batch), strict=True
        ):
            yield _shard_tokens(
                n_shards,
                request_id,
                tokens.values,
                np.arange(len(tokens), dtype=np.int32),
            )


def _shard_lexicon(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in filled(batches, _SHARD_BYTES):
        entries = np.column_stack([batch[name].to_numpy() for name in _ENTRY_COLUMNS])
        yield _shard_tokens(n_shards, None, batch["token"], entries)


def _shard_tokens(
    n_shards: int, request_id: int | None, tokens: pa.Array, values: np.ndarray
) -> Columns:
    """Hash-partition ``tokens`` and their ``values`` into one row per shard."""
    shards = (hash_tokens(tokens) % n_shards).astype(np.int32)
    order = np.argsort(shards)
    shard_offsets = run_offsets(shards[order])
    return {
        "shard": shards[order[shard_offsets[:-1]]],
        "parcel": [request_id] * (len(shard_offsets) - 1),
        "tokens": joined(tokens.take(order), shard_offsets),
        "numbers": to_binary_array(
            values.take(order, axis=0), shard_offsets * values[0].size
        ),
    }


def _look_up_entries(shards: pa.RecordBatch) -> Columns:
    is_request = shards["parcel"].is_valid()
    request_rows = shards.filter(is_request)
    lexicon_rows = shards.filter(pc.invert(is_request))
    request_tokens = _split_tokens(request_rows)
    lexicon_tokens = _split_tokens(lexicon_rows).flatten()
    indices = (
        pc.index_in(request_tokens.flatten(), lexicon_tokens)
        .fill_null(len(lexicon_tokens))
        .to_numpy()
    )
    entries = numbers(lexicon_rows["numbers"], np.int64)[0].reshape(
        -1, len(_ENTRY_COLUMNS)
    )
    response_entries = np.pad(entries, ((0, 1), (0, 0))).take(indices, axis=0)
    return {
        "parcel": request_rows["parcel"],
        "positions": request_rows["numbers"],
        "entries": to_binary_array(
            response_entries,
            len(_ENTRY_COLUMNS)
            * sizes_to_offsets(request_tokens.value_lengths().to_numpy()),
        ),
    }


def _split_tokens(batch: pa.RecordBatch) -> pa.ListArray:
    return pc.split_pattern(batch["tokens"], " ")
