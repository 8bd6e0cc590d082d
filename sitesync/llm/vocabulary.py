"""Count the tokens in a corpus and assign each a symbol and a disjoint span within that symbol."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, octet_length, pmod

from sitesync.llm.arrays import flatten_bytes, sizes_to_offsets
from sitesync.llm.batches import Columns, filled, map_batches, map_partitions
from sitesync.llm.words import Words, word_hashes
from sitesync.operators.joins import lookup_join
from sitesync.sources.workspace import materialize_as_parquet, scratch_tables

# Words are never empty, so the empty string is a safe end-of-text marker.
END = ""
TEXT_BATCH_BYTES = 1 << 22

# Bytes of per-batch counts that a task buffers and pre-aggregates before the shuffle.
_COUNT_BUFFER_BYTES = 1 << 24
_MAX_COMMON_TOKEN_LENGTH = 64
_PREFIX_BYTES = 8
# Tokens hashed per chunk, sized so that their bytes fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 12
# Shards per symbol, so that no single task has to sort all of a symbol's tokens.
_NUM_SHARDS = 64


@dataclass(frozen=True)
class Tokens:
    """Lowercased words with ``END`` after each text, encoded as ``ids`` into ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words.of(texts, lower=True)
        return cls(
            pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])]),
            np.insert(
                words.ids.astype(np.intp), words.offsets[1:], len(words.distinct)
            ),
            words.offsets + np.arange(len(words.offsets)),
        )

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        return hash_tokens(self.distinct)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, stable across batches."""
        return self.distinct_hashes.take(self.ids)


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    tokens, hashes = tokens.cast(pa.large_binary()), np.empty(len(tokens), np.uint64)
    for start in range(0, len(tokens), _HASH_CHUNK_SIZE):
        hashes[start : start + _HASH_CHUNK_SIZE] = word_hashes(
            tokens.slice(start, _HASH_CHUNK_SIZE)
        )
    return hashes


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``count``, pre-aggregating before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"])
        return pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.ids)}
        )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffered in filled(map(count_batch, batches), _COUNT_BUFFER_BYTES):
            tokens = buffered["token"].dictionary_encode()
            sums = np.bincount(tokens.indices.to_numpy(), buffered["count"].to_numpy())
            yield {"token": tokens.dictionary, "count": sums.astype(np.int64)}

    schema = "token string, count bigint"
    partial_counts = map_partitions(
        docs.select("text"), aggregate_partition, schema, TEXT_BATCH_BYTES
    )
    # Repartition first to skip Spark's map-side aggregation, which the tasks have already done.
    return (
        partial_counts.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A size-bounded subset of the token counts that can be broadcast to every task.

    ``common`` lists the most frequent tokens, with their ``counts``. The leading ones are sorted
    alphabetically and each has a dedicated odd symbol. All other tokens are bucketed into even
    symbols, using the leading tokens' ``prefixes`` as range boundaries. The last symbol is reserved
    for unknown tokens. A token's width is its count plus one: ``masses`` holds the total width per
    symbol, and ``starts`` holds each common token's cumulative offset within its symbol.
    """

    n_tokens: int
    common: pa.Array
    counts: np.ndarray
    starts: np.ndarray
    prefixes: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol (assuming it is known), and count and start (0 if rare)."""
        return self.entries(self.codes(tokens, hash_tokens(tokens)))

    def codes(self, tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode each token as its index in ``common``, or else ``len(common)`` plus its symbol."""
        codes = self._find(tokens, hashes)
        rare_idx = np.flatnonzero(codes == len(self.common))
        codes[rare_idx] += self._gap_symbols(tokens.take(rare_idx))
        return codes

    def entries(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol, count and start for each code."""
        return tuple(column.take(codes) for column in self._entries)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        return self._entries[0].take(codes)

    def frequencies(self, codes: np.ndarray) -> np.ndarray:
        return self._entries[1].take(codes)

    def hashes(self, codes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Return the token hash for each code, using ``rare_hashes`` for those not in ``common``."""
        hashes = self._hashes.take(codes, mode="clip")
        hashes[np.flatnonzero(codes >= len(self.common))] = rare_hashes
        return hashes

    def spans(
        self, symbols: np.ndarray, counts: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return four rows of global offsets: symbol start, symbol end, token start, token end."""
        bounds = sizes_to_offsets(self.masses)
        low = bounds[symbols]
        return np.array(
            [low, bounds[symbols + 1], low + starts, low + starts + counts + 1]
        )

    def _find(self, tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each token's index in ``common``, or ``len(common)`` if it is absent.

        Candidates are found by hash and then compared by value to handle collisions.
        """
        index = np.full(len(tokens), len(self.common))
        if not len(self.common):
            return index
        (sorted_hashes, positions), order = self._by_hash, np.argsort(hashes)
        nearest = np.searchsorted(sorted_hashes[:-1], hashes[order])
        hits = np.flatnonzero(sorted_hashes[nearest] == hashes[order])
        index[order[hits]] = positions[nearest[hits]]
        candidates = self.common.take(pa.array(index, mask=index == len(self.common)))
        if len(
            collisions := pc.indices_nonzero(
                pc.not_equal(tokens, candidates)
            ).to_numpy()
        ):
            exact_idx = pc.index_in(tokens.take(collisions), self.common)
            index[collisions] = exact_idx.fill_null(len(self.common)).to_numpy()
        return index

    def _gap_symbols(self, tokens: pa.Array) -> np.ndarray:
        return 2 * np.searchsorted(self.prefixes, _prefix_sort_keys(tokens))

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.pad(hash_tokens(self.common), (0, 1))

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The common tokens' sorted hashes and their indices, cached so a worker sorts once."""
        return np.unique(self._hashes[:-1], return_index=True)

    @cached_property
    def _entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols = np.arange(2 * len(self.prefixes) + 1)
        shared_symbols = self._gap_symbols(self.common[len(self.prefixes) :])
        counts, starts = (
            np.pad(values, (0, len(symbols))) for values in (self.counts, self.starts)
        )
        return np.concatenate([symbols[1::2], shared_symbols, symbols]), counts, starts


def learn_vocabulary(
    docs: DataFrame, n_symbols: int, max_common: int
) -> tuple[DataFrame, Vocabulary]:
    """Return the lexicon (``token``, ``symbol``, ``count``, ``start``) and the part to broadcast."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        counts = checkpoint(count_tokens(docs))
        dedicated = _top_tokens(counts, max_common)[: n_symbols // 2 - 1]
        n_dedicated = len(dedicated)
        initial_vocab = _build_base_vocabulary(
            dedicated.append_column("start", pa.array(np.zeros(n_dedicated, int))),
            n_dedicated,
        )

        def assign_symbols(batch: pa.RecordBatch) -> Columns:
            symbols, *_ = initial_vocab.look_up(batch["token"])
            return {"token": batch["token"], "symbol": symbols, "count": batch["count"]}

        token_symbols = checkpoint(
            map_batches(
                counts, assign_symbols, "token string, symbol int, count bigint"
            )
        )
        lexicon = materialize_as_parquet(_with_start_offsets(token_symbols))

    masses = np.zeros(n_symbols, np.int64)
    n_tokens = 0
    by_symbol = lexicon.groupBy("symbol").agg(F.sum("count"), F.count("*"))
    for symbol, count, n_distinct in by_symbol.collect():
        masses[symbol], n_tokens = count + n_distinct, n_tokens + count
    masses[-1] = 1
    base_vocab = _build_base_vocabulary(
        _top_tokens(lexicon.drop("symbol"), max_common), n_dedicated
    )
    # Arrow's memory pool would otherwise retain the memory used to sort the token lists.
    pa.default_memory_pool().release_unused()
    return lexicon, replace(base_vocab, n_tokens=n_tokens, masses=masses)


def _build_base_vocabulary(top_tokens: pa.Table, n_dedicated: int) -> Vocabulary:
    """Build a vocabulary without totals. The first ``n_dedicated`` tokens get their own symbols."""
    common = pa.concat_tables(
        [top_tokens[:n_dedicated].sort_by("token"), top_tokens[n_dedicated:]]
    )
    tokens = common["token"].combine_chunks().cast(pa.string())
    counts, starts = (common[name].to_numpy() for name in ("count", "start"))
    return Vocabulary(
        0, tokens, counts, starts, _prefix_sort_keys(tokens[:n_dedicated]), np.zeros(0)
    )


def _with_start_offsets(token_symbols: DataFrame) -> DataFrame:
    """Add each token's ``start``: the total width of the preceding tokens in its symbol."""
    keys = ["symbol", "shard"]
    width = col("count") + 1
    sharded = token_symbols.withColumn("shard", pmod(F.hash("token"), lit(_NUM_SHARDS)))
    shard_widths = sharded.groupBy(keys).agg(F.sum(width).alias("width"))
    shard_offset = F.sum("width").over(
        Window.partitionBy("symbol").orderBy("shard")
    ) - col("width")
    with_offsets = lookup_join(
        sharded, shard_widths.select(*keys, shard_offset.alias("before")), keys, "inner"
    )
    start = (
        col("before")
        + F.sum(width).over(Window.partitionBy(keys).orderBy("token"))
        - width
    )
    return with_offsets.select("token", "symbol", "count", start.alias("start"))


def _prefix_sort_keys(tokens: pa.Array) -> np.ndarray:
    """Pack each token's leading bytes into an integer that preserves sort order."""
    data, offsets = flatten_bytes(tokens)
    padded = np.append(data, np.zeros(_PREFIX_BYTES, np.uint8))
    prefixes = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))[offsets[:-1]]
    unused_bits = 8 * np.maximum(_PREFIX_BYTES - np.diff(offsets), 0).astype(np.uint64)
    return prefixes >> unused_bits << unused_bits


def _top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` short tokens by descending count.

    The cutoff comes from a histogram of the counts, which avoids a global sort.
    """
    short_tokens = counts.filter(octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    bucket = floor(16 * log2("count"))
    histogram = sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, running_totals, strict=True)
        if total <= limit
    ]
    top_tokens = short_tokens.filter(bucket.isin(top_buckets)).toArrow()
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
