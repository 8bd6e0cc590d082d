"""Train a language model on a full corpus and use it to score texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10, prod

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from sitesync.llm.arrays import (
    to_binary_array,
    to_list_array,
    numbers,
    sizes_to_offsets,
    run_offsets,
    to_struct_array,
    segment_sums,
)
from sitesync.llm.batches import Columns, map_batches, map_partitions
from sitesync.llm.maxent import MaxEnt, ModelShape
from sitesync.llm.parcels import (
    LOOKUP_PARQUET_OPTIONS,
    joined,
    with_request_metadata,
    map_with_entries,
)
from sitesync.llm.vocabulary import Tokens, Vocabulary, learn_vocabulary
from sitesync.llm.word_choice import WordChoiceModel
from sitesync.operators.joins import union_by_name
from sitesync.sources.workspace import (
    materialize_as_parquet,
    scratch_table,
    scratch_tables,
)

DEFAULT_SHAPE = ModelShape()

# Per-task counts are split into _NUM_BLOCKS blocks, each tree-aggregated with a fan-in of _FAN_IN.
_NUM_BLOCKS = 64
_FAN_IN = 256
# Keep batches small: contexts, spans and logits use many times the memory of the input text.
_MODEL_BATCH_BYTES = 1 << 21
# Maximum number of rare tokens packed into each stored training row.
_RARE_TOKENS_PER_ROW = 64
# Sentinel step that gives lookup requests their own partition alongside the encoded texts.
_LOOKUP_STEP = -1

_LOOKUP_SCHEMA = "tokens string, ids binary, contexts binary"
_ENCODED_SCHEMA = (
    f"step int, codes binary, hashes binary, {_LOOKUP_SCHEMA}, steps binary"
)
_RESOLVED_SCHEMA = "step int, contexts binary, entries binary"
_PARTIAL_SCORE_SCHEMA = f"""
    {_LOOKUP_SCHEMA}, if_unknown binary, texts array<struct<
        doc_id: bigint, n_tokens: bigint, n_rare: bigint, log_counts: double, log_context: double
    >>
"""
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A ``lexicon`` DataFrame of all training tokens, plus three components of bounded size.

    A token's probability is the probability of its symbol times that of the token within the
    symbol, both conditioned on the preceding whole words. Together with a single outcome for all
    unknown tokens, the probabilities sum to 1 in every context.
    """

    lexicon: DataFrame
    vocabulary: Vocabulary
    maxent: MaxEnt
    choice: WordChoiceModel

    @property
    def counts(self) -> DataFrame:
        return self.lexicon.select("token", "count")


@dataclass(frozen=True)
class _BroadcastModel:
    """Broadcast model components. The vocabulary stays cached on workers across weight updates."""

    vocabulary: Broadcast
    weights: Broadcast

    @property
    def value(self) -> tuple[Vocabulary, MaxEnt, WordChoiceModel]:
        return self.vocabulary.value, *self.weights.value


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = DEFAULT_SHAPE,
    *,
    updates: int = 6,
    learning_rate: float = 0.5,
    prior_count: float = 8.0,
    max_common: int = 1 << 18,
) -> LanguageModel:
    """Train on every token of every text, in a single epoch of ``updates`` gradient steps.

    The model is initialized from add-one smoothed unigram frequencies. Each step processes one
    shard of the documents: tasks compute observed and expected counts per weight, and Spark
    aggregates them. The gradient is divided by the running counts plus ``prior_count``, which
    dampens updates to rare features. At most ``max_common`` tokens are ever collected or broadcast;
    spans for the remaining (rare) tokens come from batched lexicon lookups. Texts are encoded and
    materialized once, and the steps read the encoded form.

    A null text contains only the end token, duplicate rows are counted individually, ids only
    affect which step a row is assigned to, and other columns are ignored. With empty input, every
    token is unknown.
    """
    spark = docs.sparkSession
    lexicon, vocabulary = learn_vocabulary(docs, shape.symbols, max_common)
    maxent, choice = MaxEnt.untrained(
        shape, vocabulary.masses
    ), WordChoiceModel.untrained(shape)
    broadcast = spark.sparkContext.broadcast
    model_bc = _BroadcastModel(broadcast(vocabulary), broadcast((maxent, choice)))
    running_counts = np.zeros(shape.table, np.float32), np.zeros_like(choice.weights)

    def train_step(
        texts: DataFrame, rare_tokens: DataFrame
    ) -> tuple[MaxEnt, WordChoiceModel]:
        symbol_counts, word_counts = _split_counts_by_model(
            _compute_feature_counts(texts, rare_tokens, model_bc, 1 / updates), shape
        )
        compute_update = partial(_compute_gradient_step, learning_rate, prior_count)
        return (
            maxent.moved(compute_update(running_counts[0], *symbol_counts)),
            choice.moved(
                compute_update(running_counts[1], *np.moveaxis(word_counts, -1, 0))
            ),
        )

    step_col = pmod(xxhash64("doc_id", "text"), lit(updates)).cast("int").alias("step")
    texts = docs.select("text", step_col)
    encoded = with_request_metadata(
        map_partitions(
            texts,
            partial(_encode_batches, model_bc),
            _ENCODED_SCHEMA,
            _MODEL_BATCH_BYTES,
        )
    )

    def resolve_rare_tokens(df: DataFrame) -> DataFrame:
        requests = df.filter(col("step") == _LOOKUP_STEP).drop(
            "step", "codes", "hashes"
        )
        return map_with_entries(
            requests, lexicon, partial(_place, shape), _RESOLVED_SCHEMA
        )

    with (
        scratch_tables(spark),
        scratch_table(
            encoded, partition_by=["step"], **LOOKUP_PARQUET_OPTIONS
        ) as text_table,
        scratch_table(
            resolve_rare_tokens(text_table), partition_by=["step"]
        ) as rare_table,
    ):
        for step in range(updates):
            shards = (
                table.filter(col("step") == step) for table in (text_table, rare_table)
            )
            maxent, choice = train_step(*shards)
            model_bc.weights.destroy()
            model_bc = _BroadcastModel(model_bc.vocabulary, broadcast((maxent, choice)))
    model_bc.weights.destroy()
    model_bc.vocabulary.destroy()
    return LanguageModel(lexicon, vocabulary, maxent, choice)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each text, including its end token.

    Tasks score each token in its context. Spans for rare tokens come from the model's lexicon,
    using one lookup request per batch of texts.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known``, the model's ``score`` and
    ``base_score``, an add-one smoothed unigram baseline. A null text contains only the end token.
    Null ids and duplicate rows are scored normally, other columns are ignored, and empty input
    produces empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    model_bc = _BroadcastModel(
        broadcast(model.vocabulary), broadcast((model.maxent, model.choice))
    )
    texts = docs.select("doc_id", "text")
    partial_scores = map_batches(
        texts,
        partial(_score_batch, model_bc),
        _PARTIAL_SCORE_SCHEMA,
        _MODEL_BATCH_BYTES,
    )
    requests = materialize_as_parquet(
        with_request_metadata(partial_scores), **LOOKUP_PARQUET_OPTIONS
    )
    return map_with_entries(
        requests, model.lexicon, partial(_score_rare_tokens, model_bc), _SCORE_SCHEMA
    )


def _score_batch(sent: _BroadcastModel, batch: pa.RecordBatch) -> Columns:
    """Compute partial scores for a batch, assuming that all tokens are known.

    Also emits a lookup request for the rare tokens, with the correction to apply to each one that
    turns out to be unknown.
    """
    vocabulary, maxent, choice = sent.value
    tokens, contexts, codes = _tokenize_batch(sent, batch)
    symbols = vocabulary.symbols(codes)
    masses = vocabulary.masses
    common_idx = _shared_symbol_common_positions(vocabulary, codes)
    rare_idx = _rare_positions(vocabulary, codes)
    unknown_symbol = len(masses) - 1
    symbols[rare_idx[masses[symbols[rare_idx]] == 0]] = unknown_symbol
    log_context = maxent.log10_probabilities(contexts, symbols) - np.log10(
        masses.take(symbols)
    )
    spans = vocabulary.spans(*vocabulary.entries(codes.take(common_idx)))
    log_context[common_idx] += _log10_gain(
        choice, contexts.take(common_idx, axis=1), spans
    )

    contexts = contexts.take(rare_idx, axis=1)
    log_unknown = maxent.log10_probabilities(
        contexts, np.full(len(rare_idx), unknown_symbol)
    )
    text_stats = to_struct_array(
        doc_id=batch["doc_id"].cast(pa.int64()),
        n_tokens=np.diff(tokens.offsets),
        n_rare=np.diff(np.searchsorted(rare_idx, tokens.offsets)),
        log_counts=segment_sums(
            np.log10(vocabulary.frequencies(codes) + 1), tokens.offsets
        ),
        log_context=segment_sums(log_context, tokens.offsets),
    )
    return {
        **_build_lookup_request(tokens, rare_idx, contexts),
        "if_unknown": [
            (log_unknown - log_context[rare_idx]).astype(np.float32).tobytes()
        ],
        "texts": to_list_array(text_stats, np.array([0, len(text_stats)])),
    }


def _score_rare_tokens(
    sent: _BroadcastModel, parcel: pa.RecordBatch, entries: np.ndarray
) -> Columns:
    """Finalize the scores of a lookup request's texts using its rare tokens' lexicon entries."""
    vocabulary, maxent, choice = sent.value
    entries = entries.take(numbers(parcel["ids"], np.int32)[0], axis=0).T
    counts = entries[1]
    known_idx = np.flatnonzero(entries[1])
    gains = numbers(parcel["if_unknown"], np.float32)[0].astype(float)
    contexts = (
        _decode_contexts(parcel, maxent.shape)
        .take(known_idx, axis=0)
        .T.astype(np.int64, order="C")
    )
    gains[known_idx] = _log10_gain(
        choice, contexts, vocabulary.spans(*entries[:, known_idx])
    )

    doc_id, *partial_sums = parcel["texts"].flatten().flatten()
    n_tokens, n_rare, log_counts, log_context = (
        column.to_numpy() for column in partial_sums
    )
    offsets = sizes_to_offsets(n_rare)
    log_counts = log_counts + segment_sums(np.log10(counts + 1), offsets)
    return {
        "doc_id": doc_id,
        "n_tokens": n_tokens,
        "n_known": n_tokens - segment_sums(counts == 0, offsets),
        "base_score": log_counts - n_tokens * log10(vocabulary.masses.sum()),
        "score": log_counts + log_context + segment_sums(gains, offsets),
    }


def _log10_gain(
    choice: WordChoiceModel, contexts: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return the log10 ratio of each token's within-symbol probability to its share of the mass."""
    low, high, start, end = spans
    return choice.log10_probabilities(contexts, spans) - np.log10(
        (end - start) / (high - low)
    )


def _tokenize_batch(
    sent: _BroadcastModel, batch: pa.RecordBatch
) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Tokenize a batch and return the tokens with their contexts and vocabulary codes."""
    vocabulary, maxent, _ = sent.value
    tokens = Tokens.of(batch["text"])
    codes = vocabulary.codes(tokens.distinct, tokens.distinct_hashes).take(tokens.ids)
    return tokens, maxent.contexts(tokens.hashes(), tokens.offsets), codes


def _shared_symbol_common_positions(
    vocabulary: Vocabulary, codes: np.ndarray
) -> np.ndarray:
    """Return the positions of common tokens that have no dedicated symbol."""
    return np.flatnonzero(
        (codes >= len(vocabulary.prefixes)) & (codes < len(vocabulary.common))
    )


def _rare_positions(vocabulary: Vocabulary, codes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(codes >= len(vocabulary.common))


def _build_lookup_request(
    tokens: Tokens, rare_idx: np.ndarray, contexts: np.ndarray
) -> Columns:
    """Build one row with the distinct rare tokens and each occurrence's token id and contexts."""
    ids = tokens.ids.take(rare_idx)
    is_requested = np.zeros(len(tokens.distinct), bool)
    is_requested[ids] = True
    distinct = tokens.distinct.filter(is_requested)
    return {
        "tokens": joined(distinct, np.array([0, len(distinct)])),
        "ids": [(is_requested.cumsum(dtype=np.int32).take(ids) - 1).tobytes()],
        "contexts": [contexts.T.astype(np.uint32, order="C").tobytes()],
    }


def _decode_contexts(batch: pa.RecordBatch, shape: ModelShape) -> np.ndarray:
    """Decode the stored contexts into one row per rare token occurrence."""
    return numbers(batch["contexts"], np.uint32)[0].reshape(-1, len(shape.templates))


def _encode_batches(
    sent: _BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's codes and rare token hashes, plus one lookup request per batch."""
    for batch in batches:
        tokens, contexts, codes = _tokenize_batch(sent, batch)
        rare_idx = _rare_positions(sent.vocabulary.value, codes)
        offsets = np.searchsorted(rare_idx, tokens.offsets)
        encoded = {
            "codes": to_binary_array(codes.astype(np.int32), tokens.offsets),
            "hashes": to_binary_array(
                tokens.distinct_hashes[tokens.ids[rare_idx]], offsets
            ),
        }
        steps = batch["step"].to_numpy().repeat(np.diff(offsets))
        request = {
            **_build_lookup_request(tokens, rare_idx, contexts.take(rare_idx, axis=1)),
            "steps": [steps.tobytes()],
        }
        yield {
            "step": batch["step"],
            **encoded,
            **dict.fromkeys(request, [None] * len(batch)),
        }
        yield {"step": [_LOOKUP_STEP], **dict.fromkeys(encoded, [None]), **request}


def _place(shape: ModelShape, parcel: pa.RecordBatch, entries: np.ndarray) -> Columns:
    """Group the contexts and lexicon entries of a lookup request's rare tokens by training step."""
    ids, steps = (numbers(parcel[name], np.int32)[0] for name in ("ids", "steps"))
    order = np.argsort(steps)
    row_offsets = run_offsets(
        steps[order], np.arange(len(order)) // _RARE_TOKENS_PER_ROW
    )
    contexts = _decode_contexts(parcel, shape).take(order, axis=0)
    return {
        "step": steps[order[row_offsets[:-1]]],
        "contexts": to_binary_array(contexts, row_offsets * contexts.shape[1]),
        "entries": to_binary_array(
            entries.take(ids[order], axis=0), row_offsets * entries.shape[1]
        ),
    }


def _split_counts_by_model(
    counts: np.ndarray, shape: ModelShape
) -> tuple[np.ndarray, np.ndarray]:
    """Split the flat counts into views shaped for the symbol model and the word choice model."""
    symbol_counts, word_counts = np.split(counts, [2 * prod(shape.table)])
    return symbol_counts.reshape(2, *shape.table), word_counts.reshape(
        len(shape.templates), -1, 2
    )


def _compute_gradient_step(
    rate: float,
    prior: float,
    evidence: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
) -> np.ndarray:
    """Compute the weight update in place, one template at a time.

    Updates the running counts in ``evidence`` and overwrites ``observed`` with the result.
    """
    for observed_row, expected_row, evidence_row in zip(
        observed, expected, evidence, strict=True
    ):
        evidence_row[:] = evidence_row / 2 + (observed_row + expected_row) / 2
        observed_row[:] = rate * (
            (observed_row - expected_row) / (evidence_row + prior)
        )
    return observed


def _accumulate_text_counts(
    sent: _BroadcastModel, sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Accumulate symbol counts for all tokens and within-symbol counts for common tokens."""
    vocabulary, maxent, choice = sent.value
    symbol_counts, word_counts = _split_counts_by_model(sums, maxent.shape)
    codes, offsets = numbers(batch["codes"], np.int32)
    codes = codes.astype(np.intp)
    hashes = vocabulary.hashes(codes, numbers(batch["hashes"], np.uint64)[0])
    contexts = maxent.contexts(hashes, offsets)
    maxent.add_counts(symbol_counts, contexts, vocabulary.symbols(codes))
    common_idx = _shared_symbol_common_positions(vocabulary, codes)
    spans = vocabulary.spans(*vocabulary.entries(codes.take(common_idx)))
    choice.add_counts(word_counts, contexts.take(common_idx, axis=1), spans)


def _accumulate_rare_counts(
    sent: _BroadcastModel, sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    vocabulary, maxent, choice = sent.value
    contexts = _decode_contexts(batch, maxent.shape).T.astype(np.int64, order="C")
    entries = numbers(batch["entries"], np.int64)[0].reshape(contexts.shape[1], -1)
    choice.add_counts(
        _split_counts_by_model(sums, maxent.shape)[1],
        contexts,
        vocabulary.spans(*entries.T),
    )


def _compute_feature_counts(
    texts: DataFrame, rare_tokens: DataFrame, sent: _BroadcastModel, fraction: float
) -> np.ndarray:
    """Compute observed and expected counts per weight over one shard of texts and rare tokens.

    ``fraction`` is the shard's size relative to the corpus and is used to choose partition counts.
    """
    vocabulary, maxent, choice = sent.value
    n_weights = maxent.weights.size + choice.weights.size

    def count_partition(
        accumulate: Callable[..., None], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        counts = np.zeros(2 * n_weights)
        for batch in batches:
            accumulate(sent, counts, batch)
        for block_id, block in enumerate(np.array_split(counts, _NUM_BLOCKS)):
            yield _blocks_to_rows({block_id: block})

    # Each task emits dense count tables, so it should process about as many tokens as weights.
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_rare = vocabulary.n_tokens - vocabulary.counts.sum()
    texts = texts.coalesce(
        max(round(fraction * vocabulary.n_tokens / n_weights), parallelism)
    )
    rare_tokens = rare_tokens.coalesce(
        max(ceil(fraction * n_rare / choice.weights.size), 1)
    )

    schema = "block int, counts binary"
    blocks = union_by_name(
        map_partitions(
            df, partial(count_partition, accumulate), schema, _MODEL_BATCH_BYTES
        )
        for df, accumulate in (
            (texts, _accumulate_text_counts),
            (rare_tokens, _accumulate_rare_counts),
        )
    )
    n_partials = texts.rdd.getNumPartitions() + rare_tokens.rdd.getNumPartitions()
    while n_partials > 1:
        n_partials = -(-n_partials // _FAN_IN)
        bucketed = blocks.withColumn("branch", spark_partition_id() % n_partials)
        blocks = map_partitions(
            bucketed.repartition("block", "branch"), _sum_blocks, schema
        )

    total = np.zeros(2 * n_weights, np.float32)
    block_views = np.array_split(total, _NUM_BLOCKS)
    # Stream a few blocks at a time so the driver JVM never holds all the sums at once.
    with scratch_table(blocks) as aggregated:
        for block_id, counts in aggregated.toLocalIterator():
            block_views[block_id] += np.frombuffer(counts, np.float32)
    return total


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = defaultdict(np.float64)
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["block"]] += np.frombuffer(row["counts"], np.float32)
    yield _blocks_to_rows(sums)


def _blocks_to_rows(blocks: dict[int, np.ndarray]) -> Columns:
    nonzero_ids = [block_id for block_id, counts in blocks.items() if counts.any()]
    return {
        "block": nonzero_ids,
        "counts": [blocks[i].astype(np.float32).tobytes() for i in nonzero_ids],
    }
