"""Document quality filters based on word counts, repetition and compression ratio bands."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from zstandard import ZstdCompressor

from sitesync.llm.arrays import flatten_bytes, segment_ids, segment_sums, window_ids
from sitesync.llm.batches import Columns, map_batches, make_text_udf
from sitesync.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

# (length in bytes, min ratio, max ratio): the expected zstandard compression ratios of Latin-script
# prose. Short texts give the compressor little context, so the bounds decrease with length.
PROSE_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.46, 0.88),
    (1024, 0.40, 0.72),
    (4096, 0.35, 0.65),
    (16384, 0.30, 0.62),
    (65536, 0.25, 0.60),
    (1048576, 0.20, 0.60),
)

# Bands are fitted at two length classes per doubling, up to Spark's maximum string length.
_CLASSES_PER_DOUBLING = 2
_CLASS_LENGTHS = 2 ** (
    np.arange(31 * _CLASSES_PER_DOUBLING + 1) / _CLASSES_PER_DOUBLING
)
_SMOOTHED_POOLS = 5

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string,
    ratio double, n_chunks bigint, repetitive_chunks bigint, incompressible_chunks bigint
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. The full text's compression ratio must fall within ``bands``, interpolated
    on log length. Repetitive and random sections can cancel out in that ratio, so the text is also
    checked in chunks of ``chunk_bytes``: at most ``max_outlying_share`` may be outside their band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_outlying_share: float = 0.3
    compression_level: int = 3

    def band_at(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, lower, upper = zip(*self.bands, strict=True)
        log_length = np.log(np.maximum(n_bytes, 1))
        knots = np.log(lengths)
        return np.interp(log_length, knots, lower), np.interp(log_length, knots, upper)


PROSE_RULES = QualityRules()


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = PROSE_RULES,
    *,
    fence: float = 3.0,
    min_margin: float = 0.08,
    min_texts: int = 30,
) -> QualityRules:
    """Return ``rules`` with the lower compression ratio bounds raised to fit this corpus.

    Fixed bands must accept any prose, so they also accept text padded with markup or symbols. For
    each length class, the bound is Tukey's lower fence over the distinct in-band texts: the first
    quartile of the ratios minus the larger of ``fence`` times the interquartile range and
    ``min_margin`` times the median. Sparse classes are pooled with their neighbours until they
    reach ``min_texts``. A rolling median over the pools prevents a cluster of near-duplicates that
    dominates one or two pools from setting a bound. Bounds are interpolated and extrapolated along
    the default prose curve, so every length is covered. Upper bounds are unchanged, since noise is
    incompressible in any corpus.

    Each text is compressed in full, and one histogram per length class is collected to the driver.
    Null and empty texts are skipped, duplicate texts count once, and other columns are ignored. If
    the corpus has fewer than ``min_texts`` texts in total, no bound changes.
    """

    def compute_ratios(batch: pa.RecordBatch) -> Columns:
        texts = _encoded(batch["text"])
        n_bytes = np.array([len(text) for text in texts])
        ratio = _compression_ratios(rules, texts)
        lower, upper = rules.band_at(n_bytes)
        in_band = (lower <= ratio) & (ratio <= upper)
        return {
            "digest": batch["digest"].filter(in_band),
            "length_class": np.rint(
                _CLASSES_PER_DOUBLING * np.log2(n_bytes[in_band])
            ).astype(int),
            # Round to limit the number of histogram bins.
            "ratio": ratio[in_band].round(3),
        }

    texts = (
        docs.select("text").filter("text <> ''").withColumn("digest", xxhash64("text"))
    )
    ratios = map_batches(
        texts, compute_ratios, "digest bigint, length_class bigint, ratio double"
    )
    histogram = ratios.distinct().groupBy("length_class", "ratio").count().toArrow()
    sorted_histogram = histogram.sort_by(
        [("length_class", "ascending"), ("ratio", "ascending")]
    )
    classes, ratio, counts = (column.to_numpy() for column in sorted_histogram.columns)

    lower, upper = rules.band_at(_CLASS_LENGTHS)
    fitted_lower = np.maximum(
        lower,
        _compute_lower_fences(classes, ratio, counts, fence, min_margin, min_texts),
    )
    bands = zip(
        _CLASS_LENGTHS.tolist(), fitted_lower.tolist(), upper.tolist(), strict=True
    )
    return replace(rules, bands=tuple(bands))


def measure_quality(docs: DataFrame, rules: QualityRules = PROSE_RULES) -> DataFrame:
    """Compute quality metrics and apply the rules to each document, in one pass without a shuffle.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed``, ``kept`` and the first rejection ``reason``
    (``too_short``, ``repeated_words``, ``repetitive``, ``incompressible`` or ``outlying_chunks``);
    the full text's ``ratio``; and how many of its ``n_chunks`` are repetitive or incompressible.

    Null text is treated as empty and rejected as too short. Null ids and duplicate rows are
    evaluated normally, texts are never truncated, and other columns are ignored. Empty input
    produces empty output.
    """

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], **_evaluate_quality(rules, batch["text"])}

    return map_batches(
        docs.select("doc_id", "text"),
        compute_metrics,
        f"doc_id bigint, {_METRICS_SCHEMA}",
    )


def filter_quality(docs: DataFrame, rules: QualityRules = PROSE_RULES) -> DataFrame:
    """Return the rows that pass ``measure_quality``, with all columns and without a shuffle."""
    quality_udf = make_text_udf(
        docs.sparkSession, partial(_evaluate_quality, rules), "kept boolean"
    )
    return docs.filter(quality_udf(col("text"))["kept"])


def _compute_lower_fences(
    classes: np.ndarray,
    ratios: np.ndarray,
    counts: np.ndarray,
    fence: float,
    min_margin: float,
    min_texts: int,
) -> np.ndarray:
    """Compute each length class's lower bound from the ``counts`` of texts by class and ratio."""
    class_sizes = np.bincount(classes, counts, len(_CLASS_LENGTHS))
    # Residuals from this curve make ratios comparable across lengths.
    trend, _ = PROSE_RULES.band_at(_CLASS_LENGTHS)
    # Cap each class's weight so that a large class does not dominate the sparse ones in its pool.
    weights = counts * np.minimum(1, max(min_texts, 1) / class_sizes[classes])
    centres, residual_fences = [], []
    for pool in _pool_length_classes(class_sizes, min_texts):
        in_pool = np.isin(classes, pool)
        quantile = partial(np.quantile, weights=weights[in_pool], method="inverted_cdf")
        q1, q3 = quantile((ratios - trend[classes])[in_pool], [0.25, 0.75])
        margin = max(fence * (q3 - q1), min_margin * quantile(ratios[in_pool], 0.5))
        centres.append(np.average(classes[in_pool], weights=weights[in_pool]))
        residual_fences.append(q1 - margin)
    if not residual_fences:
        return np.zeros(len(trend))

    # The rolling median uses full windows at both edges, and the lower median for even widths.
    width = min(_SMOOTHED_POOLS, len(residual_fences))
    medians = np.sort(sliding_window_view(residual_fences, width))[:, (width - 1) // 2]
    smoothed = np.pad(medians, (width // 2, (width - 1) // 2), "edge")
    return trend + np.interp(np.arange(len(trend)), centres, smoothed)


def _pool_length_classes(class_sizes: np.ndarray, min_texts: int) -> list[list[int]]:
    """Pool adjacent classes to reach ``min_texts``, merging any remainder into the last pool."""
    pools, current_pool = [], []
    for length_class in np.flatnonzero(class_sizes):
        current_pool.append(length_class)
        if class_sizes[current_pool].sum() >= min_texts:
            pools.append(current_pool)
            current_pool = []
    if pools:
        pools[-1] += current_pool
    return pools


def _evaluate_quality(rules: QualityRules, texts: pa.Array) -> Columns:
    encoded, words = _encoded(texts), Words.of(texts)
    n_repeat_words = _count_repeated_words(words)
    ratio = _compression_ratios(rules, encoded)
    n_chunks, n_repetitive, n_incompressible = _chunk_counts(rules, encoded)
    lower, upper = rules.band_at(np.array([len(text) for text in encoded]))
    violations = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < lower,
        "incompressible": ratio > upper,
        "outlying_chunks": n_repetitive + n_incompressible
        > rules.max_outlying_share * n_chunks,
    }
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.ids], words.offsets
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": ~np.any(list(violations.values()), axis=0),
        "reason": np.select(list(violations.values()), list(violations), None),
        "ratio": ratio,
        "n_chunks": n_chunks,
        "repetitive_chunks": n_repetitive,
        "incompressible_chunks": n_incompressible,
    }


def _encoded(texts: pa.Array) -> list[bytes]:
    data, offsets = flatten_bytes(texts)
    return [data[start:end].tobytes() for start, end in pairwise(offsets)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_ids = segment_ids(words.offsets)
    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_WORDS] == text_ids[REPEAT_WORDS - 1 :]
    )
    ngram_keys = text_ids[starts] << 32 | window_ids(words.ids, REPEAT_WORDS)[starts]
    ngram_ids = pc.dictionary_encode(ngram_keys).indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(text_ids), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return segment_sums(covered, words.offsets)


def _compression_ratios(rules: QualityRules, texts: list[bytes]) -> np.ndarray:
    compress = ZstdCompressor(level=rules.compression_level).compress
    return np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )


def _chunk_counts(rules: QualityRules, texts: list[bytes]) -> list[np.ndarray]:
    """Count each text's chunks: in total, below the compression ratio band, and above it."""
    compress = ZstdCompressor(level=rules.compression_level).compress
    chunk_size = rules.chunk_bytes
    min_compressed, max_compressed = (
        chunk_size * float(bound) for bound in rules.band_at(chunk_size)
    )
    counts = []
    for text in texts:
        # The last chunk overlaps the previous one, so all are full size and the tail is covered.
        last_start = len(text) - chunk_size
        starts = (
            [*range(0, last_start, chunk_size), last_start] if last_start >= 0 else []
        )
        compressed_sizes = [
            len(compress(text[start : start + chunk_size])) for start in starts
        ]
        outliers = sum(n < min_compressed for n in compressed_sizes), sum(
            n > max_compressed for n in compressed_sizes
        )
        counts.append((len(compressed_sizes), *outliers))
    return [np.array(column) for column in zip(*counts, strict=True)]
