"""Reports that each run one operator over a full table, replacing long outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, sha2, size

from sitesync.llm.documents import read_table
from sitesync.llm.exact_dedup import find_exact_duplicates
from sitesync.llm.language_model import score_texts, train_language_model
from sitesync.llm.mixing import plan_mix, assign_round_robin_weights
from sitesync.llm.near_dedup import find_near_duplicates
from sitesync.llm.packing import pack_pieces
from sitesync.llm.quality import fit_bands, measure_quality
from sitesync.llm.recipe import (
    MIX_SHARE,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    word_encoding,
)
from sitesync.llm.substring_dedup import remove_repeated_passages
from sitesync.llm.suffix_dedup import remove_repeated_bytes
from sitesync.llm.tokenizing import tokenize_documents
from sitesync.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
FOLDS, HELD_OUT_FOLD = 7, 2


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which row is kept from each group of exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(_read_texts(spark, data_dir))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    docs = _read_texts(spark, data_dir)
    return measure_quality(docs, fit_bands(docs))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed by the URL rules, falling back to host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in earlier documents."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    pieces = tokenize_documents(
        _read_texts(spark, data_dir), word_encoding(tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "source")
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), total_share=MIX_SHARE
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    duplicates = find_near_duplicates(_read_texts(spark, data_dir))
    return duplicates.select("doc_id", "n_shingles", "component_id", "kept")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir).select("doc_id", "text")


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(spans_col, zero, lambda acc, span: acc + span.end - span.start)
