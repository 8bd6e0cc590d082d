"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return rows of ``documents`` with their columns unchanged. Handling of nulls, duplicate
rows and empty input follows the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesync.llm.documents import read_table
from sitesync.llm.exact_dedup import drop_exact_duplicates
from sitesync.llm.mixing import mix_documents, assign_round_robin_weights
from sitesync.llm.near_dedup import drop_near_duplicates
from sitesync.llm.packing import pack_pieces
from sitesync.llm.quality import filter_quality, fit_bands
from sitesync.llm.recipe import (
    MIX_SHARE,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    word_encoding,
)
from sitesync.llm.tokenizing import tokenize_documents
from sitesync.sources.workspace import materialize_as_parquet


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or incompressible."""
    return filter_quality(docs, fit_bands(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return mix_documents(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), total_share=MIX_SHARE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns every chunk of every row with its 16-bit token ``ids``, ``sequence_id`` and ``offset``.
    """
    chunks_df = tokenize_documents(docs, word_encoding(id_bytes=2), SEQUENCE_TOKENS)
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_prose),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
