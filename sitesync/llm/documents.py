"""Document keys, and helpers for applying operator results to a documents table.

A documents table has an integer ``doc_id`` and a ``text``. Either may be null or duplicated, so
operators use a composite key: ``rank`` is the id, with nulls sorted last, and ``version`` is a hash
of the remaining columns. Rows with the same key are treated as duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    nullif,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from sitesync.sources.tables import table_path

KEY = ["rank", "version"]
KEY_SCHEMA = "rank bigint, version bigint"

_NULL_ID_RANK = 2**63 - 1
_REPEAT_CHUNK_SIZE = 1 << 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's composite key followed by the given columns."""
    extra_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    hash_cols = ["text", to_json(struct(*extra_cols))] if extra_cols else ["text"]
    rank = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK))
    return docs.select(
        rank.alias("rank"), xxhash64(*hash_cols).alias("version"), *columns
    )


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def rank_to_doc_id(rank: Column | str) -> Column:
    """Convert a rank back to its ``doc_id``, mapping the sentinel rank to null."""
    return nullif(rank, lit(_NULL_ID_RANK))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times, adding a zero-based ``copy`` index.

    Rows are exploded in chunks to avoid building one large array.
    """
    chunk_starts = sequence(lit(0), times - 1, lit(_REPEAT_CHUNK_SIZE))
    chunk_end = least(col("copy") + _REPEAT_CHUNK_SIZE, times) - 1
    chunks = df.filter(times > 0).withColumn("copy", explode(chunk_starts))
    return chunks.withColumn("copy", explode(sequence("copy", chunk_end)))


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the matching ``docs`` row, with all its columns, for each row of ``selected_keys``."""
    unique_docs = keyed(docs, struct("*").alias("row")).dropDuplicates(KEY)
    matched_docs = unique_docs.join(selected_keys.groupBy(*KEY).count(), KEY)
    return repeat_rows(matched_docs, col("count")).select("row.*")
