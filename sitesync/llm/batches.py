"""Run NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesync.sources.files import SharedPath
from sitesync.sources.workspace import new_scratch_folder

Columns = Mapping[str, Any]

BATCH_BYTES = 1 << 19

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Pass each partition to ``transform`` in batches of about ``batch_bytes`` (at least one row)."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(_split_batches(batches, batch_bytes)):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    _distribute_package(df.sparkSession)
    return df.mapInArrow(transform_partition, result_type)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each batch, producing columns that match ``schema``."""
    return map_partitions(
        df, lambda batches: map(transform, batches), schema, batch_bytes
    )


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = 1,
) -> DataFrame:
    """Repartition by the integer column ``key`` and pass complete groups to ``transform``.

    Groups are passed one at a time, or batched together until they reach ``batch_bytes``. Each
    group is buffered in memory, so the caller must bound its size.
    """

    def transform_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(transform, _batch_by_group(batches, key, batch_bytes))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), transform_groups, schema
    )


def make_text_udf(
    spark: SparkSession, transform: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps text to structs, so that other columns stay in the JVM."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def transform_texts(texts: pa.Array) -> pa.Array:
        batches = _split_batches([pa.record_batch({"text": texts})], BATCH_BYTES)
        results = [
            pa.record_batch(transform(batch["text"]), schema=arrow_schema)
            for batch in batches
        ]
        return pa.concat_batches(results).to_struct_array()

    _distribute_package(spark)
    return arrow_udf(transform_texts, result_type)


def filled(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce consecutive batches while their combined size fits in ``batch_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > batch_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _row_byte_offsets(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return np.append(0, sizes.cumsum())


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets, start = _row_byte_offsets(batch), 0
        while start < batch.num_rows:
            end = np.searchsorted(byte_offsets, byte_offsets[start] + batch_bytes)
            yield batch[start:end]
            start = end


def _batch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    remaining_bytes = batch_bytes
    last_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        byte_offsets = _row_byte_offsets(batch)
        start = 0
        group_starts = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        group_byte_offsets = byte_offsets[group_starts]
        while (
            split_idx := np.searchsorted(
                group_byte_offsets, byte_offsets[start] + remaining_bytes
            )
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[start : group_starts[split_idx]]])
            buffer = []
            remaining_bytes = batch_bytes
            start = group_starts[split_idx]
        buffer.append(batch[start:])
        remaining_bytes = remaining_bytes - (byte_offsets[-1] - byte_offsets[start])
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = SharedPath(spark, new_scratch_folder(spark, "library") + ".zip")
    path.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path.uri())
    _contexts_with_package.add(spark.sparkContext)
