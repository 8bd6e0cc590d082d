"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitesync.sources.files import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder that ends with the process.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="sitesync-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_root(spark)}/{label}-{uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return the folder for a job's output and state: ``output_dir`` or a new scratch folder."""
    return output_dir.rstrip("/") if output_dir else new_scratch_folder(spark, label)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, for reuse or to truncate a growing lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, **options: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that the planner gets accurate size statistics.

    A checkpoint keeps the original plan's size estimate. In iterative joins those estimates
    multiply until computing them takes longer than the query itself. ``options`` are passed to the
    Parquet writer.
    """
    return _write_and_read_back(
        rows, new_scratch_folder(rows.sparkSession, "pinned"), (), **options
    )


@contextmanager
def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary Parquet table, so each job reads only the columns it needs."""
    with SharedPath(
        rows.sparkSession, get_shared_root(rows.sparkSession)
    ).temporary_child() as folder:
        yield _write_and_read_back(rows, str(folder / "rows"), partition_by, **options)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted on exit.

    A materialized table no longer needs its upstream shuffle files, so within the block they are
    cleaned up as each query ends rather than at a later garbage collection.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with SharedPath(spark, get_shared_root(spark)).temporary_child() as folder:
            yield lambda rows: _write_and_read_back(rows, f"{folder}/{uuid4().hex}", ())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: Sequence[str], **options: str
) -> DataFrame:
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
