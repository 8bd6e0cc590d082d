"""Ingesting log files from the sites' upload folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    regexp_extract,
    substring_index,
    timestamp_millis,
    xxhash64,
)

from sitesync.sources.files import SharedPath
from sitesync.sources.tables import LOG_FILES, escape_glob, read_feed, table_path


def ingest_log_files(spark: SparkSession, upload_dir: str, data_dir: str) -> None:
    """Append new files in ``upload_dir/<site number>/`` to the ``log_files`` table in ``data_dir``.

    Sites reuse file names, so a file is identified by its path and modification time. Spark's file
    source is unsuitable because it tracks files by path alone and skips empty ones. A file must be
    complete when it appears. Its modification time, in the session time zone, is recorded as
    ``picked_up_at``.
    """
    output_path = SharedPath(spark, table_path(data_dir, LOG_FILES))
    output_path.make_folder()
    listing = SharedPath(spark, upload_dir).files_matching("*/[^._]*")
    listed_files = _with_file_id(
        spark.createDataFrame(listing, "path string, millis bigint, size bigint")
    )
    new_files = listed_files.join(
        read_feed(spark, data_dir, LOG_FILES), "file_id", "left_anti"
    ).collect()
    if not new_files:
        return

    empty_files = [(file.path, file.millis, "") for file in new_files if not file.size]
    files = spark.createDataFrame(
        empty_files, "path string, millis bigint, file_text string"
    )
    if non_empty_paths := [escape_glob(file.path) for file in new_files if file.size]:
        contents = spark.read.format("binaryFile").load(non_empty_paths)
        files = files.union(
            contents.selectExpr(
                "path", "unix_millis(modificationTime)", "string(content)"
            )
        )
    _with_file_id(files).select(
        "file_id",
        regexp_extract("path", r"/(\d+)/[^/]+\z", 1)
        .try_cast("bigint")
        .alias("source_site"),
        substring_index("path", "/", -1).alias("file_name"),
        timestamp_millis("millis").cast("timestamp_ntz").alias("picked_up_at"),
        "file_text",
    ).write.mode("append").parquet(str(output_path))


def _with_file_id(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "file_id", xxhash64(substring_index("path", "/", -2), "millis")
    )
