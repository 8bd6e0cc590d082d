"""Reports on site tables: column profiles, sync backlog and rows that capture misses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from sitesync.defaults import SNAPSHOT_TIME
from sitesync.operators.capture import (
    EXPORTED_CAPTURES,
    LOOKBACK_CAPTURES,
    CaptureOptions,
)
from sitesync.operators.joins import union_by_name
from sitesync.parallel import run_concurrently
from sitesync.sources.tables import read_site_table, site_table_name


def scan_site_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the columns of every site table and count the nulls in each."""

    def profile_table(options: CaptureOptions) -> DataFrame:
        df = read_site_table(spark, data_dir, options.table)
        counts = df.agg(
            count("*").alias("row_count"),
            array(*(count(f"`{column}`") for column in df.columns)).alias("filled"),
        )
        return counts.select(
            "row_count", posexplode("filled").alias("place", "filled")
        ).select(
            lit(site_table_name(options.table)).alias("table_name"),
            get(lit(df.columns), "place").alias("column_name"),
            (col("place") + 1).alias("ordinal"),
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
        )

    return union_by_name(run_concurrently(spark, profile_table, EXPORTED_CAPTURES))


def sync_backlog_by_site(
    spark: SparkSession, data_dir: str, *, cycle_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count unsynced and next-cycle rows per table and site, with the oldest unsynced timestamp."""

    def get_sync_states(options: CaptureOptions) -> DataFrame:
        return read_site_table(spark, data_dir, options.table).select(
            lit(site_table_name(options.table)).alias("table_name"),
            "source_site",
            (col("is_sync") == 0).alias("waiting"),
            options.is_due(cycle_time).alias("due"),
            coalesce("modified_date", options.created_column).alias("since"),
        )

    sync_states = union_by_name(
        run_concurrently(spark, get_sync_states, EXPORTED_CAPTURES)
    )
    return sync_states.groupBy("table_name", "source_site").agg(
        count("*").alias("total_rows"),
        count_if("waiting").alias("unsynced"),
        count_if("due").alias("next_cycle"),
        F.min(when(col("waiting"), col("since"))).alias("oldest_unsynced"),
    )


def stranded_rows(
    spark: SparkSession, data_dir: str, *, cycle_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return unsynced rows that incremental capture misses, why, and whether a resync sends them."""

    def find_stranded_rows(options: CaptureOptions) -> DataFrame:
        sync_flag = col("is_sync")
        created_at = col(options.created_column)
        reason = (
            when(~sync_flag.eqNullSafe(0), "bad_flag")
            .when(
                ~options.has_sendable_status().eqNullSafe(True), "status_out_of_range"
            )
            .when(created_at.isNull(), "no_time")
            .when(~options.is_recent(cycle_time), "too_old")
        )
        unsynced = read_site_table(spark, data_dir, options.table).filter(
            ~sync_flag.eqNullSafe(1)
        )
        return unsynced.filter(reason.isNotNull()).select(
            lit(site_table_name(options.table)).alias("table_name"),
            "source_site",
            col(options.table.id_column).alias("record_id"),
            created_at.alias("created_at"),
            reason.alias("reason"),
            options.is_resent().eqNullSafe(True).alias("resync_sends"),
        )

    return union_by_name(run_concurrently(spark, find_stranded_rows, LOOKBACK_CAPTURES))


JOBS = (scan_site_tables, sync_backlog_by_site, stranded_rows)
