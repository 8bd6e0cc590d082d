"""Detecting and repairing gaps caused by lost messages, without a full resync."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    lit,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from sitesync.defaults import SNAPSHOT_TIME
from sitesync.operators.capture import (
    ORDER_CAPTURE,
    RESULT_CAPTURE,
    CaptureOptions,
    encode,
)
from sitesync.operators.joins import union_by_name
from sitesync.parallel import run_concurrently
from sitesync.plans.replicas import build_merged_table
from sitesync.sources.brokers import Broker, open_broker
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import resolve_output_folder, materialize

_CAPTURES = (ORDER_CAPTURE, RESULT_CAPTURE)


def diverging_id_ranges(
    spark: SparkSession, data_dir: str, *, range_bits: int = 8
) -> DataFrame:
    """Return the order and result id ranges in which site and central statuses differ.

    Each range of ``2 ** range_bits`` ids is aggregated to row counts and a checksum, and only those
    are compared. This locates mismatches at a fraction of the cost of a row-by-row comparison.
    """

    def find_mismatched_ranges(options: CaptureOptions) -> DataFrame:
        table = options.table
        first_id = shiftleft(shiftright(table.id_column, range_bits), range_bits)
        site_rows = _get_top_site_versions(spark, data_dir, options, []).withColumn(
            "at_site", lit(True)
        )
        central_rows = build_merged_table(spark, data_dir, table, []).withColumn(
            "at_site", lit(False)
        )
        # Rows that match on both sides cancel out in the XOR checksum.
        ranges = (
            union_by_name([site_rows, central_rows])
            .groupBy(
                lit(table.topic).alias("topic"),
                "location_id",
                first_id.alias("first_id"),
            )
            .agg(
                count_if("at_site").alias("site_rows"),
                count_if(~col("at_site")).alias("centre_rows"),
                bit_xor(xxhash64(table.id_column, "db_status")).alias("checksum"),
            )
        )
        return ranges.filter(col("checksum") != 0)

    last_id = (col("first_id") + (2**range_bits - 1)).alias("last_id")
    ranges = union_by_name(map(find_mismatched_ranges, _CAPTURES))
    return ranges.select(
        "topic", "location_id", "first_id", last_id, "site_rows", "centre_rows"
    )


def resend_lagging_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cycle_time: datetime = SNAPSHOT_TIME,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish only the orders and results that would change the central tables, and list them.

    These are the rows that are missing centrally or stored there with a lower status. A full resync
    reaches the same statuses by sending every row.
    """
    publisher = open_broker(
        spark, broker, resolve_output_folder(spark, output_dir, "resend"), cycle_time
    )

    def resend_table(options: CaptureOptions) -> DataFrame:
        table = options.table
        central_rows = build_merged_table(spark, data_dir, table, []).selectExpr(
            *table.key, "db_status AS centre_status", "true AS is_held"
        )
        site_rows = _get_top_site_versions(spark, data_dir, options, table.columns)
        needs_resend = col("is_held").isNull() | (
            col("db_status") > col("centre_status")
        )
        lagging_rows = materialize(
            site_rows.join(central_rows, table.key, "left").filter(needs_resend)
        )
        publisher.publish(table.topic, encode(lagging_rows, options))
        return lagging_rows.select(
            lit(table.topic).alias("topic"),
            col(table.id_column).alias("record_id"),
            "location_id",
            col("db_status").alias("site_status"),
            "centre_status",
        )

    return union_by_name(run_concurrently(spark, resend_table, _CAPTURES))


def _get_top_site_versions(
    spark: SparkSession, data_dir: str, options: CaptureOptions, columns: list[str]
) -> DataFrame:
    """Return the site version with the highest status per key, breaking ties by latest modification.

    Only rows that a resync would send and the centre would accept are considered.
    """
    table = options.table
    is_valid = col(table.id_column).isNotNull() & (col("location_id") != 0)
    rows = read_site_table(spark, data_dir, table).filter(
        options.is_resent() & is_valid
    )
    sort_columns = dict.fromkeys(
        ["db_status", "modified_date", "source_site", *columns]
    )
    version = struct(*(column for column in sort_columns if column not in table.key))
    return (
        rows.groupBy(*table.key)
        .agg(F.max(version).alias("row"))
        .select(*table.key, "row.*")
    )


JOBS = (diverging_id_ranges, resend_lagging_rows)
