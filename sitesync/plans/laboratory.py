"""Laboratory reports on orders, turnaround times and quality control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    stddev_samp,
    struct,
    when,
)

from sitesync.catalog import ORDERS, QC_RECORDS, RESULTS, STATUS_RELEASED
from sitesync.functions.text import clean_code, is_blank, parse_decimal
from sitesync.functions.times import minutes_between
from sitesync.operators.joins import lookup_join
from sitesync.operators.ordered import exact_percentiles
from sitesync.plans.replicas import build_merged_table
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize

MACHINE_KEY = ["location_id", "machine_fid"]
CONTROL_KEY = ["parameter_code", "lot_id", "control_level"]


def order_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's populated results and flag orders released while incomplete."""
    order_key = ["source_site", "order_id"]
    orders = (
        read_site_table(spark, data_dir, ORDERS)
        .dropna(subset=["order_id"])
        .groupBy(*order_key)
        .agg(F.max("db_status").alias("order_status"))
    )
    result_counts = (
        read_site_table(spark, data_dir, RESULTS)
        .dropna(subset=["order_id", "result_id"])
        .groupBy(*order_key, "result_id")
        .agg(bool_or(~is_blank("result_text")).alias("filled"))
        .groupBy(*order_key)
        .agg(count("*").alias("results"), count_if("filled").alias("filled_results"))
    )
    state = (
        when(col("results") == 0, "no_results")
        .when(col("filled_results") == 0, "waiting")
        .when(col("filled_results") == col("results"), "complete")
        .otherwise("partial")
    )
    is_released = col("order_status").eqNullSafe(STATUS_RELEASED)
    return (
        orders.join(result_counts, order_key, "left")
        .fillna(0, ["results", "filled_results"])
        .withColumns(
            {"state": state, "released_incomplete": is_released & (state != "complete")}
        )
    )


def compute_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct results with the ``minutes`` from creation to receipt of the value."""
    return (
        read_site_table(spark, data_dir, RESULTS)
        .select(
            "source_site",
            "result_id",
            "test_code",
            "created_date",
            "result_received_date",
        )
        .dropna()
        .filter(col("result_received_date") >= col("created_date"))
        .distinct()
        .withColumn("minutes", minutes_between("created_date", "result_received_date"))
    )


def result_turnaround_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround statistics per site and test, with the median across all sites."""
    key = ["source_site", "test_code"]
    turnarounds = materialize(
        compute_turnaround_times(spark, data_dir).select(*key, "minutes")
    )
    means = turnarounds.groupBy(*key).agg(
        count("*").alias("results"), avg("minutes").alias("mean_minutes")
    )
    site_percentiles = exact_percentiles(
        turnarounds, key, "minutes", {"p50_minutes": 50, "p90_minutes": 90}
    )
    chain_medians = exact_percentiles(
        turnarounds, ["test_code"], "minutes", {"chain_p50_minutes": 50}
    )
    site_stats = means.join(site_percentiles, key)
    return lookup_join(site_stats, chain_medians, ["test_code"]).select(
        *site_stats.columns, "chain_p50_minutes"
    )


def order_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and patients by site, day and test, with subtotals and a grand total."""
    order_key = struct("source_site", "order_id")
    patient_key = struct("source_site", "patient_master_id")
    orders = (
        read_site_table(spark, data_dir, ORDERS)
        .dropna(subset=["order_id", "created_date"])
        .select(
            "source_site",
            col("created_date").cast("date").alias("order_date"),
            coalesce(clean_code("test_code"), lit("UNKNOWN")).alias("test_code"),
            order_key.alias("order"),
            when(col("db_status") == STATUS_RELEASED, order_key).alias("released"),
            when(col("patient_master_id").isNotNull(), patient_key).alias("patient"),
        )
    )
    dimensions = ["source_site", "order_date", "test_code"]
    totals = orders.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        count_distinct("order").alias("orders"),
        count_distinct("released").alias("released_orders"),
        count_distinct("patient").alias("patients"),
    )
    return totals.select("depth", *dimensions, "orders", "released_orders", "patients")


def get_control_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged QC runs with non-null machine and control keys and a numeric ``value``."""
    records = build_merged_table(
        spark, data_dir, QC_RECORDS, [*MACHINE_KEY, *CONTROL_KEY, "result_value"]
    )
    return records.select(
        *MACHINE_KEY, *CONTROL_KEY, parse_decimal("result_value").alias("value")
    ).dropna()


def qc_control_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean and standard deviation per control lot, with the peer mean."""
    machine_stats = materialize(
        get_control_runs(spark, data_dir)
        .groupBy(*MACHINE_KEY, *CONTROL_KEY)
        .agg(
            count("*").alias("runs"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("sd_value"),
        )
    )
    peer_mean = F.sum(col("mean_value") * col("runs")) / F.sum("runs")
    peer_stats = machine_stats.groupBy(*CONTROL_KEY).agg(peer_mean.alias("peer_mean"))
    return lookup_join(machine_stats, peer_stats, CONTROL_KEY).select(
        *machine_stats.columns, "peer_mean"
    )


JOBS = (
    order_completion,
    result_turnaround_by_site,
    order_volume_rollup,
    qc_control_statistics,
)
