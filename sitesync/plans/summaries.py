"""Sketch- and bitmap-based jobs for queries that run too often to compute in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    xxhash64,
)

from sitesync.catalog import (
    CLINICAL_TABLES,
    LOG_EXCEPTIONS,
    MACHINES,
    ORDERS,
    PATIENTS,
    RESULTS,
)
from sitesync.operators.validate import RECORD_KEY, get_applicable_messages
from sitesync.plans.infrastructure import compute_replication_lags
from sitesync.plans.replicas import get_table_versions
from sitesync.sources.store import save_table
from sitesync.sources.tables import read_feed, read_site_table
from sitesync.sources.workspace import materialize

_RECORD_TABLES = (*CLINICAL_TABLES, LOG_EXCEPTIONS, MACHINES)

# 2^15 registers take 32 KiB and have a standard error of 0.6 percent.
_SKETCH_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_ID_BITS_PER_WORD = 6
_IDS_PER_WORD = 1 << _ID_BITS_PER_WORD


def approx_distinct_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct records changed per table and day, plus a per-table total (null date).

    One HyperLogLog sketch is stored per table and day; totals come from merging the sketches.
    """
    messages = get_applicable_messages(read_feed(spark, data_dir), _RECORD_TABLES)
    record_key = concat_ws(":", "record_id", "location_id")
    daily_sketches = messages.groupBy(
        "topic", col("arrived_at").cast("date").alias("arrival_date")
    ).agg(
        count("*").alias("messages"),
        hll_sketch_agg(record_key, _SKETCH_REGISTER_BITS).alias("sketch"),
    )
    sketches = save_table(daily_sketches, output_dir, "record_sketches")
    group_columns = ["topic", "arrival_date"]
    return sketches.groupingSets([group_columns, ["topic"]], *group_columns).agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_records"),
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 replication lag per topic and day across all sites, in one pass."""
    percentiles = (50, 90, 99)
    lags = compute_replication_lags(
        spark, data_dir, [ORDERS, RESULTS, PATIENTS, LOG_EXCEPTIONS]
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("lag", probabilities, _QUANTILE_ACCURACY)
    return lags.groupBy(
        "topic", col("arrived_at").cast("date").alias("arrival_date")
    ).agg(
        count("*").alias("messages"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approx_most_resent_records(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: records resent so often that each exceeds ``share`` of the feed.

    A bounded-size frequent-items sketch selects candidates, so only those are shuffled. An exact
    count of the candidates then removes false positives.
    """
    messages = get_applicable_messages(read_feed(spark, data_dir), _RECORD_TABLES)
    records = materialize(
        messages.select(*RECORD_KEY, xxhash64(*RECORD_KEY).alias("fingerprint"))
    )
    # The sketch holds at most 2 / share fingerprints.
    candidates = records.freqItems(["fingerprint"], share / 2).first()[0]
    is_candidate = expr(f"fingerprint IN ({', '.join(map(str, candidates)) or 'NULL'})")
    return (
        records.filter(is_candidate)
        .groupBy(*RECORD_KEY)
        .agg(count("*").alias("approx_messages"))
        .filter(col("approx_messages") > records.count() * share)
    )


def approx_missing_results(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find results that a site flagged as synced but that are missing from the central table.

    The centre publishes a bitmap of each site's ids, and sites compare against only that bitmap.
    Site ids are dense, so this takes a few bits per key, like a Bloom filter, but has no false
    positives that could hide a missing result.
    """
    central_versions = get_table_versions(spark, data_dir, RESULTS, [])
    central_ids = central_versions.withColumnRenamed("location_id", "source_site")
    sorted_bitmaps = _build_id_bitmaps(central_ids, "known").sortWithinPartitions(
        "source_site", "word_no"
    )
    central_bitmaps = save_table(sorted_bitmaps, output_dir, "known_result_ids")

    results = read_site_table(spark, data_dir, RESULTS)
    synced = results.filter((col("is_sync") == 1) & col("result_id").isNotNull())
    return (
        _build_id_bitmaps(synced, "synced")
        .join(central_bitmaps, ["source_site", "word_no"], "left")
        .withColumn("missing", expr("synced & ~coalesce(known, 0L)"))
        .filter(col("missing") != 0)
        .withColumn("bit", explode(sequence(lit(0), lit(_IDS_PER_WORD - 1))))
        .filter(bit_get("missing", "bit") == 1)
        .select(
            "source_site",
            (col("word_no") * _IDS_PER_WORD + col("bit")).alias("result_id"),
        )
    )


def _build_id_bitmaps(results: DataFrame, output_column: str) -> DataFrame:
    """Build one 64-bit word per site and range of 64 result ids, with a bit set for each id present."""
    word_no = shiftright("result_id", _ID_BITS_PER_WORD)
    bit_mask = expr(f"shiftleft(1L, CAST(pmod(result_id, {_IDS_PER_WORD}) AS INT))")
    return results.groupBy("source_site", word_no.alias("word_no")).agg(
        bit_or(bit_mask).alias(output_column)
    )


JOBS = (
    approx_distinct_records,
    approx_lag_quantiles,
    approx_most_resent_records,
    approx_missing_results,
)
