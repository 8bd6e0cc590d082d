"""Estimate the typical range of each measured parameter from the lab chain's own results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, stddev_samp

from sitesync.catalog import RESULTS, STATUS_RELEASED
from sitesync.functions.text import parse_decimal
from sitesync.operators.joins import (
    broadcast_if_within_limit,
    lookup_join,
    union_by_name,
)
from sitesync.operators.merge import LatestWins
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize

_PARAMETER_KEY = ["parameter_code"]


def trimmed_result_ranges(
    spark: SparkSession, data_dir: str, *, deviations: float = 3, max_passes: int = 20
) -> DataFrame:
    """Compute each parameter's mean, standard deviation, min and max after iterative sigma clipping.

    Each pass removes values more than ``deviations`` standard deviations from the mean of the
    remaining values. These always form an interval, so a pass only narrows two bounds per parameter
    and the values are never rewritten.
    """
    values = materialize(
        read_site_table(spark, data_dir, RESULTS)
        .filter(col("db_status") == STATUS_RELEASED)
        .select("source_site", "result_id", *_PARAMETER_KEY, "result_text")
        .dropna()
        .distinct()
        .select(*_PARAMETER_KEY, parse_decimal("result_text").alias("value"))
        .dropna()
    )
    lower_bound = col("mean_value") - deviations * col("sd_value")
    upper_bound = col("mean_value") + deviations * col("sd_value")
    # Identical values have no outliers, even if floating-point error shifts their mean.
    has_spread = col("lowest") < col("highest")
    has_outliers = has_spread & (
        (col("lowest") < lower_bound) | (col("highest") > upper_bound)
    )

    initial_stats = _summarise(values).withColumn("total_values", col("kept_values"))
    pass_stats = [materialize(initial_stats.withColumn("rounds", lit(0)))]
    while len(pass_stats) <= max_passes:
        bounds = (
            pass_stats[-1]
            .filter(has_outliers)
            .select(
                *_PARAMETER_KEY,
                "total_values",
                greatest("lowest", lower_bound).alias("low"),
                least("highest", upper_bound).alias("high"),
            )
        )
        if not (num_unconverged := bounds.count()):
            break
        joined = lookup_join(
            values,
            broadcast_if_within_limit(bounds, num_unconverged),
            _PARAMETER_KEY,
            "inner",
        )
        inliers = joined.filter(col("value").between(col("low"), col("high")))
        stats = _summarise(inliers, "total_values")
        pass_stats.append(materialize(stats.withColumn("rounds", lit(len(pass_stats)))))

    final_stats = LatestWins(_PARAMETER_KEY, order="rounds").resolve(
        union_by_name(pass_stats)
    )
    count_columns = ["total_values", "kept_values", "rounds"]
    return final_stats.select(
        *_PARAMETER_KEY, *count_columns, "mean_value", "sd_value", "lowest", "highest"
    )


def _summarise(values: DataFrame, *extra_group_columns: str) -> DataFrame:
    return values.groupBy(*_PARAMETER_KEY, *extra_group_columns).agg(
        count("*").alias("kept_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("sd_value"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


JOBS = (trimmed_result_ranges,)
