"""Detect results that are anomalous for their parameter, machine or patient.

Values are compared on a log scale, normalized by their parameter's spread. All baselines use
medians and quartiles, so they are robust to the anomalies being detected.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    trim,
    when,
)

from sitesync.catalog import PATIENTS, RESULTS
from sitesync.functions.text import clean_code, is_blank, parse_decimal
from sitesync.operators.joins import lookup_join
from sitesync.plans.faults import get_machine_names
from sitesync.sources.store import open_store
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize

_MACHINE_KEY = ["source_site", "machine_fid"]
_PANEL_KEY = ["source_site", "order_id"]

# Thresholds in units of spread, for single values and for per-machine or per-person medians.
_EXTREME_THRESHOLD = 5.0
_SHIFT_THRESHOLD = 3.0
_NORMAL_THRESHOLD = 2.5
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
_MIN_SPREAD = 0.01
# Minimum share of positive values for a parameter to be modelled on a log scale.
_MIN_POSITIVE_SHARE = 0.5


def detect_implausible_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fewest_per_parameter: int = 20,
    fewest_per_machine: int = 5,
    fewest_per_person: int = 3,
) -> DataFrame:
    """Return anomalous results, each labelled with the first matching ``suspicion``.

    * ``wrong_mapping``: the machine's median for this parameter is far from the overall baseline.
    * ``corrupted_transfer``: the text is neither a number nor a word, or the value would be
      normal if its decimal point were moved.
    * ``swapped_sample``: most of a panel deviates from the person's other results across all sites.
    * ``extreme_value``: the value is an outlier that matches none of the above.
    * ``not_judged``: the value is numeric but its parameter has no baseline.

    Every result is checked. The ``fewest_per_*`` arguments set each baseline's minimum sample size.
    ``deviation`` is the value's log distance from ``usual_value`` in units of the parameter's spread.
    The per-parameter baselines are saved to the ``parameter_norms`` table.
    """
    results = materialize(_read_latest_results(spark, data_dir))
    store = open_store(spark, output_dir, "plausibility")
    store.commit(
        replace={
            "parameter_norms": _compute_parameter_baselines(
                results, fewest_per_parameter
            )
        }
    )

    with_baselines = lookup_join(
        results, store.read("parameter_norms"), ["parameter_code"]
    )
    deviation = F.log(col("value") / col("usual_value")) / col("spread")
    scored = materialize(
        _with_person_key(with_baselines, spark, data_dir).withColumn(
            "deviation", deviation
        )
    )
    shifted_machines = _find_shifted_machines(scored, fewest_per_machine)
    enriched = lookup_join(scored, shifted_machines, [*_MACHINE_KEY, "parameter_code"])
    enriched = lookup_join(
        enriched, _find_mismatched_panels(scored, fewest_per_person), _PANEL_KEY
    )
    flagged = enriched.withColumn("suspicion", _classify_anomaly()).dropna(
        subset=["suspicion"]
    )
    return lookup_join(
        flagged, get_machine_names(spark, data_dir), _MACHINE_KEY
    ).select(
        "source_site",
        "result_id",
        "order_id",
        "patient_master_id",
        "machine_fid",
        "machine_name",
        "parameter_code",
        "result_text",
        "usual_value",
        "deviation",
        "suspicion",
    )


def _read_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each result, dropping results whose latest text is blank."""
    detail_columns = [
        "result_text",
        "parameter_code",
        "order_id",
        "patient_master_id",
        "machine_fid",
    ]
    return (
        read_site_table(spark, data_dir, RESULTS)
        .dropna(subset=["result_id"])
        .groupBy("source_site", "result_id")
        .agg(
            F.max(struct("modified_date", "db_status", *detail_columns)).alias("newest")
        )
        .select(
            "source_site",
            "result_id",
            *(f"newest.{column}" for column in detail_columns),
        )
        .filter(~is_blank("result_text"))
        .withColumn("value", parse_decimal("result_text"))
    )


def _compute_parameter_baselines(results: DataFrame, min_samples: int) -> DataFrame:
    """Compute the median and log-scale spread of each parameter with enough positive values."""
    positive_value = when(col("value") > 0, col("value"))
    quartiles = percentile_approx(positive_value, [0.25, 0.5, 0.75])
    spread = F.log(quartiles[2] / quartiles[0]) / _IQR_PER_SIGMA
    baselines = results.groupBy("parameter_code").agg(
        quartiles[1].alias("usual_value"),
        greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
        count(positive_value).alias("positives"),
        count("value").alias("numbers"),
    )
    min_positives = greatest(lit(min_samples), col("numbers") * _MIN_POSITIVE_SHARE)
    return baselines.filter(col("positives") >= min_positives)


def _with_person_key(
    results: DataFrame, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Add a ``person`` key: the chain-wide card ID, falling back to the site-local registration."""
    registration_key = ["source_site", "patient_master_id"]
    cards = (
        read_site_table(spark, data_dir, PATIENTS)
        .groupBy(*registration_key)
        .agg(F.min(clean_code("patient_id")).alias("card"))
    )
    local_id = concat(
        lit("site "), "source_site", lit(" patient "), "patient_master_id"
    )
    return lookup_join(results, cards, registration_key).withColumn(
        "person", coalesce("card", local_id)
    )


def _median_deviations(
    scored: DataFrame, key: list[str], min_samples: int
) -> DataFrame:
    grouped = scored.dropna(subset=[*key, "deviation"]).groupBy(*key)
    median = percentile_approx("deviation", 0.5, accuracy=100)
    medians = grouped.agg(median.alias("norm"), count("*").alias("measured"))
    return medians.filter(col("measured") >= min_samples).drop("measured")


def _find_shifted_machines(scored: DataFrame, min_samples: int) -> DataFrame:
    medians = _median_deviations(scored, [*_MACHINE_KEY, "parameter_code"], min_samples)
    return medians.filter(F.abs("norm") > _SHIFT_THRESHOLD).withColumnRenamed(
        "norm", "machine_shift"
    )


def _find_mismatched_panels(scored: DataFrame, min_samples: int) -> DataFrame:
    """Find orders where most compared values, and at least two, deviate from the person's baseline."""
    key = ["person", "parameter_code"]
    is_outlier = F.abs(col("deviation") - col("norm")) > _SHIFT_THRESHOLD
    outlier_count = count_if(is_outlier)
    compared_count = count(is_outlier)
    return (
        lookup_join(scored, _median_deviations(scored, key, min_samples), key, "inner")
        .groupBy(*_PANEL_KEY)
        .agg(
            ((outlier_count >= 2) & (outlier_count * 2 > compared_count)).alias(
                "foreign"
            )
        )
        .filter("foreign")
    )


def _classify_anomaly() -> Column:
    deviation = col("deviation")
    text = trim("result_text")
    is_extreme = F.abs(deviation) > _EXTREME_THRESHOLD
    tenfold_deviation = log(10) / col("spread")
    decimal_shift = F.round(deviation / tenfold_deviation)
    is_decimal_error = is_extreme & (
        F.abs(deviation - decimal_shift * tenfold_deviation) < _NORMAL_THRESHOLD
    )
    # Free-text remarks and measurement limits such as "<4.1" are valid results.
    is_garbled = col("value").isNull() & ~text.rlike(r"\p{L}|^[<>]|^\z")
    return (
        when(col("machine_shift").isNotNull() & deviation.isNotNull(), "wrong_mapping")
        .when(is_garbled | is_decimal_error, "corrupted_transfer")
        .when(col("foreign"), "swapped_sample")
        .when(col("usual_value").isNull() & col("value").isNotNull(), "not_judged")
        .when(is_extreme | (col("value") <= 0), "extreme_value")
    )


JOBS = (detect_implausible_results,)
