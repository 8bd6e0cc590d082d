"""Clinical reports that link results to patient history and machine quality control (QC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    dense_rank,
    explode,
    lead,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    trim,
    xxhash64,
)

from sitesync.catalog import (
    PATIENTS,
    QC_RECORDS,
    RESULTS,
    STATUS_ARCHIVED,
    STATUS_MEASURED,
)
from sitesync.functions.text import clean_code, parse_decimal
from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.operators.ordered import with_preceding_aggregates
from sitesync.plans.replicas import build_merged_table
from sitesync.sources.store import save_table
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize

_REGISTRATION_KEY = ["source_site", "patient_master_id"]
_CHANNEL_KEY = ["source_site", "machine_fid", "parameter_code"]
_CONTROL_NUMBER_PATTERN = r"(-?[0-9]{1,9}(?:\.[0-9]{1,6})?)"


def patient_result_timeline(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a time series of numeric results per patient and parameter, with each previous result.

    Patients are identified by a chain-wide card, so a series can span sites. Only the latest version
    of each registration and result is used, and only results that have been measured.
    """
    patients = _get_latest_records(
        read_site_table(spark, data_dir, PATIENTS), _REGISTRATION_KEY, ["patient_id"]
    )
    cards = patients.select(
        *_REGISTRATION_KEY, clean_code("patient_id").alias("card")
    ).dropna()
    series_key = ["card", "parameter_code"]
    time_column = "result_received_date"
    tie_breakers = [
        "db_status",
        "result_text",
        time_column,
        "parameter_code",
        "patient_master_id",
    ]
    results = (
        _get_latest_records(
            read_site_table(spark, data_dir, RESULTS),
            ["source_site", "result_id"],
            tie_breakers,
        )
        .filter(col("db_status").between(STATUS_MEASURED, STATUS_ARCHIVED))
        .withColumn("result_value", parse_decimal("result_text"))
    )
    result_columns = ["source_site", "result_id", time_column, "result_value"]
    measurements = lookup_join(results, cards, _REGISTRATION_KEY, "inner")
    measurements = materialize(
        measurements.select(
            *result_columns[:2], *series_key, *result_columns[2:]
        ).dropna()
    )

    order_by = [time_column, "source_site", "result_id"]
    aggregates = {
        "before": (F.sum, lit(1)),
        "previous": (F.max, struct(*order_by, "result_value")),
    }
    timeline = with_preceding_aggregates(
        measurements, series_key, order_by, aggregates
    ).select(
        *measurements.columns,
        coalesce(col("before") + 1, lit(1)).alias("position"),
        *(
            col(f"previous.{column}").alias(f"previous_{column}")
            for column in result_columns
        ),
    )
    return save_table(timeline, output_dir, "patient_timeline")


def results_under_failed_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results that a machine delivered while a QC failure was active for that parameter.

    Each control level's run applies until its next run. The runs are first reduced to a timeline of
    the latest active failure, which is then as-of joined to the results.
    """
    result_columns = [
        "result_id",
        "machine_fid",
        "parameter_code",
        "result_text",
        "result_received_date",
    ]
    results = read_site_table(spark, data_dir, RESULTS).select(
        "source_site", *result_columns
    )
    results = results.dropna(subset=[*_CHANNEL_KEY, "result_received_date"])
    # QC rows have a null "turn", so they sort before results with the same timestamp.
    sort_columns = {"time": col("result_received_date"), "turn": xxhash64("result_id")}
    qc_changes = _get_active_failures(_get_control_run_outcomes(spark, data_dir))
    timeline = union_by_name([results.withColumns(sort_columns), qc_changes])
    aggregates = {"standing": (F.max, col("change"))}
    with_qc_state = with_preceding_aggregates(
        materialize(timeline), _CHANNEL_KEY, ["time", "turn"], aggregates
    )
    failure_columns = (f"standing.failure.{field}" for field in ("qc_id", "failed_at"))
    annotated = with_qc_state.select(*results.columns, *failure_columns)
    return annotated.dropna(subset=["result_received_date", "qc_id"])


def _get_latest_records(
    df: DataFrame, key: list[str], tie_breakers: list[str]
) -> DataFrame:
    latest = F.max(struct("modified_date", *tie_breakers)).alias("newest")
    return df.dropna(subset=key).groupBy(*key).agg(latest).select(*key, "newest.*")


def _get_control_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest ``qc_id`` per channel, level and time, and whether that run ``failed``."""

    def extract_decimal(column: str, pattern: str, group: int = 1) -> Column:
        return regexp_extract(trim(column), rf"^{pattern}\z", group).try_cast(
            "decimal(15, 6)"
        )

    qc_columns = [
        "control_level",
        "date_time_of_result",
        "result_value",
        "reference_range",
    ]
    records = build_merged_table(
        spark, data_dir, QC_RECORDS, [*_CHANNEL_KEY[1:], *qc_columns]
    )
    value = extract_decimal("result_value", _CONTROL_NUMBER_PATTERN)
    range_pattern = f"{_CONTROL_NUMBER_PATTERN}-{_CONTROL_NUMBER_PATTERN}"
    low, high = (
        extract_decimal("reference_range", range_pattern, group) for group in (1, 2)
    )
    time_digits = regexp_extract("date_time_of_result", r"^(?!0000)[0-9]{14}\z", 0)
    formatted_time = regexp_replace(
        time_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    runs = records.withColumnRenamed("location_id", "source_site").select(
        *_CHANNEL_KEY,
        "control_level",
        formatted_time.try_cast("timestamp_ntz").alias("time"),
        "qc_id",
        (~value.between(low, high)).alias("failed"),
    )
    outcome_exprs = F.max("qc_id").alias("qc_id"), max_by("failed", "qc_id").alias(
        "failed"
    )
    return (
        runs.dropna()
        .groupBy(*_CHANNEL_KEY, "control_level", "time")
        .agg(*outcome_exprs)
    )


def _get_active_failures(runs: DataFrame) -> DataFrame:
    """Return the latest active failure as of each ``time`` at which a failure starts or ends.

    A channel's change points are numbered, and each failure is exploded over the ones it spans. A
    level has at most one active failure, so this yields at most one row per level and change point.
    """
    next_run_time = lead("time").over(
        Window.partitionBy(*_CHANNEL_KEY, "control_level").orderBy("time")
    )
    endpoints = (
        runs.withColumn("until", next_run_time)
        .filter("failed")
        .select(
            *_CHANNEL_KEY,
            struct(col("time").alias("failed_at"), "qc_id").alias("failure"),
            explode(array("time", "until")).alias("time"),
        )
    )
    channel_window = Window.partitionBy(*_CHANNEL_KEY).orderBy(asc_nulls_last("time"))
    endpoints = materialize(
        endpoints.withColumn("number", dense_rank().over(channel_window))
    )
    spanned_ranks = sequence(F.min("number"), F.max("number") - 1).alias("number")
    active_failures = endpoints.groupBy(*_CHANNEL_KEY, "failure").agg(spanned_ranks)
    active_failures = active_failures.withColumn("number", explode("number"))
    changes = union_by_name([active_failures, endpoints.drop("failure")]).groupBy(
        *_CHANNEL_KEY, "number"
    )
    changes = changes.agg(
        F.max("time").alias("time"), F.max("failure").alias("failure")
    )
    change = struct("time", "failure").alias("change")
    return changes.dropna(subset=["time"]).select(*_CHANNEL_KEY, "time", change)


JOBS = (patient_result_timeline, results_under_failed_qc)
