"""Forecast change feed volume, to size consumers and detect missing traffic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_diff,
    exists,
    explode,
    hour,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
)

from sitesync.defaults import SNAPSHOT_TIME
from sitesync.functions.times import at, seconds
from sitesync.sources.tables import read_feed


def forecast_feed_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = SNAPSHOT_TIME.date(),
    hours: int = 12,
    training_days: int = 7,
) -> DataFrame:
    """Return predicted and actual message counts per topic for the first ``hours`` of ``day``.

    The forecast is the median of the same hour over the preceding ``training_days``. A full resend
    from a site causes a spike in one hour's volume, which would heavily skew a mean.
    """
    midnight = datetime.combine(day, time.min)
    start = midnight - timedelta(days=training_days)
    end = midnight + timedelta(hours=hours)
    days_back = date_diff(lit(day), col("arrived_at").cast("date"))
    hourly_counts = (
        read_feed(spark, data_dir)
        .filter((col("arrived_at") >= at(start)) & (col("arrived_at") < at(end)))
        .groupBy("topic", array(days_back, hour("arrived_at")).alias("slot"))
        .count()
    )
    # The map stays small: a topic's history is one count per hour of the training period.
    topic_hours = (
        hourly_counts.groupBy("topic")
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("counts"))
        .filter(exists(map_keys("counts"), lambda slot: slot[0] > 0))
        .withColumn("hour", explode(sequence(lit(0), lit(hours - 1))))
    )
    volumes = [
        coalesce(col("counts")[array(lit(lag_days), "hour")], lit(0))
        for lag_days in range(training_days + 1)
    ]
    history = sort_array(array(*volumes[1:]))
    median = (history[(training_days - 1) // 2] + history[training_days // 2]) / 2
    return topic_hours.select(
        "topic",
        (at(midnight) + seconds(3600) * col("hour")).alias("hour_start"),
        volumes[0].alias("actual_messages"),
        median.alias("predicted_messages"),
    )


JOBS = (forecast_feed_volume,)
