"""Gap-based sessionization of events such as faults and heartbeats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from sitesync.functions.times import floor_time, seconds
from sitesync.operators.merge import MergeRule


@dataclass(frozen=True)
class Sessions(MergeRule):
    """Merges spans of a key that overlap or are at most ``gap_seconds`` apart.

    A span has ``first_at``, ``last_at`` and a count of ``events``. Sessions are spans themselves,
    so a stream can store them and let late events extend or merge them afterwards.
    """

    key: Sequence[str]
    gap_seconds: float

    def spans(self, events: DataFrame, time_column: str) -> DataFrame:
        """Convert each event to a single-event span."""
        return events.selectExpr(
            *self.key,
            f"{time_column} AS first_at",
            f"{time_column} AS last_at",
            "1L AS events",
        )

    def resolve(self, versions: DataFrame) -> DataFrame:
        # Spans that start in the same gap-wide time bucket always share a session. Pre-aggregating
        # them limits the window to one row per bucket, however many events the key has.
        buckets = self._fold(
            versions.withColumn("_group", floor_time("first_at", self.gap_seconds))
        )
        window = Window.partitionBy(*self.key).orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = buckets.withColumn(
            "_opens", col("first_at") > previous_end + seconds(self.gap_seconds)
        )
        return self._fold(flagged.withColumn("_group", count_if("_opens").over(window)))

    def _fold(self, spans: DataFrame) -> DataFrame:
        merged = spans.groupBy(*self.key, "_group").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        return merged.drop("_group")
