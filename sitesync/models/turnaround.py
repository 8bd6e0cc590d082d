"""Predict the turnaround time of newly ordered results.

Log turnaround is modelled as an intercept plus additive effects for test, site and hour of day.
Each is fitted from the median residual of the previous terms, which is robust to the few results
that take days. Effects are stored as tables, so the model scales with the number of sites and tests.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    median,
    rint,
)

from sitesync.defaults import SNAPSHOT_TIME
from sitesync.functions.times import at
from sitesync.operators.joins import broadcast_if_within_limit, lookup_join
from sitesync.plans.laboratory import compute_turnaround_times
from sitesync.sources.store import TableStore, open_store
from sitesync.sources.workspace import materialize

# Features in fitting order, each with the sample count at which its effect is shrunk by half.
# A site with only three samples therefore stays close to the chain-wide estimate.
_FEATURE_SMOOTHING = {"test_code": 0, "source_site": 20, "hour": 50}
_LOG_BUCKETS_PER_UNIT = 100
_DEFAULT_CUTOFF = datetime.combine(SNAPSHOT_TIME.date() - timedelta(days=4), time.min)


@dataclass(frozen=True)
class TurnaroundModel:
    base: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> TurnaroundModel:
        residuals = materialize(
            _with_hour(train_df).select(
                *_FEATURE_SMOOTHING, log("minutes").alias("rest")
            )
        )
        intercept = residuals.agg(_approx_median("rest")).first()[0]
        residuals = residuals.withColumn("rest", col("rest") - lit(intercept))
        effects = {}
        for feature, smoothing in _FEATURE_SMOOTHING.items():
            effect = _approx_median("rest") * count("*") / (count("*") + smoothing)
            effects[feature] = materialize(
                residuals.groupBy(feature).agg(effect.alias("effect"))
            )
            effect_lookup = broadcast_if_within_limit(
                effects[feature], effects[feature].count()
            )
            joined = lookup_join(residuals, effect_lookup, [feature], "inner")
            residuals = joined.withColumn("rest", col("rest") - col("effect")).drop(
                "effect"
            )
        return cls(intercept, effects)

    @classmethod
    def load(cls, store: TableStore) -> TurnaroundModel:
        return cls(
            store.progress["base"],
            {feature: store.read(feature) for feature in _FEATURE_SMOOTHING},
        )

    def save(self, store: TableStore) -> None:
        store.commit(replace=self.effects, progress={"base": self.base})

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which is null if the training set was empty.

        A test, site or hour not seen in training contributes an effect of zero.
        """
        scored = _with_hour(orders).withColumn("total", lit(self.base).cast("double"))
        for feature, effect_lookup in self.effects.items():
            total = col("total") + coalesce("effect", lit(0.0))
            scored = (
                lookup_join(scored, effect_lookup, [feature])
                .withColumn("total", total)
                .drop("effect")
            )
        return scored.select(*orders.columns, exp("total").alias("predicted_minutes"))


def predict_result_turnaround(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = _DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on results received before ``cutoff`` and predict those created at or after it."""
    turnarounds = compute_turnaround_times(spark, data_dir).filter(col("minutes") > 0)
    store = open_store(spark, output_dir, "turnaround-model")
    TurnaroundModel.fit(
        turnarounds.filter(col("result_received_date") < at(cutoff))
    ).save(store)
    holdout_df = turnarounds.filter(col("created_date") >= at(cutoff))
    predictions = TurnaroundModel.load(store).predict(holdout_df)
    return predictions.withColumnRenamed("minutes", "actual_minutes")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", hour("created_date"))


def _approx_median(column: str) -> Column:
    """Approximate the median log duration to within 0.5% of the duration, clamped to the observed range.

    Rounded logarithms have at most a few thousand distinct values, so Spark keeps a small histogram
    per group, and the result does not depend on row order.
    """
    bucketed_median = (
        median(rint(col(column) * _LOG_BUCKETS_PER_UNIT)) / _LOG_BUCKETS_PER_UNIT
    )
    return least(greatest(bucketed_median, F.min(column)), F.max(column))


JOBS = (predict_result_turnaround,)
