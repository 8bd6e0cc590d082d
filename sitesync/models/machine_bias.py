"""Estimate each machine's measurement bias from its quality-control runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, exp, lit, log

from sitesync.operators.joins import broadcast_if_within_limit, lookup_join
from sitesync.plans.laboratory import CONTROL_KEY, MACHINE_KEY, get_control_runs
from sitesync.sources.workspace import materialize

_PASSES_PER_CHECKPOINT = 2


def qc_machine_bias(
    spark: SparkSession, data_dir: str, *, passes: int = 10
) -> DataFrame:
    """Estimate each machine's multiplicative bias, adjusted for differences between control lots.

    A run's log value is modelled as its control's level plus its machine's bias. The two are fitted
    by alternating least squares, starting from zero bias. The fit uses only the count and sum per
    machine and control, so the cost of a pass does not depend on the number of runs.
    """
    run_stats = materialize(
        get_control_runs(spark, data_dir)
        .filter(col("value") > 0)
        .groupBy(*MACHINE_KEY, *CONTROL_KEY)
        .agg(count("*").alias("runs"), F.sum(log("value")).alias("total"))
    )
    n_controls, n_machines = run_stats.agg(
        count_distinct(*CONTROL_KEY), count_distinct(*MACHINE_KEY)
    ).first()

    def join_effects(
        effects: DataFrame, key: Sequence[str], row_count: int
    ) -> DataFrame:
        return lookup_join(
            run_stats,
            broadcast_if_within_limit(effects.drop("runs"), row_count),
            key,
            "inner",
        )

    bias = _fit_effects(
        run_stats.withColumn("effect", lit(0.0)), MACHINE_KEY
    ).withColumn("effect", lit(0.0))
    for iteration in range(1, passes + 1):
        levels = _fit_effects(join_effects(bias, MACHINE_KEY, n_machines), CONTROL_KEY)
        bias = _fit_effects(join_effects(levels, CONTROL_KEY, n_controls), MACHINE_KEY)
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            bias = materialize(bias)
    return bias.select(*MACHINE_KEY, "runs", exp("effect").alias("bias_factor"))


def _fit_effects(run_stats: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the mean residual per key after subtracting the other factor's ``effect``."""
    residual_sum = F.sum(col("total") - col("runs") * col("effect"))
    runs = F.sum("runs")
    return run_stats.groupBy(*key).agg(
        runs.alias("runs"), (residual_sum / runs).alias("effect")
    )


JOBS = (qc_machine_bias,)
