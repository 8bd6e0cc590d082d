"""Mix sources to target weights using balanced sampling.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004), and Chauvet,
"Stratified balanced sampling" (2009), for running the flight phase on subsets independently and
pooling their undecided units.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    create_map,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from sitesync.llm.arrays import mix, run_offsets
from sitesync.llm.batches import BATCH_BYTES, Columns, map_groups
from sitesync.llm.documents import (
    KEY,
    KEY_SCHEMA,
    rank_to_doc_id,
    keyed,
    repeat_rows,
    select_documents,
)
from sitesync.operators.joins import (
    broadcast_if_within_limit,
    lookup_join,
    union_by_name,
)
from sitesync.sources.workspace import materialize_as_parquet, scratch_tables

# Maximum documents left undecided by the flight phase. The landing phase tries all their roundings.
LANDING_UNITS = 12
# Landing-phase cost of a count error of one document, as a fraction of the mean document size.
_COUNT_PENALTY = 0.05
_PROBABILITY_TOLERANCE = 1e-9

_UNIT_COLUMNS = [*KEY, "stratum", "cells", "size", "rows"]
_UNIT_SCHEMA = f"{KEY_SCHEMA}, stratum bigint, cells bigint, size bigint, rows bigint, expected double"


def word_count() -> Column:
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code-point order, nulls last."""
    sources_df = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    id_columns = {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    numbered_df = materialize_as_parquet(sources_df.withColumns(id_columns))
    partition_stats = sorted(
        numbered_df.groupBy("part").agg(F.min("number"), F.count("*")).collect()
    )
    partition_starts = accumulate((count for _, _, count in partition_stats), initial=0)
    offset_entries = [
        n
        for (partition_id, min_id, _), start in zip(partition_stats, partition_starts)
        for n in (partition_id, start - min_id)
    ]
    id_offset = create_map(*map(lit, offset_entries or [0, 0]))[col("part")]
    cycle_index = ((col("number") + id_offset) % len(cycle)).cast("int")
    return numbered_df.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
    cell_units: int = 50_000,
) -> DataFrame:
    """Compute how many copies of each document to sample so every source is near its target size.

    The budget, ``total_share`` of the total corpus size, is split among sources by their ``weight``
    in ``weights``. Each target is capped at ``max_repeats`` times the source size, and the excess
    is redistributed to the other sources. ``size`` defaults to the word count.

    A document's expected number of copies is target / source size: the integer part is guaranteed
    and the fractional part is an inclusion probability. The flight phase runs a random walk on
    these probabilities that preserves each source's expected size and document count, first within
    cells of about ``cell_units`` and then over the pooled undecided units. The landing phase rounds
    the last few per source to best match both totals. The result depends on ``seed`` and the rows,
    not on their order or partitioning.

    Returns one row per input row: its key, ``doc_id``, ``size``, its source's ``source_size`` and
    ``target``, and ``copies``.

    A null text or size counts as 0, null is treated as its own source, and sources without a
    positive weight are not sampled. Null ids need no special handling, and copies are split evenly
    among duplicate rows. Documents are never truncated, other columns only seed the random draw,
    and empty input produces empty output.
    """
    if cell_units < 2 * LANDING_UNITS:
        raise ValueError(f"cell_units must be at least {2 * LANDING_UNITS}")
    size = word_count() if size is None else coalesce(size, lit(0))
    with scratch_tables(docs.sparkSession) as persist:
        sized_df = keyed(docs, _source_key(), size.cast("bigint").alias("size"))
        units_df = persist(
            sized_df.groupBy(*sized_df.columns).agg(F.count("*").alias("rows"))
        )
        sources_df = persist(_source_totals(units_df, weights, cell_units))
        n_sources, max_cells = sources_df.agg(F.count("*"), F.max("cells")).first()
        targets_df = _with_targets(sources_df, total_share, max_repeats)
        targets_df = broadcast_if_within_limit(targets_df.drop("weight"), n_sources)

        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
        pending_df = lookup_join(units_df, targets_df, ["source"], "inner")
        pending_df = pending_df.withColumn("expected", sampling_rate * col("rows"))
        decided_dfs, pooled = [], 1
        while pooled < (max_cells or 1):
            sampled_df = persist(_sample_cells(pending_df, pooled, seed))
            decided_dfs.append(sampled_df.filter("expected = floor(expected)"))
            pending_df = sampled_df.filter("expected > floor(expected)")
            pooled *= cell_units // LANDING_UNITS
        decided_dfs.append(_sample_cells(pending_df, pooled, seed))
        plan_df = materialize_as_parquet(
            lookup_join(
                union_by_name(decided_dfs).drop("cells"),
                targets_df,
                ["stratum"],
                "inner",
            )
        )

    copies_per_row = expr("(bigint(expected) + copy) DIV rows").alias("copies")
    return repeat_rows(plan_df, col("rows")).select(
        *KEY,
        rank_to_doc_id("rank").alias("doc_id"),
        "size",
        "source_size",
        "target",
        copies_per_row,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, **options: float | Column
) -> DataFrame:
    """Return each row, with all its columns, as many times as ``plan_mix`` samples it."""
    return select_documents(
        docs, repeat_rows(plan_mix(docs, weights, **options), col("copies"))
    )


def _source_key() -> Column:
    """Hash the source name into a non-null join key of bounded size."""
    return coalesce(sha2(col("source").cast("string"), 256), lit("")).alias("source")


def _source_totals(
    units_df: DataFrame, weights: DataFrame, cell_units: int
) -> DataFrame:
    totals_df = units_df.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(F.count("*") / cell_units).alias("cells"),
    )
    max_weight = F.max(col("weight").cast("double")).alias("weight")
    positive_weights_df = (
        weights.filter("weight > 0").groupBy(_source_key()).agg(max_weight)
    )
    weighted_df = totals_df.join(positive_weights_df, "source", "left").fillna(
        {"weight": 0}
    )
    return weighted_df.withColumn("stratum", monotonically_increasing_id())


def _with_targets(
    sources_df: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the capped sources' excess."""
    weight = col("weight")
    size = col("source_size")
    size_per_weight = 0.0
    while True:
        is_capped = size_per_weight * weight >= max_repeats * size
        remaining_budget = total_share * F.sum(size) - F.sum(
            when(is_capped, max_repeats * size).otherwise(0)
        )
        next_size_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", least(size_per_weight * weight, max_repeats * size)
            )
        size_per_weight = next_size_per_weight


def _sample_cells(units_df: DataFrame, pooled: int, seed: int) -> DataFrame:
    """Run the flight phase on each group of ``pooled`` cells within a source.

    Sources that fit in a single group also go through the landing phase.
    """
    cell = expr(f"pmod(xxhash64({', '.join(KEY)}), cells) DIV {pooled}")
    assigned_df = units_df.select(
        *_UNIT_COLUMNS,
        "expected",
        xxhash64("stratum", cell).alias("cell"),
        xxhash64(*KEY, lit(seed), lit(pooled)).alias("lot"),
    )
    return map_groups(
        assigned_df, "cell", partial(_sample_batch, pooled), _UNIT_SCHEMA, BATCH_BYTES
    )


def _sample_batch(pooled: int, batch: pa.RecordBatch) -> Columns:
    batch = batch.sort_by([("cell", "ascending"), ("lot", "ascending")])
    probs, guaranteed_copies = np.modf(batch["expected"].to_numpy())
    sizes = batch["size"].to_numpy()
    draws = mix(batch["lot"].to_numpy()) / 2.0**64
    is_whole_source = batch["cells"].to_numpy() <= pooled
    for start, end in pairwise(run_offsets(batch["cell"].to_numpy())):
        cell = slice(start, end)
        probs[cell] = run_flight_phase(
            probs[cell].tolist(), sizes[cell].tolist(), draws[cell].tolist()
        )
        if is_whole_source[start]:
            probs[cell] = run_landing_phase(probs[cell], sizes[cell])
    return {
        **{name: batch[name] for name in _UNIT_COLUMNS},
        "expected": guaranteed_copies + probs,
    }


def run_flight_phase(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Resolve all but at most ``LANDING_UNITS`` inclusion probabilities to 0 or 1.

    The total count, the total size and each unit's expectation are preserved. For three units, the
    direction that preserves both totals is the cross product of the two constraints. Each step
    moves forward or backward along it until one unit is decided.
    """
    probs = list(probs)
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    for draw in draws:
        if len(undecided) <= LANDING_UNITS:
            break
        triple = undecided[-3:]
        a, b, c = (sizes[unit] for unit in triple)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        active = [
            (unit, coef) for unit, coef in zip(triple, direction, strict=True) if coef
        ]
        max_forward = min(((coef > 0) - probs[unit]) / coef for unit, coef in active)
        max_backward = min((probs[unit] - (coef < 0)) / coef for unit, coef in active)
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, coef in active:
            updated = probs[unit] + step * coef
            probs[unit] = (
                updated
                if _PROBABILITY_TOLERANCE < updated < 1 - _PROBABILITY_TOLERANCE
                else round(updated)
            )
        undecided[-3:] = [unit for unit in triple if 0 < probs[unit] < 1]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities to minimize the error in total size and count."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if not len(undecided):
        return probs
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probs[undecided]
    sizes = sizes[undecided]
    size_error = errors @ sizes / max(sizes.mean(), 1)
    count_error = errors.sum(axis=1)
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.hypot(size_error, _COUNT_PENALTY * count_error).argmin()
    ]
    return rounded
