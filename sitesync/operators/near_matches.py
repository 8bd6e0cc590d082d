"""Edit-distance self-join that finds texts one or two edits apart without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    char_length,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    split,
    substring,
    xxhash64,
    zip_with,
)

from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.session import get_shuffle_partitions
from sitesync.sources.workspace import materialize_as_parquet

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
# A text of length n has about n^2 / 2 deletion variants, so only short texts are expanded.
_SHORT_TEXT_LENGTH = 24

# Segment positions: (segment index, how much shorter the indexed text is, start offset shift).
_INDEX_POSITIONS = [(segment_idx, 0, 0) for segment_idx in range(_NUM_SEGMENTS)]
# At least one unedited segment has no more edits before it than it has segments before it, and
# likewise after it. This bounds its shift relative to either end of the text.
_PROBE_POSITIONS = [
    (segment_idx, length_diff, shift)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for segment_idx in range(_NUM_SEGMENTS)
    for shift in range(-segment_idx, segment_idx + 1)
    if abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment_idx
]


def find_near_matches(
    texts: DataFrame, group_column: str, text_column: str, max_block_size: int = 32
) -> DataFrame:
    """Return all pairs ``text_a < text_b`` in a group that are 1 or 2 edits apart, with the distance.

    ``texts`` must be distinct. Two edits leave at least one of three segments unchanged, so
    candidates are generated by joining on segment signatures (Li et al., "Pass-Join", 2011).

    A segment shared by more than ``max_block_size`` texts of a group, such as a common first name,
    would yield too many candidates. Those texts form a new group, are stripped of their common
    prefix and suffix, and are segmented again. Once short enough, they are joined on their deletion
    variants (up to two characters removed), which only nearly equal texts share. Neither strategy
    misses a pair.
    """
    texts_with_id = texts.select(group_column, col(text_column).alias("text"))
    texts_with_id = materialize_as_parquet(
        texts_with_id.withColumn("id", monotonically_increasing_id())
    )
    remaining = texts_with_id.select(
        xxhash64(group_column).alias("group"), "id", "text"
    )
    candidates = []
    while True:
        remaining = _repartition_for_fanout(remaining, "id")
        index_df = _build_segment_signatures(remaining, _INDEX_POSITIONS)
        probe_df = _build_segment_signatures(remaining, _PROBE_POSITIONS)
        block_sizes = index_df.groupBy("signature").count()
        hot_signatures = materialize_as_parquet(
            block_sizes.filter(col("count") > max_block_size).drop("count")
        )
        if hot_signatures.isEmpty():
            candidates.append(_match_by_segment(index_df, probe_df))
            break
        candidates.append(
            _match_by_segment(
                index_df.join(hot_signatures, "signature", "left_anti"), probe_df
            )
        )
        hot_blocks = probe_df.join(hot_signatures, "signature", "left_semi").toDF(
            "group", "id", "text"
        )
        stripped = materialize_as_parquet(_strip_common_affixes(hot_blocks))
        candidates.append(_match_by_deletion_variant(stripped.filter("is_short")))
        remaining = stripped.filter("NOT is_short")

    ordered_ids = least("id", "other").alias("a"), greatest("id", "other").alias("b")
    pairs = union_by_name(candidates).select(*ordered_ids).distinct()
    pairs = lookup_join(
        pairs, texts_with_id.toDF(group_column, "one", "a"), ["a"], "inner"
    )
    pairs = lookup_join(
        pairs, texts_with_id.selectExpr("text AS other", "id AS b"), ["b"], "inner"
    )
    return pairs.select(
        group_column,
        least("one", "other").alias("text_a"),
        greatest("one", "other").alias("text_b"),
        levenshtein("one", "other", MAX_EDIT_DISTANCE).alias("distance"),
    ).filter("distance > 0")


def _repartition_for_fanout(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition to full parallelism ahead of a row fan-out that Spark cannot estimate."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_columns)


def _build_segment_signatures(
    df: DataFrame, positions: list[tuple[int, int, int]]
) -> DataFrame:
    """Return the segment's ``signature`` and the ``rest`` of the text for each text and position."""

    def build_signature(segment_idx: int, length_diff: int, shift: int) -> Column:
        length = f"(char_length(text) - {length_diff})"
        start, end = (
            f"int({length} * {n} DIV {_NUM_SEGMENTS} + {shift})"
            for n in (segment_idx, segment_idx + 1)
        )
        segment = f"substring(text, {start} + 1, {end} - {start})"
        return expr(
            f"""struct(xxhash64(group, {length}, {segment_idx}, {segment}) AS signature,
            concat(left(text, {start}), substring(text, {end} + 1)) AS rest)"""
        )

    signatures = inline(
        array_distinct(array(*(build_signature(*position) for position in positions)))
    )
    return df.select("id", signatures).select("signature", "id", "rest")


def _match_by_segment(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner ignores the fan-out in its size estimate and would
    # broadcast this side.
    right_df = probe_df.toDF("signature", "other", "other_rest").hint("merge")
    is_near_match = levenshtein("rest", "other_rest", MAX_EDIT_DISTANCE) >= 0
    return (
        index_df.join(right_df, "signature")
        .filter("id <> other")
        .filter(is_near_match)
        .select("id", "other")
    )


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip each group's common prefix and suffix, and flag groups whose texts are then all short."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        char_matches = zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    length = char_length("text")
    prefix_length = least(common_prefix_length(col("text")), F.min(length))
    affix_length = least(
        prefix_length + common_prefix_length(reverse("text")), F.min(length)
    )
    is_short = (F.max(length) - affix_length <= _SHORT_TEXT_LENGTH).alias("is_short")
    affixes = df.groupBy("group").agg(
        prefix_length.alias("head"), affix_length.alias("shared"), is_short
    )
    stripped_text = substring("text", col("head") + 1, length - col("shared")).alias(
        "text"
    )
    return lookup_join(df, affixes, ["group"], "inner").select(
        "group", "id", stripped_text, "is_short"
    )


def _match_by_deletion_variant(df: DataFrame) -> DataFrame:
    """Return id pairs of texts that become equal after deleting up to two characters from each."""
    variants = _repartition_for_fanout(df, "id").withColumn("kept", lit(0))
    for _ in range(MAX_EDIT_DISTANCE):
        # Deletions are applied left to right; a position past the end of the text is a no-op.
        positions = explode(sequence("kept", char_length("text")))
        variant_text = expr("concat(left(text, kept), substring(text, kept + 2))")
        variants = variants.withColumn("kept", positions).withColumn(
            "text", variant_text
        )
    signatures = variants.select(xxhash64("group", "text").alias("signature"), "id")
    signatures = _repartition_for_fanout(signatures, "signature").distinct()
    right_df = signatures.toDF("signature", "other").hint("merge")
    return (
        signatures.join(right_df, "signature")
        .filter("id < other")
        .select("id", "other")
    )
