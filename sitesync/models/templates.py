"""Mine recurring templates from fault and log messages.

Each message line is reduced to a pattern (the ``shape`` column) by masking obviously variable
tokens. Working per line gives a fault the same template with or without a stack trace. Other
variable tokens are inferred: a token is variable if several patterns differ only in that token.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from sitesync.catalog import LOG_EXCEPTIONS, UTILITY_EXCEPTIONS
from sitesync.defaults import SNAPSHOT_TIME
from sitesync.functions.times import at
from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.operators.logs import log_entries
from sitesync.sources.tables import LOG_FILES, read_feed, read_site_table
from sitesync.sources.workspace import materialize

WILDCARD = "<*>"

# Matches quoted text, the value in name=value, and any token containing a digit.
_VARIABLE_PATTERN = r'"[^"]*+"|(?<==)\S++|(?<![\w.])(?=[\w.]*\d)[\w.]++'
_TOKEN_PATTERN = r"<\*>|[\p{L}\p{M}_]+=?"
_CONSECUTIVE_WILDCARDS_PATTERN = r"<\*>(?: <\*>)++"


def mine_fault_templates(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = SNAPSHOT_TIME - timedelta(days=1),
    variants: int = 3,
) -> DataFrame:
    """Return the templates of all exceptions and log entries, with occurrence and site counts.

    ``kind`` is ``exception`` or the log level for a message's first line, and ``detail`` for its
    continuation lines. ``is_new`` marks a template first seen at or after ``new_since``. A token
    becomes a wildcard once at least ``variants`` distinct values occur at its position.
    """
    exceptions = [
        read_site_table(spark, data_dir, table).selectExpr(
            "'exception' AS kind",
            "source_site",
            "logged_at",
            "message_string AS message",
        )
        for table in (LOG_EXCEPTIONS, UTILITY_EXCEPTIONS)
    ]
    entries = log_entries(read_feed(spark, data_dir, LOG_FILES)).selectExpr(
        "log_level AS kind", "source_site", "logged_at", "message"
    )
    templates = mine_templates(union_by_name([*exceptions, entries]), variants)
    return templates.withColumn(
        "is_new", (col("first_seen") >= at(new_since)).eqNullSafe(True)
    )


def mine_templates(messages: DataFrame, variants: int) -> DataFrame:
    """Aggregate rows of ``kind``, ``source_site``, ``logged_at`` and ``message`` by template."""
    lines = messages.select(
        "*", posexplode(split("message", r"\r?\n")).alias("place", "line")
    )
    kind = coalesce(when(col("place") == 0, col("kind")), lit("detail"))
    pattern_stats = materialize(
        lines.filter(trim("line") != "")
        .groupBy(
            kind.alias("kind"), _mask_message(col("line")).alias("shape"), "source_site"
        )
        .agg(
            count("*").alias("lines"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min("line").alias("example"),
        )
        .withColumn("shape_id", sha2(concat_ws(" ", "kind", "shape"), 256))
    )
    patterns = materialize(pattern_stats.select("shape_id", "kind", "shape").distinct())
    template_tokens = transform(
        split("shape", " "),
        lambda token, pos: when(array_contains("variable", pos), WILDCARD).otherwise(
            token
        ),
    )
    templates = patterns.join(
        _find_variable_positions(patterns, variants), "shape_id", "left"
    ).select(
        "shape_id",
        _normalize_wildcards(array_join(template_tokens, " ")).alias("template"),
    )
    return (
        lookup_join(pattern_stats, templates, ["shape_id"], "inner")
        .groupBy("kind", "template")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("source_site").alias("sites"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(struct(length("example"), "example"))["example"].alias("example"),
        )
    )


def _mask_message(line: Column) -> Column:
    masked = regexp_replace(lower(line), _VARIABLE_PATTERN, WILDCARD)
    return _normalize_wildcards(
        array_join(regexp_extract_all(masked, lit(_TOKEN_PATTERN), 0), " ")
    )


def _normalize_wildcards(text: Column) -> Column:
    """Collapse consecutive wildcards and drop a leading one, so optional parts share a template."""
    return regexp_replace(
        regexp_replace(text, _CONSECUTIVE_WILDCARDS_PATTERN, WILDCARD), r"^<\*> ", ""
    )


def _find_variable_positions(patterns: DataFrame, variants: int) -> DataFrame:
    """Find each pattern's token positions at which at least ``variants`` otherwise equal patterns differ.

    A pattern's fingerprint is the XOR of its (position, token) hashes. XORing one hash back out
    gives that token's context in constant time, so the cost is linear in the line length.
    """
    token_hashes = transform(
        split("shape", " "), lambda token, pos: xxhash64(pos, token)
    )
    fingerprint = aggregate(
        "placed", xxhash64("kind"), lambda acc, x: acc.bitwiseXOR(x)
    )
    contexts = (
        patterns.withColumn("placed", token_hashes)
        # One or two tokens are too little context to distinguish a variable from a different message.
        .filter(size("placed") > 2)
        .withColumn("fingerprint", fingerprint)
        .select("shape_id", "fingerprint", posexplode("placed").alias("place", "word"))
        .selectExpr("shape_id", "place", "fingerprint ^ word AS context")
    )
    frequent_contexts = (
        contexts.groupBy("context").count().filter(col("count") >= variants)
    )
    variable_positions = lookup_join(
        contexts, frequent_contexts, ["context"], "left_semi"
    )
    return variable_positions.groupBy("shape_id").agg(
        collect_list("place").alias("variable")
    )


JOBS = (mine_fault_templates,)
