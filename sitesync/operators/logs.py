"""Parse site log files into lines and entries.

Each file arrives as a single row, so all order-dependent logic runs on that row's array of lines,
in linear time and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    left,
    length,
    lit,
    overlay,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    when,
)

# Header line format: "YYYY-MM-DD HH:MM:SS,mmm LEVEL message".
_HEADER_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} [A-Z]+ "
_TIMESTAMP_LENGTH = 23
_COMMA_POSITION = 20


def is_log_file() -> Column:
    return col("file_name").endswith(".log")


def with_lines(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with a ``lines`` array, which is null if the text is null or empty."""
    text = col("file_text")
    trailing_newline_length = (
        when(text.endswith("\r\n"), 2).when(text.endswith("\n"), 1).otherwise(0)
    )
    lines = split(left(text, length(text) - trailing_newline_length), r"\r?\n")
    return files.withColumn("lines", when(text != "", lines)).drop("file_text")


def parse_header_time(line: Column, message_pattern: str = "") -> Column:
    """Return the timestamp of a header line whose message starts with ``message_pattern``, else null."""
    timestamp_text = overlay(
        substring(line, 1, _TIMESTAMP_LENGTH), lit("."), _COMMA_POSITION
    )
    return when(
        line.rlike(_HEADER_PATTERN + message_pattern),
        timestamp_text.try_cast("timestamp_ntz"),
    )


def header_message(line: Column) -> Column:
    return regexp_replace(line, _HEADER_PATTERN, "")


def split_into_sections(
    files: DataFrame, is_section_start: Callable[[Column], Column]
) -> DataFrame:
    """Split each log file before every line for which ``is_section_start`` is true.

    Each section has its starting ``line_no``, its ``lines`` and the ``next_line`` that follows it.
    """
    section_starts = array_compact(
        transform(
            "lines", lambda line, i: when((i == 0) | is_section_start(line), i + 1)
        )
    )
    sections_expr = """inline(transform(openings, (first, i) -> struct(
        first AS line_no,
        slice(lines, first, coalesce(get(openings, i + 1), size(lines) + 1) - first) AS lines,
        get(lines, get(openings, i + 1) - 1) AS next_line)))"""
    log_files = with_lines(files.filter(is_log_file())).withColumn(
        "openings", section_starts
    )
    return log_files.selectExpr("file_id", "source_site", sections_expr)


def log_entries(files: DataFrame) -> DataFrame:
    """Return one row per log entry: a header line plus its continuation lines.

    Lines before a file's first header form an entry with a null timestamp and level.
    """
    entries = split_into_sections(
        files, lambda line: parse_header_time(line).isNotNull()
    )
    first_line = col("lines")[0]
    text = array_join("lines", "\n")
    has_header = col("logged_at").isNotNull()
    return entries.withColumn("logged_at", parse_header_time(first_line)).select(
        "file_id",
        "source_site",
        "line_no",
        "logged_at",
        when(has_header, split(first_line, " ", 4)[2]).alias("log_level"),
        size("lines").alias("line_count"),
        when(has_header, header_message(text)).otherwise(text).alias("message"),
    )
