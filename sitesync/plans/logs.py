"""Site log parsing and capture cycle reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    lit,
    regexp_extract,
    size,
    transform,
    when,
)

from sitesync.catalog import TABLES
from sitesync.functions.times import seconds_between
from sitesync.operators.decode import decode, is_in_topics
from sitesync.operators.logs import (
    header_message,
    parse_header_time,
    is_log_file,
    log_entries,
    split_into_sections,
    with_lines,
)
from sitesync.sources.store import save_table
from sitesync.sources.tables import LOG_FILES, read_feed

# Match the producer's log messages for cycle boundaries and row sends. Group 2 is the topic.
_CYCLE_PATTERN = r"cycle (start|end|failed) table=([^ ]+)\z"
_SEND_PATTERN = r"(sent|send failed) table=([^ ]+) id=([^ ]+)\z"


def parse_log_entries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write log entries to a table partitioned by day, keeping multi-line errors together."""
    entries = log_entries(read_feed(spark, data_dir, LOG_FILES))
    by_day = entries.withColumn("day", col("logged_at").cast("date")).hint(
        "rebalance", "day"
    )
    return save_table(by_day, output_dir, "log_entries", partition_by=["day"]).drop(
        "day"
    )


def capture_cycle_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, send counts and outcome of each logged capture cycle.

    A cycle extends to the next cycle line in the same file. It is unfinished unless that line is
    a ``cycle end`` or ``cycle failed`` for the same table.
    """

    def is_cycle_line(line: Column) -> Column:
        return parse_header_time(line, _CYCLE_PATTERN).isNotNull()

    def count_send_lines(event: str) -> Column:
        prefix = concat(lit(f"{event} table="), "topic", lit(" id="))
        matching = F.filter("sendings", lambda message: message.startswith(prefix))
        return size(matching).cast("bigint")

    def is_closed_by(event: str) -> Column:
        expected_message = concat(lit(f"cycle {event} table="), "topic")
        return header_message(col("next_line")) == expected_message

    first_line = col("lines")[0]
    send_lines = F.filter(
        "lines", lambda line: parse_header_time(line, _SEND_PATTERN).isNotNull()
    )
    outcome = when(is_closed_by("end"), "completed").when(
        is_closed_by("failed"), "failed"
    )
    cycles = (
        split_into_sections(read_feed(spark, data_dir, LOG_FILES), is_cycle_line)
        .withColumn(
            "started_at",
            parse_header_time(first_line, f"(?=cycle start){_CYCLE_PATTERN}"),
        )
        .filter(col("started_at").isNotNull())
        .withColumn(
            "topic", regexp_extract(header_message(first_line), _CYCLE_PATTERN, 2)
        )
        .withColumn("sendings", transform(send_lines, header_message))
        .withColumn("outcome", outcome)
    )
    duration = seconds_between("started_at", parse_header_time(col("next_line")))
    return cycles.select(
        "file_id",
        "line_no",
        "source_site",
        "topic",
        "started_at",
        coalesce("outcome", lit("unfinished")).alias("outcome"),
        when(col("outcome").isNotNull(), duration).alias("duration_seconds"),
        count_send_lines("sent").alias("sent"),
        count_send_lines("send failed").alias("send_failures"),
    )


def sent_but_not_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a logged send attempt that are missing from the change feed."""
    record_key = ["source_site", "topic", "record_id"]
    files = with_lines(read_feed(spark, data_dir, LOG_FILES).filter(is_log_file()))
    line = col("line")
    event, topic, row_id = (
        regexp_extract(line, _SEND_PATTERN, group) for group in (1, 2, 3)
    )
    logged = (
        files.select("source_site", explode_outer("lines").alias("line"))
        .withColumn("logged_at", parse_header_time(line, _SEND_PATTERN))
        .filter(col("logged_at").isNotNull() & row_id.rlike(r"^[0-9]{1,18}\z"))
        .withColumns(
            {"verb": event, "topic": topic, "record_id": row_id.try_cast("bigint")}
        )
        .groupBy(*record_key)
        .agg(
            count_if(col("verb") == "sent").alias("sent_lines"),
            count_if(col("verb") == "send failed").alias("failed_lines"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    messages = read_feed(spark, data_dir).filter(is_in_topics(TABLES))
    received = decode(messages, TABLES, ["record_id"]).select(*record_key).distinct()
    return logged.join(received, record_key, "left_anti")


JOBS = (parse_log_entries, capture_cycle_outcomes, sent_but_not_received)
