"""Decoding, quarantine and data quality reports for change feed messages."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    map_contains_key,
    map_keys,
    transform,
    translate,
    when,
)

from sitesync.catalog import CLINICAL_TABLES, GUARDED_TABLES, RESULTS, TABLES, Field
from sitesync.functions.payload import parse_all_fields, parse_fields, parse_timestamp
from sitesync.functions.text import digest
from sitesync.operators.audit import (
    AUDIT_READINGS,
    TRACE_READINGS,
    find_missing_critical_fields,
)
from sitesync.operators.decode import STATUS_SENT_READINGS, decode, is_in_topics
from sitesync.operators.history import find_null_status_rejections
from sitesync.operators.joins import broadcast_if_small
from sitesync.operators.validate import (
    MALFORMED_JSON,
    MISSING_KEY,
    MISSING_LOCATION,
    NULL_STATUS,
    UNKNOWN_TABLE,
    rejected_messages,
    validate_messages,
    drop_accepted_payloads,
)
from sitesync.plans.replicas import read_stored_statuses
from sitesync.sources.store import open_store, save_table
from sitesync.sources.tables import read_feed
from sitesync.sources.workspace import materialize


def decode_result_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode raw result messages into a typed table, separating out malformed messages.

    Both are written in one pass. Malformed messages keep their payload in the
    ``outcome=malformed`` partition.
    """
    messages = read_feed(spark, data_dir).filter(is_in_topics([RESULTS]))
    well_formed = col("well_formed")
    decoded = decode(messages, [RESULTS], RESULTS.columns).select(
        "seq",
        *RESULTS.columns,
        when(~well_formed, col("payload")).alias("payload"),
        when(well_formed, "decoded").otherwise("malformed").alias("outcome"),
    )
    stored = save_table(
        decoded, output_dir, "result_messages", partition_by=["outcome"]
    )
    return stored.filter(col("outcome") == "decoded").drop("payload", "outcome")


def audit_missing_fields(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the audit table of clinical messages that are missing a critical field."""
    messages = read_feed(spark, data_dir).filter(is_in_topics(CLINICAL_TABLES))
    findings = find_missing_critical_fields(parse_fields(messages, AUDIT_READINGS))
    return save_table(findings, output_dir, "audit")


def trace_result_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw result id, status and value of every well-formed clinical message."""
    messages = read_feed(spark, data_dir).filter(is_in_topics(CLINICAL_TABLES))
    parsed = parse_fields(messages, TRACE_READINGS).filter("well_formed")
    return parsed.select("seq", "topic", *TRACE_READINGS)


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected message with its payload and first rejection reason.

    Reruns on the same ``output_dir`` are idempotent: only new messages are appended.
    """
    validated = validate_messages(
        read_feed(spark, data_dir), TABLES, ["db_status"], STATUS_SENT_READINGS
    )
    validated = materialize(drop_accepted_payloads(validated))

    guarded = validated.filter(is_in_topics(GUARDED_TABLES) & col("reason").isNull())
    null_status_rejections = find_null_status_rejections(
        guarded, read_stored_statuses(spark, data_dir)
    )
    null_status_messages = (
        read_feed(spark, data_dir)
        .filter(is_in_topics(GUARDED_TABLES))
        .join(broadcast_if_small(null_status_rejections), ["topic", "seq"], "left_semi")
        .withColumn("reason", lit(NULL_STATUS))
    )
    rejected = rejected_messages(validated).unionByName(null_status_messages)

    store = open_store(spark, output_dir, "quarantine")
    store.commit(
        append={"quarantine": store.unseen("quarantine", rejected, ["topic", "seq"])}
    )
    return store.read("quarantine").drop("arrived_at")


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, rejected, keyed and redelivered messages by source site and topic."""
    validated = validate_messages(read_feed(spark, data_dir), TABLES)
    # A mapping with an incomplete business key is still identified by its record id.
    lacks_only_business_key = (col("reason") == MISSING_KEY) & col(
        "record_id"
    ).isNotNull()
    is_keyed = col("reason").isNull() | lacks_only_business_key
    record_key = ["record_id", "site"]
    classified = validated.select(
        "source_site",
        "topic",
        when(is_keyed, "keyed").otherwise(col("reason")).alias("outcome"),
        *(when(is_keyed, col(column)).alias(column) for column in record_key),
        when(is_keyed, digest("payload")).alias("digest"),
    )
    # Identical payloads share a record key, so per-record distinct counts can be summed.
    record_counts = classified.groupBy(
        "source_site", "topic", "outcome", *record_key
    ).agg(count("*").alias("messages"), count_distinct("digest").alias("payloads"))

    def sum_for_outcome(outcome: str, value: Column) -> Column:
        return F.sum(when(col("outcome") == outcome, value).otherwise(0))

    message_count = col("messages")
    return record_counts.groupBy("source_site", "topic").agg(
        F.sum(message_count).alias("received"),
        sum_for_outcome(MALFORMED_JSON, message_count).alias("malformed"),
        sum_for_outcome(UNKNOWN_TABLE, message_count).alias("unknown_table"),
        sum_for_outcome(MISSING_LOCATION, message_count).alias("missing_location"),
        sum_for_outcome(MISSING_KEY, message_count).alias("missing_id"),
        sum_for_outcome("keyed", message_count).alias("keyed"),
        sum_for_outcome("keyed", lit(1)).alias("records"),
        sum_for_outcome("keyed", message_count - col("payloads")).alias("redelivered"),
    )


def time_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each timestamp field that parse and those that silently become null."""
    raw_value = col("value")
    parsed_time = col("time")
    field_values = (
        _read_json_objects(spark, data_dir)
        .withColumn(
            "field_name",
            explode(
                _registered_field_names(lambda field: field.type == "timestamp_ntz")
            ),
        )
        .withColumn("present", map_contains_key("fields", col("field_name")))
        .withColumn("value", col("fields")[col("field_name")])
        .withColumn("time", parse_timestamp("value"))
    )
    return field_values.groupBy("topic", "field_name").agg(
        count_if(~col("present")).alias("absent"),
        count_if(col("present") & raw_value.isNull()).alias("json_nulls"),
        count(parsed_time).alias("parsed"),
        count_if(raw_value.isNotNull() & parsed_time.isNull()).alias("unreadable"),
        F.min(parsed_time).alias("earliest"),
        F.max(parsed_time).alias("latest"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra, wrongly cased and missing fields by site and topic.

    Sites use few distinct payload schemas, so messages are aggregated by schema before the
    comparison with the catalog.
    """
    seen_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    payload_schemas = (
        _read_json_objects(spark, data_dir)
        .withColumns({"first_seen": col("arrived_at"), "last_seen": col("arrived_at")})
        .groupBy("topic", "source_site", map_keys("fields").alias("sent"))
        .agg(count("*").alias("messages"), *seen_range_aggs)
        .withColumn("listed", _registered_field_names(lambda field: True))
    )
    mismatched_fields = concat(
        array_except("listed", "sent"), array_except("sent", "listed")
    )
    field_name = col("field_name")
    ascii_lower_name = translate(
        field_name, string.ascii_uppercase, string.ascii_lowercase
    )
    drift = (
        when(array_contains("listed", field_name), "absent")
        .when(
            array_contains(transform("listed", lower), ascii_lower_name), "wrong_case"
        )
        .otherwise("extra")
    )
    return (
        payload_schemas.withColumn("field_name", explode(mismatched_fields))
        .groupBy("topic", "source_site", "field_name", drift.alias("drift"))
        .agg(F.sum("messages").alias("messages"), *seen_range_aggs)
    )


def _read_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_feed(spark, data_dir).filter(is_in_topics(TABLES))
    return parse_all_fields(messages, exact_numbers=False).filter(
        col("fields").isNotNull()
    )


def _registered_field_names(predicate: Callable[[Field], bool]) -> Column:
    """Return an array of the message's registered field names, filtered by ``predicate``."""
    branches = []
    for table in TABLES:
        names = ", ".join(
            f"'{field.name}'" for field in table.fields if predicate(field)
        )
        branches.append(f"WHEN '{table.topic}' THEN array({names})")
    return expr(f"CASE topic {' '.join(branches)} END")


JOBS = (
    decode_result_messages,
    audit_missing_fields,
    trace_result_fields,
    quarantine_rejected_messages,
    message_accounting,
    time_field_report,
    schema_drift_report,
)
