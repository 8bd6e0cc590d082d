"""Classify changes by their merge action and reconstruct a table's version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from sitesync.operators.joins import lookup_join
from sitesync.operators.merge import union_stored_and_changes
from sitesync.operators.ordered import with_preceding_aggregates
from sitesync.operators.validate import RECORD_KEY

INSERT = "insert"
UPDATE = "update"
SKIP = "skip"
REJECT = "reject"

_STORED_ROW_SEQ = -(2**63)


def classify_actions(
    versions: DataFrame, key: Sequence[str], guarded: Column
) -> DataFrame:
    """Add each message's merge ``action`` and the target row's prior status, ``status_before``.

    ``versions`` must have ``seq`` (null for stored rows, which are not returned), ``db_status`` and
    ``status_sent``. Where ``guarded`` is true, only a strictly higher status updates a row, and a
    message is rejected if the comparison involves a null status.
    """
    status = col("db_status")
    aggregates = {"_first": (F.min, struct("seq", status)), "_highest": (F.max, status)}
    changes = with_preceding_aggregates(versions, key, ["seq"], aggregates).filter(
        col("seq").isNotNull()
    )
    prior_status = when(guarded & col("_first.db_status").isNotNull(), col("_highest"))
    action = (
        when(col("_first").isNull(), INSERT)
        .when(~guarded | (status > prior_status), UPDATE)
        .when(prior_status.isNull() | (status.isNull() & col("status_sent")), REJECT)
        .otherwise(SKIP)
    )
    return changes.withColumns({"action": action, "status_before": prior_status}).drop(
        *aggregates
    )


def find_null_status_rejections(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``topic`` and ``seq`` of status-guarded messages rejected because of a null status.

    A message for an existing row is rejected if that row's status is null or it sends an explicit null.
    """
    versions = union_stored_and_changes(
        stored, messages.select(*RECORD_KEY, "seq", "db_status")
    )
    effective_seq = coalesce("seq", lit(_STORED_ROW_SEQ))
    first_seqs = versions.groupBy(*RECORD_KEY).agg(
        F.min(effective_seq).alias("first_turn"),
        F.min(when(col("db_status").isNull(), effective_seq)).alias("first_blank"),
    )
    candidates = lookup_join(
        messages, first_seqs.dropna(subset=["first_blank"]), RECORD_KEY, "inner"
    )
    rejected = candidates.filter(
        "seq > first_turn AND (first_blank = first_turn OR status_sent AND db_status IS NULL)"
    )
    return rejected.select("topic", "seq")


def get_first_version_per_status(
    versions: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = [
        column for column in versions.columns if column not in (*key, "db_status")
    ]
    first_version = min_by(struct(*value_columns), struct(*order)).alias("_row")
    return (
        versions.groupBy(*key, "db_status")
        .agg(first_version)
        .select(*key, "db_status", "_row.*")
    )


def get_applied_versions(
    versions: DataFrame, key: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the versions that were applied to a status-guarded table, numbered by ``version_no``.

    Only the first version with each status can take effect. Deduplicating to those before the
    shuffle limits each window partition to one row per status, however often a row was resent.
    """
    first_versions = get_first_version_per_status(versions, key, order)
    window = Window.partitionBy(*key).orderBy(*order)
    is_running_max = col("db_status") == F.max("db_status").over(window)
    has_initial_status = first("db_status").over(window).isNotNull()
    is_applied = (row_number().over(window) == 1) | (
        has_initial_status & is_running_max
    )
    applied = first_versions.withColumn("_held", is_applied).filter("_held")
    return applied.select(
        *versions.columns, row_number().over(window).alias("version_no")
    )
