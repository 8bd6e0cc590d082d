"""Resumable batch loads into the central tables, and repair and replay of rejected messages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from sitesync.catalog import GUARDED_TABLES, ORDERS, TableSpec
from sitesync.operators.decode import is_in_topics
from sitesync.operators.history import (
    INSERT,
    UPDATE,
    get_first_version_per_status,
    get_applied_versions,
)
from sitesync.operators.joins import broadcast_if_small, lookup_join, union_by_name
from sitesync.operators.merge import COMMIT_NO, LatestWins, StatusRisesByDay
from sitesync.operators.validate import (
    MISSING_LOCATION,
    to_row_versions,
    rejected_messages,
    get_table_changes,
    validate_messages,
    drop_accepted_payloads,
)
from sitesync.parallel import run_concurrently
from sitesync.plans.replicas import union_with_stored, open_replica_store
from sitesync.sources.store import TableStore, Written, open_store
from sitesync.sources.tables import create_empty_df, read_central_table, read_feed
from sitesync.sources.workspace import materialize

_LEDGER_TABLE = "batch_ledger"
_APPLY_ORDER = ["day", "seq"]
_LEDGER_KEY = ["batch_date", "topic"]
_LEDGER_SCHEMA = (
    "batch_date date, topic string, messages bigint, inserted bigint, replaced bigint,"
    " total_rows bigint, last_seq bigint"
)


def commit_daily_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load orders and results in one atomic commit per day and return the batch ledger.

    All pending messages are staged in one pass and then committed in date order. The ledger records
    each day's high-water mark. Late-arriving messages for days already committed go into one extra
    commit, which leaves the tables and ledger as if those messages had arrived on time.
    """
    merge_rules = {table.name: StatusRisesByDay(table.key) for table in GUARDED_TABLES}
    store = open_store(
        spark,
        output_dir,
        "daily",
        {**merge_rules, _LEDGER_TABLE: LatestWins(_LEDGER_KEY, COMMIT_NO)},
    )
    if _LEDGER_TABLE not in store:
        _commit_initial_state(store, data_dir)

    high_water_marks = store.read(_LEDGER_TABLE).selectExpr(
        "batch_date AS day", "topic", "last_seq"
    )
    feed = read_feed(spark, data_dir).withColumn("day", col("arrived_at").cast("date"))
    feed = feed.join(broadcast_if_small(high_water_marks), ["day", "topic"], "left")
    feed = feed.filter("last_seq IS NULL OR seq > last_seq")
    if last_day is not None:
        feed = feed.filter(col("day") <= last_day)

    staged = run_concurrently(
        spark,
        lambda table: _stage_versions_and_ledger(store, feed, table),
        GUARDED_TABLES,
    )
    writes_by_table = {
        table.name: writes_by_day
        for table, (writes_by_day, _) in zip(GUARDED_TABLES, staged)
    }
    pending_days = sorted(set().union(*writes_by_table.values()))
    ledger = union_by_name(ledger_rows for _, ledger_rows in staged)
    ledger = ledger.withColumn("commit", _resolve_commit_day(store, "batch_date"))
    writes_by_table[_LEDGER_TABLE] = store.write_split(_LEDGER_TABLE, ledger, "commit")
    for day in pending_days:
        batch = {
            name: writes_by_day[day]
            for name, writes_by_day in writes_by_table.items()
            if day in writes_by_day
        }
        store.commit(append=batch, progress={"committed_day": day})
    return store.read(_LEDGER_TABLE).drop("last_seq")


def replay_repaired_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing order locations from the source site, and replay those orders last.

    Writes the repaired table and the messages that remain quarantined, and returns the action that
    each replayed message resulted in.
    """
    messages = read_feed(spark, data_dir).filter(is_in_topics([ORDERS]))
    is_repairable = (
        col("reason").eqNullSafe(MISSING_LOCATION) & col("order_id").isNotNull()
    )
    repair_columns = {
        "repaired": is_repairable,
        "location_id": when(is_repairable, col("source_site")).otherwise(
            col("location_id")
        ),
        "reason": when(~is_repairable, col("reason")),
    }
    validated = validate_messages(messages, [ORDERS], ORDERS.columns).withColumns(
        repair_columns
    )
    validated = materialize(drop_accepted_payloads(validated))

    changes = to_row_versions(validated, ORDERS, [*ORDERS.columns, "repaired"])
    versions = union_with_stored(changes, data_dir, ORDERS)
    applied_versions = materialize(
        get_applied_versions(versions, ORDERS.key, order=["repaired", "seq"])
    )
    current = LatestWins(ORDERS.key, order="version_no").resolve(applied_versions)
    open_replica_store(spark, output_dir).commit(
        replace={
            ORDERS.name: current.select(*ORDERS.columns, "seq"),
            "quarantine": rejected_messages(validated),
        }
    )

    action = when(col("version_no") == 1, INSERT).otherwise(UPDATE)
    actions = applied_versions.filter("repaired").select("seq", action.alias("action"))
    replayed = changes.filter("repaired").select("seq", *ORDERS.key, "db_status")
    return replayed.join(actions, "seq", "left").fillna({"action": "unchanged"})


def _commit_initial_state(store: TableStore, data_dir: str) -> None:
    null_feed_columns = {"seq": lit(None).cast("bigint"), "day": lit(None).cast("date")}
    tables = {
        table.name: read_central_table(store.spark, data_dir, table).withColumns(
            null_feed_columns
        )
        for table in GUARDED_TABLES
    }
    store.commit(
        replace={**tables, _LEDGER_TABLE: create_empty_df(store.spark, _LEDGER_SCHEMA)},
        progress={"opening_rows": {name: df.count() for name, df in tables.items()}},
    )


def _resolve_commit_day(store: TableStore, day_column: str) -> Column:
    """Return the day to commit a row under: its own day, or the last committed day if that is later."""
    return greatest(day_column, lit(store.progress.get("committed_day")).cast("date"))


def _stage_versions_and_ledger(
    store: TableStore, feed: DataFrame, table: TableSpec
) -> tuple[dict[str, Written], DataFrame]:
    """Stage the versions that can take effect by commit day, and compute the table's full ledger."""
    changes = materialize(get_table_changes(feed, table, [*table.columns, "day"]))
    first_versions = get_first_version_per_status(changes, table.key, _APPLY_ORDER)
    first_versions = first_versions.select(
        *changes.columns, _resolve_commit_day(store, "day").alias("commit")
    )
    writes_by_day = store.write_split(table.name, first_versions, "commit")

    # A late message can change the effect of later days on its row, so recompute those counts.
    new_versions = changes.select(*table.key, "db_status", *_APPLY_ORDER)
    stored_versions = store.versions(table.name).select(*new_versions.columns)
    stored_versions = materialize(
        lookup_join(
            stored_versions,
            new_versions.select(*table.key).distinct(),
            table.key,
            "left_semi",
        )
    )
    ledger_inputs = [
        store.read(_LEDGER_TABLE)
        .filter(is_in_topics([table]))
        .withColumnRenamed("batch_date", "day"),
        changes.selectExpr("day", "1L AS messages", "seq AS last_seq"),
        _classify_daily_changes(
            union_by_name([stored_versions, new_versions]), table, +1
        ),
        _classify_daily_changes(stored_versions, table, -1),
    ]
    sums = [F.sum(name).alias(name) for name in ("messages", "inserted", "replaced")]
    ledger_rows = (
        union_by_name(ledger_inputs)
        .groupBy(col("day").alias("batch_date"), lit(table.topic).alias("topic"))
        .agg(*sums, F.max("last_seq").alias("last_seq"))
        .fillna(0)
    )
    cumulative_inserted = F.sum("inserted").over(
        Window.partitionBy("topic").orderBy("batch_date")
    )
    total_rows = cumulative_inserted + store.progress["opening_rows"][table.name]
    return writes_by_day, ledger_rows.withColumn("total_rows", total_rows)


def _classify_daily_changes(
    versions: DataFrame, table: TableSpec, sign: int
) -> DataFrame:
    """Count each changed row once per day as ``inserted`` or ``replaced``, weighted by ``sign``."""
    applied_versions = get_applied_versions(versions, table.key, _APPLY_ORDER).dropna(
        subset=["day"]
    )
    inserted = when(F.min("version_no") == 1, sign).otherwise(0).cast("bigint")
    return applied_versions.groupBy("day", *table.key).agg(
        inserted.alias("inserted"), (sign - inserted).alias("replaced")
    )


JOBS = (commit_daily_batches, replay_repaired_orders)
