"""Tests for the table store: atomic commits, upserts and compaction."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from sitesync.operators.merge import LatestWins, StatusOnlyRises
from sitesync.sources import store as store_module
from sitesync.sources.store import TableStore, save_table
from sitesync.sources.workspace import new_scratch_folder
from tests.tables import collect_tuples

RULES = {"latest": LatestWins(["key"]), "guarded": StatusOnlyRises(["key"])}


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path), RULES)


def versions(spark, *rows):
    values = ", ".join(
        f"({key}, {seq}L, int({status or 'NULL'}))" for key, seq, status in rows
    )
    return spark.sql(f"VALUES {values} AS versions(key, seq, db_status)")


def test_failed_commit_leaves_all_tables_unchanged(spark, reopen):
    reopen().commit(append={"latest": versions(spark, (1, 1, 1))}, progress={"at": 1})
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("key")
    )
    with pytest.raises(Exception, match="disk full"):
        reopen().commit(
            {"latest": versions(spark, (1, 2, 2)), "log": failing_df},
            progress={"at": 2},
        )

    store = reopen()
    assert (store.progress, "log" in store) == ({"at": 1}, False)
    assert collect_tuples(store.read("latest")) == [(1, 1, 1)]


def test_reads_are_snapshot_isolated(spark, reopen):
    reopen().commit(replace={"latest": versions(spark, (1, 1, 1))})
    snapshot_df = reopen().read("latest")
    reopen().commit(replace={"latest": versions(spark, (2, 2, 2))})
    assert (collect_tuples(snapshot_df), collect_tuples(reopen().read("latest"))) == (
        [(1, 1, 1)],
        [(2, 2, 2)],
    )


@pytest.mark.parametrize(
    ("retention_seconds", "kept"), [(0, {1, 4}), (3600, {1, 2, 3, 4})]
)
def test_writer_removes_only_its_own_expired_folders(
    spark, tmp_path, retention_seconds, kept
):
    for writer_seqs in ([1], [2, 3, 4]):
        store = TableStore(spark, str(tmp_path), RULES, retention_seconds)
        for seq in writer_seqs:
            store.commit(replace={"latest": versions(spark, (1, seq, 1))})
    on_disk_df = spark.read.parquet(str(tmp_path / "latest" / "*"))
    assert {row.seq for row in on_disk_df.collect()} == kept
    assert collect_tuples(store.read("latest")) == [(1, 4, 1)]


def test_merge_rule_is_persisted_and_cannot_change(spark, reopen, tmp_path):
    for seq in (1, 2):
        reopen().commit({"latest": versions(spark, (1, seq, 1))})
    assert collect_tuples(TableStore(spark, str(tmp_path)).read("latest")) == [
        (1, 2, 1)
    ]
    with pytest.raises(ValueError, match="LatestWins"):
        TableStore(spark, str(tmp_path), {"latest": RULES["guarded"]})


def test_concurrent_writer_is_rejected(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit(progress={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit(progress={"by": "second"})
    assert reopen().progress == {"by": "first"}


def test_upsert_writes_only_upserted_rows(spark, reopen, tmp_path):
    store = reopen()
    store.commit(
        {
            "latest": spark.range(1000).selectExpr(
                "int(id) AS key", "id AS seq", "1 AS db_status"
            )
        }
    )
    existing_folders = set(tmp_path.glob("latest/*"))
    store.commit({"latest": versions(spark, (5, 2000, 2), (5, 2001, 3))})
    (new_folder,) = set(tmp_path.glob("latest/*")) - existing_folders
    assert spark.read.parquet(str(new_folder)).count() == 1
    assert collect_tuples(store.read("latest").filter("key IN (4, 5)")) == [
        (4, 4, 1),
        (5, 2001, 3),
    ]


def test_compaction_limits_folder_count_and_preserves_data(spark, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_FOLD", 3)
    for seq in range(1, 14):
        batch_df = versions(spark, (seq % 3, seq, seq % 4))
        reopen().commit({"latest": batch_df, "guarded": batch_df, "log": batch_df})

    store = reopen()
    assert store.version == 13
    assert len({Path(file).parent for file in store.read("log").inputFiles()}) <= 3
    assert collect_tuples(store.read("log"), "seq") == [(seq,) for seq in range(1, 14)]
    assert collect_tuples(store.read("latest")) == [
        (0, 12, None),
        (1, 13, 1),
        (2, 11, 3),
    ]
    assert collect_tuples(store.read("guarded")) == [(0, 3, 3), (1, 7, 3), (2, 11, 3)]


def test_small_batches_do_not_rewrite_large_table(spark, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_FOLD", 3)
    store, large_df = reopen(), spark.range(50_000)
    store.commit(
        {
            "latest": large_df.selectExpr(
                "int(id) AS key", "-id AS seq", "1 AS db_status"
            )
        }
    )
    initial_files = set(store.read("latest").inputFiles())
    for seq in range(1, 10):
        store.commit({"latest": versions(spark, (seq, seq, 2))})
    files = set(store.read("latest").inputFiles())
    assert initial_files < files and len({Path(file).parent for file in files}) <= 4


def test_replayed_message_with_null_status_does_not_block_updates(spark, reopen):
    store = reopen()
    store.commit({"guarded": versions(spark, (1, 5, 1), (1, 7, None), (1, 10, 3))})
    store.commit({"guarded": versions(spark, (1, 7, None))})
    assert collect_tuples(store.read("guarded")) == [(1, 10, 3)]


def test_partitioned_table_preserves_schema_and_nulls(spark):
    df = versions(spark, (1, 1, None), (2, 2, 4)).select("key", "db_status", "seq")
    saved_df = save_table(df, None, "statuses", partition_by=["db_status"])
    assert (saved_df.dtypes, collect_tuples(saved_df)) == (
        df.dtypes,
        collect_tuples(df),
    )


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
