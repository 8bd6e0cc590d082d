"""Parquet table store with atomic multi-table commits.

A commit writes new Parquet folders and then a small JSON manifest that lists the folders of every
table and the job's progress. Readers use the latest manifest, so partial writes from a failed job
are never visible, and data and progress always stay consistent. Files are never overwritten.

Upserts are merge-on-read: they write only the incoming rows, and the table's merge rule resolves
them against older versions at read time. Write cost therefore scales with batch size, not table
size. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitesync.operators.joins import broadcast_if_small, lookup_join
from sitesync.operators.merge import (
    COMMIT_NO,
    FirstWins,
    AppendOnly,
    KeepFirstIdentity,
    LatestWins,
    MergeRule,
    StatusOnlyRises,
    StatusRisesByDay,
)
from sitesync.operators.sessions import Sessions
from sitesync.parallel import run_concurrently
from sitesync.sources.files import FolderManager, SharedPath, find_last_path_number
from sitesync.sources.workspace import resolve_output_folder, materialize

_log = logging.getLogger(__name__)

# Compact once there are this many recent folders of similar size. Large folders are excluded.
_FOLDERS_PER_FOLD = 8
_LARGE_FOLDER_BYTES = 1 << 30
_RETENTION_SECONDS = 24 * 3600
_RULES = (
    FirstWins,
    KeepFirstIdentity,
    LatestWins,
    Sessions,
    StatusOnlyRises,
    StatusRisesByDay,
)
_RULES_BY_NAME = {rule.__name__: rule for rule in _RULES}


@dataclass(frozen=True)
class Written:
    """Data that has been written to a folder in the store but not yet committed."""

    folder: str
    columns: dict[str, str]


# Data to append. A callable can run its own Spark jobs while other tables are being written.
AppendSource = DataFrame | Written | Callable[[], DataFrame]


@dataclass(frozen=True)
class _Table:
    """A table's manifest entry. ``folders`` maps each folder, oldest first, to its size in bytes."""

    columns: dict[str, str]
    folders: dict[str, int]
    resolved: bool


class TableStore:
    """The tables under ``root`` as of the latest commit.

    ``rules`` maps tables to merge rules; a table without one is append-only. Rules are persisted
    with the tables, so readers need not supply them and later writers cannot change them. A
    long-running writer deletes its own folders ``retention_seconds`` after a commit supersedes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Mapping[str, MergeRule] | None = None,
        retention_seconds: float = _RETENTION_SECONDS,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.own_folders = FolderManager(SharedPath(spark, root), retention_seconds)
        self.progress: dict[str, Any] = {}
        self.version = find_last_path_number(self._commit_file)
        self._rules = dict(rules or {})
        self._tables: dict[str, _Table] = {}
        if self.version:
            manifest = json.loads(self._commit_file(self.version).read_text())
            self.progress = manifest["progress"]
            self._tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }
            for name, (rule_type, settings) in manifest["rules"].items():
                stored_rule = _RULES_BY_NAME[rule_type](**settings)
                if _serialize_rule(self._rules.setdefault(name, stored_rule)) != [
                    rule_type,
                    settings,
                ]:
                    raise ValueError(
                        f"{name} in {self.root} was written under {stored_rule}"
                    )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the keys in ``only``."""
        table = self._tables[name]
        df = self.versions(name)
        if only is not None:
            # A batch touches few keys, so broadcasting them usually avoids shuffling the table.
            df = lookup_join(
                df, broadcast_if_small(only.distinct()), only.columns, "left_semi"
            )
        return (df if table.resolved else self._rule(name).resolve(df)).select(
            *table.columns
        )

    def versions(self, name: str) -> DataFrame:
        """Return all stored row versions of a table without applying its merge rule."""
        table = self._tables[name]
        return self._scan(table.columns, list(table.folders))

    def unseen(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        if name not in self:
            return df
        df = materialize(df)
        existing_keys = self.read(name, only=df.select(*key)).select(*key)
        return lookup_join(df, existing_keys, key, "left_anti").select(*df.columns)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Written:
        """Stage rows for a table without making them visible to readers."""
        folder = self.own_folders.new(f"{name}/")
        self._stamped(df).write.partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        return Written(folder, dict(df.drop(COMMIT_NO).dtypes))

    def write_split(self, name: str, df: DataFrame, column: str) -> dict[str, Written]:
        """Stage a partition per value of ``column`` in one job, for separate commits to append."""
        staged = self.write(name, df, [column])
        data_columns = {
            col_name: dtype
            for col_name, dtype in staged.columns.items()
            if col_name != column
        }
        return {
            entry.removeprefix(f"{column}="): Written(
                f"{staged.folder}/{entry}", data_columns
            )
            for entry in SharedPath(self.spark, f"{self.root}/{staged.folder}").names()
            if entry.startswith(f"{column}=")
        }

    def commit(
        self,
        append: Mapping[str, AppendSource] | None = None,
        replace: Mapping[str, DataFrame | Written] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically upsert ``append`` tables, overwrite ``replace`` tables and save ``progress``."""
        append, replace = append or {}, replace or {}

        def stage_table(name: str) -> tuple[str, _Table]:
            if name in replace:
                return name, self._start(name, replace[name])
            source = append[name]
            return name, self._extend(name, source() if callable(source) else source)

        tables = self._tables | dict(
            run_concurrently(self.spark, stage_table, [*append, *replace])
        )
        progress = {**self.progress, **(progress or {})}
        table_entries = {name: asdict(table) for name, table in tables.items()}
        rules = {
            name: _serialize_rule(rule)
            for name, rule in self._rules.items()
            if name in tables
        }
        self._commit_file(self.version + 1).create_text(
            json.dumps({"progress": progress, "tables": table_entries, "rules": rules})
        )
        superseded = _get_referenced_folders(self._tables) - _get_referenced_folders(
            tables
        )
        self.version, self.progress, self._tables = self.version + 1, progress, tables
        self.own_folders.retire(superseded)
        _log.info(
            "commit %d in %s changed %s", self.version, self.root, [*append, *replace]
        )

    def _start(self, name: str, source: DataFrame | Written) -> _Table:
        staged = source if isinstance(source, Written) else self.write(name, source)
        return _Table(staged.columns, self._sized(staged), resolved=True)

    def _extend(self, name: str, source: DataFrame | Written) -> _Table:
        retained = dict(self._tables[name].folders) if name in self else {}
        if isinstance(source, Written):
            return _Table(
                source.columns, retained | self._sized(source), resolved=False
            )

        versions = self._stamped(source)
        if to_compact := _select_folders_to_compact(retained):
            versions = self._scan(self._tables[name].columns, to_compact).unionByName(
                versions
            )
            retained = {
                folder: size
                for folder, size in retained.items()
                if folder not in to_compact
            }
        rule = self._rule(name)
        staged = self.write(
            name, rule.contenders(versions) if retained else rule.resolve(versions)
        )
        return _Table(
            staged.columns, retained | self._sized(staged), resolved=not retained
        )

    def _sized(self, staged: Written) -> dict[str, int]:
        return {
            staged.folder: SharedPath(self.spark, f"{self.root}/{staged.folder}").size()
        }

    def _rule(self, name: str) -> MergeRule:
        return self._rules.get(name, AppendOnly())

    def _stamped(self, df: DataFrame) -> DataFrame:
        if COMMIT_NO in df.columns:
            return df
        return df.withColumn(COMMIT_NO, lit(self.version + 1).cast("bigint"))

    def _scan(self, columns: Mapping[str, str], folders: Sequence[str]) -> DataFrame:
        schema = "".join(f"`{column}` {dtype}, " for column, dtype in columns.items())
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(f"{schema}{COMMIT_NO} bigint").parquet(*paths)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:012d}.json")


def open_store(
    spark: SparkSession,
    output_dir: str | None,
    label: str,
    rules: Mapping[str, MergeRule] | None = None,
) -> TableStore:
    """Open a job's store in ``output_dir``, or in a new scratch folder if none is given."""
    return TableStore(spark, resolve_output_folder(spark, output_dir, label), rules)


def save_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically replace the table ``name`` and return the stored rows."""
    store = open_store(df.sparkSession, output_dir, name)
    store.commit(replace={name: store.write(name, df, partition_by)})
    return store.read(name)


def _get_referenced_folders(tables: Mapping[str, _Table]) -> set[str]:
    return {folder for table in tables.values() for folder in table.folders}


def _select_folders_to_compact(folders: Mapping[str, int]) -> list[str]:
    """Select the newest folders for size-tiered compaction, or none if too few qualify.

    Takes the longest run in which no folder is larger than the rest combined. A row is therefore
    rewritten only when its folder doubles in size, and small batches never rewrite a large table.
    """
    candidates = []
    best_length = 0
    total_bytes = 0
    max_bytes = 0
    for folder, size in reversed(list(folders.items())):
        if size >= _LARGE_FOLDER_BYTES:
            break
        candidates.append(folder)
        total_bytes = total_bytes + size
        max_bytes = max(max_bytes, size)
        best_length = len(candidates) if 2 * max_bytes <= total_bytes else best_length
    return candidates[:best_length] if best_length >= _FOLDERS_PER_FOLD - 1 else []


def _serialize_rule(rule: MergeRule) -> list:
    """Return a rule's type and settings, round-tripped through JSON to match the manifest."""
    return json.loads(json.dumps([type(rule).__name__, asdict(rule)]))
