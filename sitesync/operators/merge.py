"""Conflict resolution rules that select which version of each key the central store keeps.

Versions are ordered by ``seq``, their arrival order. Rows stored before the feed began have a null
``seq`` and sort first. Each rule is a single aggregation that supports map-side partial
aggregation, so a row is shuffled only once per task, however often it was resent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from sitesync.catalog import ConflictPolicy, TableSpec

# Column holding the number of the commit that wrote a stored version.
COMMIT_NO = "_commit_no"


class MergeRule(ABC):
    """Base class for rules that reduce row versions to a table's current rows."""

    @abstractmethod
    def resolve(self, versions: DataFrame) -> DataFrame:
        """Return the table's current rows, given the full version history."""

    def contenders(self, versions: DataFrame) -> DataFrame:
        """Reduce a batch to the versions that can affect the result, regardless of prior state."""
        return self.resolve(versions)


class AppendOnly(MergeRule):
    """Keep every row without deduplicating."""

    def resolve(self, versions: DataFrame) -> DataFrame:
        return versions


@dataclass(frozen=True)
class LatestWins(MergeRule):
    """Keep the latest version of each key. It overwrites the whole row, including with nulls."""

    key: Sequence[str]
    order: str = "seq"

    def resolve(self, versions: DataFrame) -> DataFrame:
        latest = max_by(_non_key_struct(versions, self.key), struct(self.order))
        return _select_one_per_key(versions, self.key, latest)


@dataclass(frozen=True)
class FirstWins(MergeRule):
    """Keep the earliest version of each key and ignore later ones."""

    key: Sequence[str]

    def resolve(self, versions: DataFrame) -> DataFrame:
        earliest = min_by(_non_key_struct(versions, self.key), struct("seq"))
        return _select_one_per_key(versions, self.key, earliest)


@dataclass(frozen=True)
class StatusOnlyRises(MergeRule):
    """Update a row only when the incoming ``db_status`` is strictly higher.

    A version with a null status never overwrites another and is never overwritten. The earliest
    version with the highest status therefore wins, unless the key's first version has a null status.
    """

    key: Sequence[str]

    def resolve(self, versions: DataFrame) -> DataFrame:
        return _select_one_per_key(versions, self.key, self.winner(versions))

    def winner(self, versions: DataFrame) -> Column:
        """Return an aggregate that selects a key's winning version as a struct of non-key columns."""
        return coalesce(*self._frozen_and_best(versions))

    def contenders(self, versions: DataFrame) -> DataFrame:
        return _select_many_per_key(versions, self.key, self._frozen_and_best(versions))

    def _frozen_and_best(self, versions: DataFrame) -> tuple[Column, Column]:
        """Return aggregates for the first version (if its status is null) and the highest-status one."""
        row_struct = _non_key_struct(versions, self.key)
        status = col("db_status")
        arrival_order, tie_breaker = self._turns(versions)
        null_status_order = when(status.isNull(), arrival_order)
        status_order = when(
            status.isNotNull(), struct(-status.cast("bigint"), tie_breaker)
        )
        first_if_null = when(
            min_by(status, arrival_order).isNull(),
            min_by(row_struct, null_status_order),
        )
        return first_if_null, min_by(row_struct, status_order)

    def _turns(self, versions: DataFrame) -> tuple[Column, Column]:
        """Return the sort keys for finding the first version and for breaking status ties."""
        return _arrival_order(versions), col("seq")


@dataclass(frozen=True)
class StatusRisesByDay(StatusOnlyRises):
    """Variant of ``StatusOnlyRises`` that orders versions by ``day``, then by ``seq``."""

    def _turns(self, versions: DataFrame) -> tuple[Column, Column]:
        return struct("day", "seq"), struct("day", "seq")


@dataclass(frozen=True)
class KeepFirstIdentity(MergeRule):
    """Keep the latest version, but take the ``kept`` columns from the first version, even if null."""

    key: Sequence[str]
    kept: Sequence[str] = ("id", "create_date")

    def resolve(self, versions: DataFrame) -> DataFrame:
        first_and_last = versions.groupBy(*self.key).agg(
            min_by(struct(*self.kept), _arrival_order(versions)).alias("_first"),
            max_by(
                _non_key_struct(versions, [*self.key, *self.kept]), struct("seq")
            ).alias("_last"),
        )
        return first_and_last.select(*self.key, "_first.*", "_last.*").select(
            *versions.columns
        )

    def contenders(self, versions: DataFrame) -> DataFrame:
        row_struct = _non_key_struct(versions, self.key)
        row_aggs = [
            min_by(row_struct, _arrival_order(versions)),
            max_by(row_struct, struct("seq")),
        ]
        return _select_many_per_key(versions, self.key, row_aggs)


_RULES_BY_POLICY = {
    ConflictPolicy.LATEST_WINS: LatestWins,
    ConflictPolicy.STATUS_ONLY_RISES: StatusOnlyRises,
    ConflictPolicy.KEEP_FIRST_IDENTITY: KeepFirstIdentity,
}


def get_merge_rule(table: TableSpec) -> MergeRule:
    return _RULES_BY_POLICY[table.policy](table.key)


def union_stored_and_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Union stored rows and changes into one set of versions, with the columns of ``changes``."""
    common_columns = [column for column in changes.columns if column in stored.columns]
    return changes.unionByName(stored.select(*common_columns), allowMissingColumns=True)


def _arrival_order(versions: DataFrame) -> Column:
    """Return a sort key under which a replayed message cannot sort before an earlier commit."""
    return struct(COMMIT_NO, "seq") if COMMIT_NO in versions.columns else struct("seq")


def _non_key_struct(versions: DataFrame, key: Sequence[str]) -> Column:
    non_key_columns = ", ".join(
        column for column in versions.columns if column not in key
    )
    return expr(f"struct({non_key_columns})")


def _select_one_per_key(
    versions: DataFrame, key: Sequence[str], row_agg: Column
) -> DataFrame:
    return _unpack_row_struct(
        versions.groupBy(*key).agg(row_agg.alias("_row")), key, versions.columns
    )


def _select_many_per_key(
    versions: DataFrame, key: Sequence[str], row_aggs: Sequence[Column]
) -> DataFrame:
    distinct_rows = array_distinct(array_compact(array(*row_aggs)))
    aggregated = versions.groupBy(*key).agg(distinct_rows.alias("_rows"))
    return _unpack_row_struct(
        aggregated.withColumn("_row", explode("_rows")), key, versions.columns
    )


def _unpack_row_struct(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *(column if column in key else f"_row.{column}" for column in columns)
    )
