"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sitesync.operators.joins import lookup_join
from sitesync.sources.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge (``a``, ``b``) to another node.

    Each pass contracts every node into the minimum of itself and its neighbours. The first pass
    compares node IDs, which immediately collapses stars whose hub has the lowest ID. Later passes
    compare a hash salted with the pass number, so long chains also shrink by a constant factor and
    the number of passes is logarithmic. See Bögeholz, Brand and Todor, "In-database connected
    component analysis" (2020). Labels are equal within a component and otherwise arbitrary.
    """
    mappings = []
    remaining_edges = materialize_as_parquet(_normalize_edges(edges))
    while not mappings or not remaining_edges.isEmpty():
        mapping = materialize_as_parquet(
            _find_min_neighbours(remaining_edges, pass_no=len(mappings))
        )
        mappings.append(mapping)
        contracted_edges = _relabel(
            _relabel(remaining_edges, "a", mapping), "b", mapping
        )
        remaining_edges = materialize_as_parquet(_normalize_edges(contracted_edges))

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a <> b").select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(pass_no), endpoint) if pass_no else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("end"))

    min_endpoint = least(sort_key("a"), sort_key("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    labelled = lookup_join(df, label_lookup, [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
