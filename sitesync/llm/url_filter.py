"""Filter URLs with allow/block rules, falling back to link-based trust and distrust scores.

See Gyöngyi, Garcia-Molina and Pedersen, "Combating web spam with TrustRank" (2004), and Krishnan
and Raj, "Web spam detection with Anti-Trust Rank" (2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.sources.workspace import materialize_as_parquet, scratch_tables

# Hostname keywords that indicate gambling, drug, adult, advertising and spam sites.
SUSPECT_WORDS = tuple("ads adult bets casino pills poker porn spam viagra xxx".split())

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""<[aA]\s(?:[^<>]*?\s)?(?i:href\s*=\s*["']?\s*(?:https?:)?)//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Propagation:
    """Settings for reputation propagation and the thresholds for blocking a host.

    Each hop propagates a fraction ``damping`` of a score. Iteration stops once the residual score
    could not add ``tolerance`` times ``min_distrust`` to any host, or after ``max_hops`` if set.
    A host is blocked if its distrust is at least ``min_distrust`` and more than ``distrust_ratio``
    times its trust. A seed of weight 1 scores at least ``1 - damping``, regardless of graph size.
    """

    damping: float = 0.85
    max_hops: int | None = None
    tolerance: float = 1e-3
    min_distrust: float = 0.01
    distrust_ratio: float = 2.0

    def __post_init__(self) -> None:
        if self.max_hops is None and (
            self.damping >= 1 or self.tolerance * self.min_distrust <= 0
        ):
            raise ValueError(
                "scores would never settle with these settings; give max_hops"
            )

    def goes_on(self, hops: int, residual: float) -> bool:
        """Return whether to run another hop, given the completed hops and total residual score."""
        threshold = (1 - self.damping) * self.tolerance * self.min_distrust
        below_hop_limit = self.max_hops is None or hops < self.max_hops
        return below_hop_limit and self.damping * residual > threshold


DEFAULT_PROPAGATION = Propagation()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    propagation: Propagation = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow
    and block. A hostname containing one of ``suspect_words`` is fully distrusted. Both scores
    propagate along the links in the pages' ``html``; see ``compute_host_reputation``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the matched rule's
    host and path, or null), ``verdict``, and the host's ``trust`` and ``distrust``.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. Null HTML has no links, and HTML is never truncated. Block rules win ties between
    rules of equal length. Null ids and duplicate rows are classified like any other row, other
    columns are ignored, and empty input gives empty output.
    """
    parsed_pages = materialize_as_parquet(_apply_rules(_parse_pages(pages), rules))
    pages_with_host = parsed_pages.filter("host <> ''")
    links = pages_with_host.select(
        col("host").alias("src"), explode("linked").alias("dst")
    )
    reputation = compute_host_reputation(
        links, _compute_seed_scores(pages_with_host, suspect_words), propagation
    )

    trust = col("trust")
    distrust = col("distrust")
    is_blocked = (distrust >= propagation.min_distrust) & (
        distrust > propagation.distrust_ratio * trust
    )
    verdict = coalesce("verdict", when(is_blocked, "block").otherwise("allow")).alias(
        "verdict"
    )
    scored_pages = lookup_join(parsed_pages, reputation, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, trust, distrust
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, propagation: Propagation = DEFAULT_PROPAGATION
) -> DataFrame:
    """Compute trust and distrust as personalised PageRanks over host links (``src``, ``dst``).

    ``seeds`` gives each ``host`` a ``trust`` and a ``distrust`` weight. Trust propagates along
    outgoing links and distrust backwards along incoming links. Scores are accumulated per hop, so
    each iteration only involves the hosts reached by the previous one. Links are deduplicated per
    pair of hosts, and self-links are ignored.
    """
    with scratch_tables(links.sparkSession) as checkpoint:
        edges = checkpoint(_build_edges(links))
        weights = seeds.unpivot("host", ["trust", "distrust"], "kind", "score").filter(
            "score > 0"
        )
        hop_scores = [
            checkpoint(
                weights.withColumn("score", (1 - propagation.damping) * col("score"))
            )
        ]
        while propagation.goes_on(
            len(hop_scores) - 1, _max_total_score(hop_scores[-1])
        ):
            incoming_score = F.sum(
                propagation.damping * col("score") / col("degree")
            ).alias("score")
            active_edges = lookup_join(edges, hop_scores[-1], ["kind", "host"], "inner")
            hop_scores.append(
                checkpoint(
                    active_edges.groupBy(col("next").alias("host"), "kind").agg(
                        incoming_score
                    )
                )
            )
        scores = (
            union_by_name(hop_scores)
            .groupBy("host")
            .pivot("kind", ["trust", "distrust"])
            .sum("score")
        )
        return materialize_as_parquet(scores.fillna(0.0))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_pages(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    linked_hosts = transform(
        regexp_extract_all("html", lit(_LINKED_HOST)), _ascii_lower
    )
    return pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        array_distinct(linked_hosts).alias("linked"),
    )


def _apply_rules(parsed_pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    dotted_host = concat(lit("."), "host")
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        rule_exprs.append(when(is_match, lit([rule.host + rule.path, rule.verdict])))
    with_match = parsed_pages.withColumn(
        "best", coalesce(*rule_exprs, lit(None).cast("array<string>"))
    )
    return with_match.withColumns(
        {"rule": col("best")[0], "verdict": col("best")[1]}
    ).drop("best")


def _compute_seed_scores(pages: DataFrame, suspect_words: Sequence[str]) -> DataFrame:
    suspect_array = lit(list(suspect_words)).cast("array<string>")
    is_suspect = arrays_overlap(split("host", "[^a-z]+"), suspect_array)
    is_allowed, is_blocked = (
        col("verdict").eqNullSafe(name) for name in ("allow", "block")
    )
    return pages.groupBy("host").agg(
        when(is_suspect, 0.0).otherwise(avg(is_allowed.cast("int"))).alias("trust"),
        when(is_suspect, 1.0).otherwise(avg(is_blocked.cast("int"))).alias("distrust"),
    )


def _build_edges(links: DataFrame) -> DataFrame:
    """Build the ``host`` to ``next`` edges per score ``kind``, with the host's out-``degree``."""
    bidirectional_expr = (
        "stack(2, 'trust', src, dst, 'distrust', dst, src) AS (kind, host, next)"
    )
    edges = (
        links.select("src", "dst")
        .filter("src <> dst")
        .distinct()
        .selectExpr(bidirectional_expr)
    )
    degrees = edges.groupBy("kind", "host").agg(count("*").alias("degree"))
    return lookup_join(edges, degrees, ["kind", "host"], "inner")


def _max_total_score(scores: DataFrame) -> float:
    return max(
        (total for _, total in scores.groupBy("kind").sum("score").collect()),
        default=0.0,
    )
