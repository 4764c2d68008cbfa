"""Filter URLs using explicit rules and trust scores propagated over the host graph.

Trust is a personalised PageRank along links, seeded by hosts with allowed pages (TrustRank;
Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust is the same computation over reversed links,
seeded by hosts with blocked pages: a host is penalised for its outbound links, not its inbound
links. The implementation uses only DataFrame expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import ascii_lower, deduplicate_by_key, workspace
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate, clear_partitioning
from casework.sources.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.]+\..*[a-z])$"

# Weight of the edge between a host and its parent domain; a hyperlink has weight 1. One blocked
# host is not enough to block the site's other hosts, but a mostly blocked site is.
_SAME_SITE_EDGE_WEIGHT = 0.2


class UrlRule(NamedTuple):
    """A verdict for the URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    damping: float = 0.85,
    tolerance: float = 1e-6,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Classify each row of ``pages(page_id, url, html)`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` (as host plus path), the
    ``verdict``, and the host's ``trust`` and ``distrust``. The longest matching rule applies, with
    ties broken by rule order. If no rule matches, a page is blocked when its host's distrust is at
    least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust.

    A host's seed trust and distrust are the fractions of its pages that rules allow and block.
    Scores are not normalised by the seed total, so the thresholds apply to graphs of any size.
    Iteration stops once the total error over all hosts is guaranteed to be at most ``tolerance``.

    A URL that is null or has no ``://`` gets an empty host and path and zero scores, and is
    allowed. Null ``html`` has no links, and duplicate links count once. Pages with a null id are
    dropped. For duplicate ids the greatest URL is kept, with ties broken as in
    ``deduplicate_by_key``. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "scores settle only with a damping below 1 and a positive tolerance"
        )
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", by="url"
    )
    labelled = _match_url_rules(pages, rules)
    with workspace(pages.sparkSession) as scratch:
        pages_with_host = labelled.filter(F.col("host") != "")
        seeds = scratch.table(
            pages_with_host.groupBy("host").agg(
                F.avg(F.col("verdict").eqNullSafe(ALLOW).cast("int")).alias("trust"),
                F.avg(F.col("verdict").eqNullSafe(BLOCK).cast("int")).alias("distrust"),
            )
        )
        edges = scratch.table(_build_host_edges(pages_with_host, seeds))
        scores = materialize(
            _propagate_trust_scores(seeds, edges, damping, tolerance, scratch)
        )

    distrust = F.col("distrust")
    is_distrusted = (distrust >= min_distrust) & (
        distrust > distrust_ratio * F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    scored = labelled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def _match_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict``, if any."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    url_parts = {
        "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = F.lit([rule.host + rule.path, rule.verdict])
        return F.when(host_matches & F.col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first), F.lit(None).cast("array<string>")
    )
    return pages.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _build_host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the hyperlink and same-site edges between hosts: ``source``, ``target``, ``weight``."""
    targets = F.explode(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    ).alias("target")
    links = pages.select("host", targets).select(
        "host", ascii_lower(F.col("target")), F.lit(1.0)
    )
    site_edges = hosts.select(
        "host", F.regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("parent")
    )
    site_edges = site_edges.filter(F.col("parent") != "").withColumn(
        "weight", F.lit(_SAME_SITE_EDGE_WEIGHT)
    )
    edges = links.union(site_edges).union(site_edges.select("parent", "host", "weight"))
    edges = edges.toDF("source", "target", "weight").filter(
        F.col("source") != F.col("target")
    )
    return edges.groupBy("source", "target").agg(F.max("weight").alias("weight"))


def _propagate_trust_scores(
    seeds: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run power iteration for both scores at once and return ``host``, ``trust``, ``distrust``.

    Scores never decrease, so the increase in their total is the residual. Each step adds at most
    ``damping`` times what the previous step added, which bounds the remaining error.
    """
    score_names = ("trust", "distrust")

    def build_transitions(src_col: str, dst_col: str, name: str) -> DataFrame:
        totals = edges.groupBy(src_col).agg(
            F.greatest(F.sum("weight"), F.lit(1.0)).alias("total")
        )
        share = (damping * F.col("weight") / F.col("total")).alias(f"{name}_share")
        endpoints = F.col(src_col).alias("host"), F.col(dst_col).alias("taker")
        return join_aggregate(edges, totals, src_col).select(*endpoints, share)

    transitions = [
        build_transitions("source", "target", "trust"),
        build_transitions("target", "source", "distrust"),
    ]
    transitions = scratch.table(union_all(transitions).fillna(0.0))
    restarts = seeds.select(
        "host", *(((1 - damping) * F.col(name)).alias(name) for name in score_names)
    )

    def step(scores: DataFrame) -> DataFrame:
        weighted_scores = (F.col(name) * F.col(f"{name}_share") for name in score_names)
        contributions = restarts.union(
            transitions.join(scores, "host").select("taker", *weighted_scores)
        )
        return contributions.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in score_names)
        )

    scores, previous_total, contraction_factor = restarts, 0.0, damping**2
    while True:
        scores = scratch.table(step(clear_partitioning(step(scores))), replacing=scores)
        total = scores.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
        if (total - previous_total) * contraction_factor / (
            1 - contraction_factor
        ) <= tolerance:
            return scores
        previous_total = total
