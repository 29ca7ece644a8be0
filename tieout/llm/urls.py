"""URL-based page filtering using only built-in Spark SQL functions.

Explicit allow and block rules take precedence. Other pages inherit their host's verdict, which is based on trust and
distrust scores propagated through the link graph.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.link_graph import DISTRUST, EXPOSURE, FLOWS, TRUST, propagate
from tieout.llm.salting import SaltedRows
from tieout.llm.words import ascii_lower
from tieout.operators.frames import union_by_name
from tieout.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Capture the host and path of a URL, and the host of an anchor's absolute or protocol-relative href.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class HostPolicy:
    """Settings for scoring and blocking hosts.

    Attributes:
        min_distrust: A host is blocked if its distrust or exposure reaches this threshold and its distrust exceeds its
            trust. A seed retains 1 - `damping` of its unit score, so the default is 10% of a blocked seed's score.
        suspect_words: Hosts whose name contains one of these words become distrust seeds. Empty by default because
            keywords cause false positives, such as "adult" in "adult-education".
        damping: Fraction of a host's score that is propagated.
        tolerance: Convergence threshold. Propagation stops when no score's residual exceeds it.
    """

    min_distrust: float = 0.015
    suspect_words: Collection[str] = ()
    damping: float = 0.85
    tolerance: float = 1e-4


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of `rule` and `verdict` from a mapping such as {"example.org/ads/": "block"}."""
    rule_array, verdict_array = (
        F.lit(list(values)).cast("array<string>")
        for values in (verdicts, verdicts.values())
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(F.map_from_arrays(rule_array, verdict_array)).alias("rule", "verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    policy: HostPolicy = HostPolicy(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each page's page_id, host, path, matching `rule` (if any), `verdict`, and host trust and distrust.

    A rule is a host followed by a path prefix. It matches pages with that prefix on the host and its subdomains. The
    longest rule wins, and block wins ties. A URL that is null or lacks `://` gets an empty host and path, is excluded
    from the graph and is allowed. Null html is treated as having no links.

    A host is a seed if the rules allow, or block, more than half of its pages, if its name contains a suspect word,
    or if it is listed in `seeds` (columns `host` and `flow`, either trust or distrust). A linked host with no crawled
    pages, which is typical of blocked hosts, is evaluated as if its only page were `/`.
    """
    parsed = materialize(
        pages.select("page_id", *_parse_url(), _extract_linked_hosts().alias("targets"))
    )
    links = parsed.filter(F.col("host") != "").select(
        "host", F.explode("targets").alias("target")
    )
    uncrawled = (
        links.selectExpr("target AS host")
        .distinct()
        .join(parsed.select("host").distinct(), "host", "anti")
    )
    crawled = parsed.drop("targets").withColumn("crawled", F.lit(True))
    pages_with_rules = materialize(
        _with_matching_rule(
            union_by_name(
                crawled, materialize(uncrawled).withColumn("path", F.lit("/"))
            ),
            rules,
        )
    )
    derived_seeds = _seeds(pages_with_rules, policy.suspect_words)
    scores = propagate(
        links,
        (
            derived_seeds
            if seeds is None
            else union_by_name(derived_seeds, seeds.select("host", "flow"))
        ),
        policy.damping,
        policy.tolerance,
    )
    scored = (
        SaltedRows(pages_with_rules.filter("crawled"), ["host"])
        .join(scores, "left")
        .fillna(0.0, list(FLOWS))
    )
    # Positive exposure implies some distrust, even if the propagated score is too small to register.
    exceeds_trust = (F.col(DISTRUST) > F.col(TRUST)) | (
        (F.col(TRUST) == 0) & (F.col(EXPOSURE) > 0)
    )
    is_distrusted = (
        F.greatest(DISTRUST, EXPOSURE) >= policy.min_distrust
    ) & exceeds_trust
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), TRUST, DISTRUST
    )


def _parse_url() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2))
    return ascii_lower(host).alias("host"), path.alias("path")


def _extract_linked_hosts() -> Column:
    hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(LINKED_HOST_PATTERN), 1
    )
    return F.array_distinct(F.transform(hosts, ascii_lower))


def _with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict`. Rules are joined to distinct hosts on domain suffix."""
    domain = F.substring_index("rule", "/", 1)
    entry = F.struct(
        F.length("rule"),
        "verdict",
        "rule",
        F.substr("rule", F.length(domain) + 1).alias("prefix"),
    )
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (domain != ""))
    entries = materialize(
        valid_rules.select(
            ascii_lower(domain).alias("domain"), entry.alias("entry")
        ).distinct()
    )
    max_labels = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    domains = (
        pages.select("host")
        .distinct()
        .select("host", F.explode(suffixes).alias("domain"))
    )
    candidate_rules = SaltedRows(materialize(domains), ["domain"]).join(entries)
    rules_by_host = candidate_rules.groupBy("host").agg(
        F.collect_list("entry").alias("entries")
    )
    best_match = F.array_max(
        F.filter("entries", lambda rule: F.startswith("path", rule["prefix"]))
    )
    pages_with_rules = (
        SaltedRows(pages, ["host"])
        .join(rules_by_host, "left")
        .withColumn("winner", best_match)
    )
    return pages_with_rules.select(*pages.columns, "winner.rule", "winner.verdict")


def _seeds(pages_with_rules: DataFrame, suspect_words: Collection[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    is_suspect = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(suspect_words)).cast("array<string>")
    )
    flow = F.when(is_suspect | has_majority(BLOCK), DISTRUST).when(
        has_majority(ALLOW), TRUST
    )
    return (
        pages_with_rules.filter(F.col("host") != "")
        .groupBy("host")
        .agg(flow.alias("flow"))
    )
