"""URL filtering using allow/block rules and link-based host reputation.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj,
2006). Both scores are computed together as personalised PageRank over the host graph.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import ascii_lower
from reelrank.llm.frames import store
from reelrank.llm.page_rank import personalised_page_rank
from reelrank.llm.salting import HotKeys

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = "://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
PARENT_DOMAIN_PATTERN = r"^[^.]*\.(.+\.[a-z][a-z0-9-]*)$"
# Hostname keywords that indicate gambling, drug, adult and advertising sites.
SPAM_WORDS = (
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("adult", "porn", "xxx"),
    *("ads", "spam"),
)


class UrlRule(NamedTuple):
    """A `verdict` for URLs on a lowercase `host` or its subdomains with the given `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `verdict`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    extends from there to a `?` or `#`. Both are empty if the URL is null or has no `://`. Block
    rules take precedence on equal length. If no rule matches, `rule` and `verdict` are null.
    """
    if {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    url_cols = {
        "host": ascii_lower(F.regexp_extract(url, URL_PATTERN, 1)),
        "path": F.regexp_extract(url, URL_PATTERN, 2),
    }
    names, verdicts = [], []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        names.append(F.when(is_match, rule.host + rule.path))
        verdicts.append(F.when(is_match, rule.verdict))
    null_str = F.lit(None).cast("string")
    match_cols = {
        "rule": F.coalesce(*names, null_str),
        "verdict": F.coalesce(*verdicts, null_str),
    }
    return pages.withColumns(url_cols).withColumns(match_cols)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`host`, `target`) edges from `pages` (`url`, `html`), without self-loops.

    In addition to HTML anchors, each host is linked to its parent domain in both directions, so new
    hosts on a domain with many blocked hosts inherit distrust before they have any inbound links.
    """
    host = F.col("host")
    parent = F.regexp_extract("host", PARENT_DOMAIN_PATTERN, 1)

    def make_edge(src: Column, dst: Column) -> Column:
        return F.struct(src.alias("host"), dst.alias("target"))

    targets = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(LINKED_HOST_PATTERN), 1
    )
    anchors = F.transform(
        F.array_distinct(targets), lambda dst: make_edge(host, ascii_lower(dst))
    )
    return (
        match_rules(pages.select("url", "html"), ())
        .select(
            F.inline(
                F.concat(
                    anchors, F.array(make_edge(host, parent), make_edge(parent, host))
                )
            )
        )
        .filter("host != target and host != '' and target != ''")
        .distinct()
    )


def select_seed_hosts(
    matched: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Select PageRank seeds (`host`, `verdict`) from the output of `match_rules`.

    A host is blocked if a dot- or hyphen-delimited part of its name is in `spam_words`. Otherwise it
    is blocked or trusted if more than half of its pages have that rule verdict.
    """
    has_spam_word = F.lit(False)
    if spam_words:
        has_spam_word = F.col("host").rlike(
            f"(^|[.-])({'|'.join(map(re.escape, spam_words))})([.-]|$)"
        )

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    verdict = F.when(has_spam_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    hosts = matched.filter("host != ''").groupBy("host").agg(verdict.alias("seed"))
    return hosts.filter("seed is not null").withColumnRenamed("seed", "verdict")


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed.

    Each seed starts with a score of 1. The total convergence error is within `tolerance`.
    """
    forward = F.struct(F.lit(ALLOW).alias("walk"), "host", "target")
    backward = F.expr(
        f"named_struct('walk', '{BLOCK}', 'host', target, 'target', host)"
    )
    edges = links.select(F.inline(F.array(forward, backward)))
    ranks = personalised_page_rank(
        edges, seeds.selectExpr("verdict walk", "host"), damping, tolerance
    )

    def sum_ranks(verdict: str) -> Column:
        # Round so that floating-point summation order does not break ties.
        return F.round(
            F.sum(F.when(F.col("walk") == verdict, F.col("rank")).otherwise(0)), 9
        )

    return ranks.groupBy("host").agg(
        sum_ranks(ALLOW).alias("trust"), sum_ranks(BLOCK).alias("distrust")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.75,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`.
    A matching rule takes precedence, followed by the host's verdict in `seeds`, which defaults to
    the output of `select_seed_hosts`. Any other host is blocked if its distrust is at least
    `min_distrust` and exceeds its trust; hosts with equal scores are allowed.

    A null URL has an empty host, which is allowed, and null HTML has no links. Long pages are not
    truncated. Duplicate rows each get a verdict but add no edges. A host with conflicting seed
    verdicts is blocked. Other columns are ignored. Empty input returns an empty result.
    """
    matched = match_rules(pages.select("page_id", "url"), rules)
    seeds = select_seed_hosts(matched) if seeds is None else seeds
    seeds = store(seeds.groupBy("host").agg(F.max("verdict").alias("verdict")))
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    hosts = store(
        propagate_trust(extract_host_links(pages), seeds, tolerance=tolerance)
        .join(seeds, "host", "left")
        .withColumn("standing", F.coalesce("verdict", F.when(is_distrusted, BLOCK)))
        .drop("verdict")
    )
    hot_hosts = HotKeys.of(matched.groupBy("host").count(), "host")
    return hot_hosts.join(matched, hosts, "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "standing", F.lit(ALLOW)).alias("verdict"),
        *(
            F.coalesce(score, F.lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ),
    )
