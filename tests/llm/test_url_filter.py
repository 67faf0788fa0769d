"""URL rule edge cases, and trust propagation checked against a linear solve. Hosts are fictional."""

import random

import numpy as np
import pytest

from reelrank.llm import page_rank
from reelrank.llm.queries import URL_RULES, url_verdicts
from reelrank.llm.url_filter import (
    UrlRule,
    filter_urls,
    extract_host_links,
    match_rules,
    propagate_trust,
)
from reelrank.sources.tables import write_table
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
SEED_SCHEMA = "host string, verdict string"


def make_anchor_tags(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://WWW.Example.ORG/es/a?x=/",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://example.org?to=/es/", "example.org", "", None, None),
        ("http://É.net/http://a.com/fr/", "É.net", "/http://a.com/fr/", None, None),
        ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
        ("a.com/fr/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = create_df(spark, "url string", [case[:1] for case in cases])
    assert collect_sorted_rows(match_rules(urls_df, URL_RULES)) == sort_rows(cases)
    tied_df = match_rules(urls_df, [UrlRule("allow", "com"), UrlRule("block", "com")])
    assert collect_sorted_rows(tied_df.filter("rule is not null"), "verdict") == [
        ("block",)
    ]
    with pytest.raises(ValueError, match="verdict"):
        match_rules(urls_df, [UrlRule("maybe", "com")])


def test_extracts_edges_from_anchors_and_parent_domains(spark):
    html = """<A class=x HREF = 'HTTP://B.net?q'> <a href=//c.net>
              <a href="/own"> <img src="//d.net">
              <a data-href="//e.net"> <a href="http://www.a.net/self">"""
    unclosed_tags = "<a " * 100_000
    rows = [
        (1, "http://www.a.net/", unclosed_tags + html),
        (2, None, html),
        (3, "x://z.net", None),
    ]
    assert collect_sorted_rows(
        extract_host_links(create_df(spark, PAGE_SCHEMA, rows * 2))
    ) == [
        ("a.net", "www.a.net"),
        ("www.a.net", "a.net"),
        ("www.a.net", "b.net"),
        ("www.a.net", "c.net"),
    ]


@pytest.mark.parametrize(
    ("block_edges", "damping"), [(page_rank.BLOCK_EDGES, 0.85), (25, 0.1)]
)
def test_scores_match_linear_solve(spark, salted, monkeypatch, block_edges, damping):
    monkeypatch.setattr(page_rank, "BLOCK_EDGES", block_edges)
    rng, num_hosts = random.Random(0), 80
    edges = {
        (rng.randrange(40), rng.choice([0, rng.randrange(40)])) for _ in range(150)
    }
    edges |= {(1, 40), *((host, host + 1) for host in range(40, 79))}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*edges)] = 1

    def solve_scores(links: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition = damping * links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        return np.linalg.inv(np.eye(num_hosts) - transition)[seeds].sum(axis=0)

    links_df = create_df(
        spark, "host string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    seeds_df = create_df(
        spark, SEED_SCHEMA, [("1", "allow"), ("2", "allow"), ("0", "block")]
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in propagate_trust(links_df, seeds_df, damping, 5e-9).collect():
        actual[int(host)] = scores
    np.testing.assert_allclose(
        actual.T,
        [solve_scores(adjacency, [1, 2]), solve_scores(adjacency.T, [0])],
        atol=1e-8,
    )


def test_host_linking_to_spam_is_blocked_unless_trusted(spark, salted):
    page_verdicts = {
        ("http://library.org/", make_anchor_tags("review.net")): "allow",
        ("http://review.net/", make_anchor_tags("cheap-pills.net")): "allow",
        ("http://doorway.com/", make_anchor_tags("big-casino.net")): "block",
        ("http://doorway.com/fr/", None): "allow",
        ("http://big-casino.net/", make_anchor_tags("victim.net")): "block",
        ("http://cheap-pills.net/", ""): "block",
        ("http://victim.net/", None): "allow",
        ("http://downloads.net/", None): "allow",
        (None, make_anchor_tags("big-casino.net")): "allow",
    }
    rows = [(page_id or None, *page) for page_id, page in enumerate(page_verdicts)]
    verdicts_df = filter_urls(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows * 2)), URL_RULES
    )
    expected = [(row[0], verdict) for row, verdict in zip(rows, page_verdicts.values())]
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == sort_rows(
        expected * 2
    )


def test_query_blocks_hosts_based_on_links_alone(spark, tmp_path):
    """Distrust propagates from the rule-blocked shops, blocking hosts up to 12 hops upstream."""
    shops = [f"shop{n}.com" for n in range(6)]
    pages = [(f"http://{shop}/de/", None) for shop in shops] + [
        ("x://far1.net/", make_anchor_tags(*shops))
    ]
    pages += [
        (f"http://far{n + 1}.net/", make_anchor_tags(f"far{n}.net"))
        for n in range(1, 15)
    ]
    write_table(
        create_df(spark, PAGE_SCHEMA, [(0, *page) for page in pages]), tmp_path, "pages"
    )
    verdicts_df = url_verdicts(spark, tmp_path).filter("rule is null")
    expected = [(f"far{n}.net", "block" if n <= 12 else "allow") for n in range(1, 16)]
    assert collect_sorted_rows(verdicts_df, "host", "verdict") == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(create_df(spark, PAGE_SCHEMA, []), URL_RULES).collect() == []
