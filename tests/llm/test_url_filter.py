"""Test URL rules and host reputation on a synthetic web graph."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from txnwatch.llm.tables import PAGES
from txnwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    ReputationSettings,
    apply_rules,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    build_rule_table,
)

RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def build_anchor_tags(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "ftp://A.Example.NET/en/x?u=://b.org/fr/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://net/#/": ("net", "/", "net/"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/"),
        "http://example.com/de": ("example.com", "/de", None),
        "example.net/": ("", "", None),
        None: ("", "", None),
    }
    result_df = apply_rules(
        table(spark, PAGES, enumerate(cases)), build_rule_table(spark, RULES)
    )
    expected = [(n, *case, RULES.get(case[2])) for n, case in enumerate(cases.values())]
    assert_same_rows(result_df, expected)


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = """<A class=x HREF='//B.org?q'><a href=/home><a href="http://a.org/"><img src="//c.org">
        <a data-href="//d.org" href=https://e.org><a href="mailto:x@f.org">"""
    links_df = extract_host_links(
        table(spark, PAGES, [(0, "http://a.org/", html * 2), (1, None, html)])
    )
    assert_same_rows(links_df, [("a.org", "b.org"), ("a.org", "e.org")])


def test_trust_and_distrust_scores_match_power_iteration(spark):
    rng = random.Random(1)
    num_hosts = 30
    settings = ReputationSettings(steps=6)
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    }
    links_df = spark.createDataFrame(
        [(str(src), str(dst)) for src, dst in edges], ["host", "target"]
    )
    seeds = {"1": ALLOW, "2": ALLOW, "0": BLOCK}
    seeds_df = spark.createDataFrame(list(seeds.items()), "host string, verdict string")
    reputation_by_host = collect_by_id(
        compute_host_reputation(links_df, seeds_df, settings)
    )

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for col_index, verdict, matrix in ((1, ALLOW, adjacency), (2, BLOCK, adjacency.T)):
        scores = restart = 0.15 * np.array(
            [seeds.get(str(n)) == verdict for n in range(num_hosts)]
        )
        for _ in range(settings.steps):
            scores = (
                restart + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        actual = [
            reputation_by_host.get(str(n), (n, 0, 0))[col_index]
            for n in range(num_hosts)
        ]
        assert actual == pytest.approx(scores, abs=1e-8)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    pages = [
        (0, "http://spam.net/", build_anchor_tags("victim.org")),
        (1, "http://example.net/en/", build_anchor_tags("news.org")),
        (2, "http://doorway.org/", "filler " * 200_000 + build_anchor_tags("spam.net")),
        *[(3, "http://feeder.org/", build_anchor_tags("doorway.org"))] * 2,
        (4, "http://feeder.org/fr/", None),
        (5, "http://news.org/", build_anchor_tags("spam.net")),
        (6, "http://victim.org/", ""),
        (7, "http://promoter.org/", build_anchor_tags("never-crawled.net")),
        (None, None, build_anchor_tags("spam.net")),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES, pages))
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, RULES), ReputationSettings(steps=4)
    )
    expected = [
        (page[0], BLOCK if page[0] in (0, 2, 3, 7) else ALLOW) for page in pages
    ]
    assert_same_rows(classified_df.select("page_id", "verdict"), expected)


def count_verdicts_by_domain(spark, link_graph: dict[str, list[str]], steps: int):
    """Count pages by (domain, verdict), given a mapping from each page to the hosts it links to."""
    pages = [
        (n, f"http://{page}", build_anchor_tags(*hosts))
        for n, (page, hosts) in enumerate(link_graph.items())
    ]
    settings = ReputationSettings(steps=steps)
    classified_df = classify_urls(
        table(spark, PAGES, pages), build_rule_table(spark, RULES), settings
    )
    return Counter(
        (".".join(row.host.split(".")[-2:]), row.verdict)
        for row in classified_df.collect()
    )


@pytest.mark.parametrize("size", [10, 10_000])
def test_verdict_is_independent_of_link_farm_size(spark, size):
    news_hosts = [f"{n}.news.org" for n in range(size)]
    link_graph = {
        "example.net/en/": ["directory.org", *news_hosts],
        "directory.org/": ["0.farm.org", *(f"{n}.shop.org" for n in range(99))],
        "doorway.org/": ["spam.net"],
        **{f"{host}/": ["spam.net"] for host in news_hosts},
        **{f"{n}.farm.org/": ["spam.net"] for n in range(size)},
        **{f"{n}.feeder.org/": [f"{n}.farm.org"] for n in range(size)},
        **{f"{n}.hidden.org/": ["doorway.org"] for n in range(size)},
    }
    assert count_verdicts_by_domain(spark, link_graph, steps=3) == {
        ("example.net", ALLOW): 1,
        ("directory.org", ALLOW): 1,
        ("doorway.org", BLOCK): 1,
        ("news.org", ALLOW): size,
        **{
            (domain, BLOCK): size for domain in ("farm.org", "feeder.org", "hidden.org")
        },
    }


def test_distrust_split_at_every_hop_does_not_round_to_zero(spark):
    link_graph = {
        f"{n}.{tier}.farm.org/": [f"0.{tier - 1}.farm.org" if tier else "spam.net"]
        for tier in range(4)
        for n in range(1_000)
    }
    assert count_verdicts_by_domain(spark, link_graph, steps=4) == {
        ("farm.org", BLOCK): 4_000
    }


def test_handles_empty_pages_and_empty_rules(spark):
    settings = ReputationSettings(steps=1)
    assert (
        classify_urls(
            table(spark, PAGES, []), build_rule_table(spark, RULES), settings
        ).collect()
        == []
    )
    pages_df = table(spark, PAGES, [(0, "http://a.net/")])
    classified_df = classify_urls(pages_df, build_rule_table(spark, {}), settings)
    assert classified_df.collect() == [(0, "a.net", "/", None, ALLOW, 0.0, 0.0)]
