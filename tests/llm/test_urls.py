import random
from collections import Counter

import pytest

from saltveil.llm.queries import URL_RULES, classify_page_urls
from saltveil.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_links,
    host_reputation,
    classify_urls,
)
from saltveil.plans.frames import literal_frame
from tests.llm.corpus import sample_rows
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_data_folder,
    settings,
)

PAGES_SCHEMA = "url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"
# All URLs are synthetic.
URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://Ä.org/fr/\nx://y.net/", "Ä.org", "/fr/\nx://y.net/", "org/fr/", "allow"),
    ("http://big-casino.test/", "big-casino.test", "/", None, "block"),
    ("http://spamalot.test/", "spamalot.test", "/", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def build_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = literal_frame(
        spark, [(url, None) for url, *_ in URL_RULE_CASES * 2], PAGES_SCHEMA
    )
    assert_rows_equal(
        classify_urls(pages_df, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        URL_RULE_CASES * 2,
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "a.test")]
    assert (
        classify_urls(
            literal_frame(spark, [("http://a.test/", "")], PAGES_SCHEMA), rules
        )
        .first()
        .verdict
        == BLOCK
    )


def test_host_links_returns_distinct_cross_host_links(spark):
    html = (
        build_links_html("B.test", "b.test", "a.test")
        + "<A HREF=//c.test>c</A><a href='/own'><img src='http://d.test/'>"
    )
    pages_df = literal_frame(
        spark, [("http://a.test/", html)] * 2 + [(None, html)], PAGES_SCHEMA
    )
    assert_rows_equal(
        host_links(pages_df), [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_distrust_propagates_to_linking_hosts_unless_offset_by_trust(spark):
    outlinks = dict(
        farm=["bad"],
        feeder=["farm"],
        bad=["victim"],
        victim=[],
        news=["worse"],
        portal=["news"],
    )
    pages_df = literal_frame(
        spark,
        [
            (f"http://{host}/", build_links_html(*targets))
            for host, targets in outlinks.items()
        ],
        PAGES_SCHEMA,
    )
    seeds_df = literal_frame(
        spark,
        [("bad", None, 1.0), ("worse", 0.0, 1.0), ("portal", 1.0, 0.0)],
        SEEDS_SCHEMA,
    )
    blocked_df = classify_urls(pages_df, [], seeds=seeds_df).filter("verdict = 'block'")
    assert {row.host for row in blocked_df.collect()} == {"bad", "farm", "feeder"}


def test_scores_match_power_iteration_on_graph_with_hub_and_cycles(spark):
    rng = random.Random(0)
    edges = {(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(500)}
    edges |= {("0", str(host)) for host in range(300)}
    seeds = [("0", 1.0, 0.0), ("7", 0.5, 1.0)]
    with settings(spark, NO_BROADCAST_CONF):
        links_df = literal_frame(spark, edges, "source string, target string")
        scores = host_reputation(
            links_df, literal_frame(spark, seeds, SEEDS_SCHEMA), steps=3
        ).collect()

    for score_index, directed_edges in (
        (1, edges),
        (2, {(dst, src) for src, dst in edges}),
    ):
        seed_scores = Counter({seed[0]: seed[score_index] for seed in seeds})
        out_degree = Counter(src for src, _ in directed_edges)
        expected = seed_scores
        for _ in range(3):
            expected, previous_scores = seed_scores.copy(), expected
            for src, dst in directed_edges:
                expected[dst] += 0.85 * previous_scores[src] / out_degree[src]
        assert {
            row.host: row[score_index] for row in scores if row[score_index]
        } == pytest.approx(dict(+expected))


def test_scores_converge_on_cycle_and_block_borderline_host(spark):
    pages_df = literal_frame(
        spark,
        [("http://a/", build_links_html("b")), ("http://b/", build_links_html("a"))],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, [], seeds=literal_frame(spark, [("a", 0.0, 0.14)], SEEDS_SCHEMA)
    )
    row = classified_df.filter("host = 'a'").first()
    assert (row.distrust, row.verdict) == (
        pytest.approx(0.14 / (1 - 0.85**2), abs=1e-6),
        BLOCK,
    )


def test_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError):
        classify_urls(literal_frame(spark, [], PAGES_SCHEMA), [], damping=1.0)


def test_classifies_every_sample_page(spark):
    folder = get_data_folder("sf0.01")
    verdicts = classify_page_urls(spark, folder).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        page["page_id"] for page in sample_rows(folder, "pages")
    )
    rule_verdicts = {(rule.name, rule.verdict) for rule in URL_RULES}
    assert {(row.rule, row.verdict) for row in verdicts} == rule_verdicts | {
        (None, ALLOW),
        (None, BLOCK),
    }
