"""URL rules take precedence; links propagate trust and distrust to other hosts. Hosts are synthetic."""

import numpy as np
import pytest

from lanetrace.llm import queries
from lanetrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_WORDS,
    PropagationSettings,
    UrlRule,
    filter_urls,
    host_links,
    classify_hosts,
    personalised_pagerank,
)
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, write_data_dir, with_conflicting_columns
from tests.support import make_dataframe, read_records, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
RESULT_COLUMNS = "host", "path", "rule", "verdict"

URL_CASES = {
    "https://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://bare.net": ("bare.net", "", None, ALLOW),
    "http://planet/": ("planet", "/", None, ALLOW),
    "x://É.org/fr/a://b#/c": ("É.org", "/fr/a://b", "org/fr/", ALLOW),
    "http://example.com/de/\nline": (
        "example.com",
        "/de/\nline",
        "example.com/de/",
        BLOCK,
    ),
    "http://example.com?/de/": ("example.com", "", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://free-casino.org/en/": ("free-casino.org", "/en/", None, BLOCK),
    "http://free-casino.org/fr/": ("free-casino.org", "/fr/", "org/fr/", ALLOW),
    "http://roads.org/": ("roads.org", "/", None, ALLOW),
    "http://long.net/"
    + "p" * 500_000: ("long.net", "/" + "p" * 500_000, "net/", BLOCK),
    "example.net/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        pages=(
            [(page_id, url, None) for page_id, url in enumerate(URL_CASES)],
            PAGE_SCHEMA,
        ),
    )
    report_df = queries.url_verdicts(spark, input_dir)
    actual = collect_by_id(report_df, "host", "path", "rule", "verdict", key="page_id")
    assert actual == dict(enumerate(URL_CASES.values()))


def test_url_verdicts_report_matches_brute_force(spark, data_dir):
    actual = collect_by_id(
        queries.url_verdicts(spark, data_dir), *RESULT_COLUMNS, key="page_id"
    )
    pages = read_records(data_dir, "pages")
    assert actual == brute_force.classify_urls(pages, queries.URL_RULES, BLOCKED_WORDS)
    assert {(None, ALLOW), (None, BLOCK), ("net/", BLOCK)} <= {
        row[2:] for row in actual.values()
    }


def test_uncrawled_hosts_are_used_as_seeds(spark):
    rng = np.random.default_rng(0)
    rules = queries.URL_RULES
    settings = PropagationSettings(0.3)
    hosts = [
        *(f"h{i}.org" for i in range(30)),
        "x.casino.com",
        "bad.net",
        "unknown.com",
    ]
    paths = rng.choice(["/fr/", "/en/", "/de/"], 30)
    sites = [(host + path, rng.choice(hosts, 2)) for host, path in zip(hosts, paths)]
    sites += ("farm.org/", ["x.casino.com", "bad.net"]), ("fan.org/", ["unknown.com"])
    rows = [
        {"page_id": page_id, "url": f"http://{url}", "html": make_links_html(*targets)}
        for page_id, (url, targets) in enumerate(sites)
    ]
    pages_df = make_dataframe(spark, rows, PAGE_SCHEMA)
    actual = collect_by_id(
        filter_urls(pages_df, rules, settings=settings), *RESULT_COLUMNS, key="page_id"
    )
    assert actual == brute_force.classify_urls(
        rows, rules, BLOCKED_WORDS, settings.damping
    )
    assert (actual[30][3], actual[31][3]) == (BLOCK, ALLOW)
    seeds_df = make_dataframe(
        spark, [("Unknown.com", BLOCK), (None, None)], "host string, verdict string"
    )
    assert (
        filter_urls(pages_df.where("page_id = 31"), rules, seeds=seeds_df)
        .first()
        .verdict
        == BLOCK
    )


def test_host_links_are_deduplicated_per_page(spark):
    html = (
        "<A HREF='HTTP://B.org?x'><a href=//c.org><a href='/local'><a data-href='//d.org'>"
        f"<img src='//e.org'>{make_links_html('b.org', 'a.org')}{'<a ' * 50_000}"
    )
    rows = [
        (1, "http://a.org/", html),
        (2, "http://a.org/2", make_links_html("b.org")),
        (3, None, html),
    ]
    assert collect_sorted_tuples(
        host_links(make_dataframe(spark, rows, PAGE_SCHEMA))
    ) == [
        ("a.org", "b.org", 2),
        ("a.org", "c.org", 1),
    ]


def test_personalised_pagerank_matches_closed_form_solution(spark):
    rng, damping = np.random.default_rng(1), 0.4
    weights = rng.integers(1, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    weights[[3, 7]] = 0
    restart = np.array([0.5, 0.5, *[0] * 10])
    transitions = np.array(
        [row / row.sum() if row.any() else restart for row in weights]
    )
    expected = np.linalg.solve(
        np.eye(12) - damping * transitions.T, (1 - damping) * restart
    )

    edges = [
        (str(src), str(dst), weights[src, dst]) for src, dst in zip(*weights.nonzero())
    ]
    links_df = make_dataframe(spark, edges, "source string, target string, weight long")
    seeds_df = make_dataframe(spark, [("0",), ("1",)], "host string")
    scores = dict(
        personalised_pagerank(
            links_df, seeds_df, PropagationSettings(damping)
        ).collect()
    )
    actual = np.array([scores.get(str(host), 0) for host in range(12)])
    np.testing.assert_allclose(actual / actual.sum(), expected, atol=1e-3)


def test_trust_propagates_forward_and_distrust_backward(spark, tight_limits):
    outlinks = {
        "good.org": ["press.org"],
        "press.org": ["bad.org"],
        "bad.org": ["victim.org", "good.org"],
        "farm.org": ["bad.org"],
        "feeder.org": ["farm.org"],
        "victim.org": [],
    }
    rows = [
        (None, f"http://{host}/", make_links_html(*targets))
        for host, targets in outlinks.items()
    ]
    pages_df = with_conflicting_columns(make_dataframe(spark, rows * 10, PAGE_SCHEMA))
    rules = [
        UrlRule(ALLOW, "good.org"),
        UrlRule(BLOCK, "bad.org"),
        UrlRule(ALLOW, "bad.org"),
    ]
    classified_df = filter_urls(
        pages_df, rules, settings=PropagationSettings(damping=0.5, tolerance=0.1)
    )
    blocked_hosts = {"bad.org", "farm.org", "feeder.org"}
    expected = [
        (host, BLOCK if host in blocked_hosts else ALLOW, "mine") for host in outlinks
    ]
    assert collect_sorted_tuples(classified_df, "host", "verdict", "page") == sorted(
        expected * 10
    )


def test_isolated_seeds_do_not_stop_propagation_early(spark):
    chain_edges = [(f"hop{i + 1}", f"hop{i}", 1) for i in range(10)]
    links_df = make_dataframe(
        spark, chain_edges, "source string, target string, weight long"
    )
    blocked_hosts = ["hop0", *(f"lonely{i}" for i in range(5000))]
    seeds_df = make_dataframe(
        spark, [(host, BLOCK) for host in blocked_hosts], "host string, verdict string"
    )
    classified_df = classify_hosts(links_df, seeds_df).where("host LIKE 'hop%'")
    assert collect_by_id(classified_df, "distrust", "host_verdict", key="host") == {
        f"hop{i}": (pytest.approx(0.85**i), BLOCK) for i in range(11)
    }


def test_handles_empty_input_and_rejects_invalid_damping(spark):
    assert filter_urls(make_dataframe(spark, [], PAGE_SCHEMA), [], []).count() == 0
    with pytest.raises(ValueError, match="damping"):
        PropagationSettings(damping=1)
