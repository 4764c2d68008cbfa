import numpy as np
from pyspark.sql import functions as F

from casework.llm.queries import URL_RULES, url_filter
from casework.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.support import LARGE_DATA_SETTINGS, make_df, rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"


def solve_trust_scores(
    links: dict[str, list[str]], trusted_host: str, blocked_host: str
) -> np.ndarray:
    """Compute each host's trust and distrust scores by solving the PageRank linear systems."""
    adjacency = np.array(
        [[float(target in outlinks) for target in links] for outlinks in links.values()]
    )

    def solve_page_rank(matrix: np.ndarray, seed_host: str) -> np.ndarray:
        damped_transitions = 0.85 * matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        restart_vector = [0.15 * (host == seed_host) for host in links]
        return np.linalg.solve(
            np.eye(len(links)) - damped_transitions.T, restart_vector
        )

    return np.array(
        [
            solve_page_rank(adjacency, trusted_host),
            solve_page_rank(adjacency.T, blocked_host),
        ]
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x=/y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/19#top",
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://Éa.org?q=/es/", "Éa.org", "", None, ALLOW),
        (
            "http://b.com/DE/http://c.com/de/",
            "b.com",
            "/DE/http://c.com/de/",
            None,
            ALLOW,
        ),
        ("x://c.com/de/\nmore", "c.com", "/de/\nmore", "com/de/", BLOCK),
        ("http://d.com:80/de/", "d.com:80", "/de/", None, ALLOW),
        (
            "http://e.com/fr/" + "a" * 100_000,
            "e.com",
            "/fr/" + "a" * 100_000,
            "com/fr/",
            ALLOW,
        ),
        ("file:///de/", "", "/de/", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    records = [(page_id, url, None) for page_id, (url, *_) in enumerate(cases)]
    records += [records[0], (1, None, "<a " * 50_000), (None, "http://c.com/fr/", "")]
    pages_df = make_df(spark, PAGES_SCHEMA, records).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    result_df = filter_urls(pages_df, URL_RULES, tolerance=10)
    assert rows(result_df, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *expected) for page_id, (_, *expected) in enumerate(cases)
    ]


def test_trust_propagates_forward_and_distrust_backward_along_links(spark):
    links = {
        "good": ["friend", "mixed"],
        "friend": ["good", "far"],
        "far": [],
        "bad": ["victim"],
        "victim": [],
        "farm": ["bad"],
        "feeder": ["farm"],
        "mixed": ["bad", "good"],
        "alone": [],
    }
    hosts = list(links)

    def build_html(host: str) -> str:
        anchor_template = (
            "<A class=x HREF='https://{0}.TEST/p'>x</A> <a href=//{0}.test>y</a>"
        )
        return '<a href="/own">z</a>' + "".join(
            map(anchor_template.format, [host, *links[host]])
        )

    records = [
        (page_id, f"http://{host}.test/", build_html(host))
        for page_id, host in enumerate(hosts)
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = filter_urls(
            make_df(spark, PAGES_SCHEMA, records), rules, tolerance=0.01
        )
        _, verdicts, trust, distrust = zip(
            *rows(result_df, "page_id", "verdict", "trust", "distrust")
        )
    assert (
        np.abs(
            np.array([trust, distrust]) - solve_trust_scores(links, "good", "bad")
        ).sum()
        <= 0.01
    )
    blocked_hosts = [
        host for host, verdict in zip(hosts, verdicts, strict=True) if verdict == BLOCK
    ]
    assert blocked_hosts == ["bad", "farm", "feeder"]


def test_blocks_site_with_mostly_blocked_hosts_but_not_with_only_one(spark):
    urls = [f"http://{subdomain}.spam.test/ads/" for subdomain in "abcd"] + [
        "http://a.fair.test/ads/"
    ]
    urls += ["http://new.spam.test/", "http://new.fair.test/"]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, url, "") for page_id, url in enumerate(urls)]
    )
    unmatched_df = filter_urls(pages_df, [UrlRule(BLOCK, "test", "/ads/")]).filter(
        "rule is null"
    )
    assert rows(unmatched_df, "host", "verdict") == [
        ("new.fair.test", ALLOW),
        ("new.spam.test", BLOCK),
    ]


def test_report_matches_dense_solution_on_30_host_chain(spark, tmp_path):
    hosts = ["good.org", *(f"hop{n}.net" for n in range(28)), "bad.com"]
    links = {host: hosts[i + 1 : i + 2] for i, host in enumerate(hosts)}
    links["hop1.net"].append("hop0.net")
    records = [
        (
            page_id,
            f"http://{host}/de/",
            "".join(f'<a href="//{target}/">x</a>' for target in links[host]),
        )
        for page_id, host in enumerate(hosts)
    ]
    make_df(spark, PAGES_SCHEMA, records).write.parquet(str(tmp_path / "pages.parquet"))
    _, *scores = zip(
        *rows(url_filter(spark, str(tmp_path)), "page_id", "trust", "distrust")
    )
    expected = solve_trust_scores(links, "good.org", "bad.com")
    assert expected.min() > 1e-4
    assert np.abs(np.array(scores) - expected).sum() <= 1e-6
