"""Test URL rules on hand-computed cases and host reputation on a known prior. URLs are synthetic."""

from urllib.parse import urlsplit

import numpy as np
import pytest

from tests.llm.support import with_clashing_columns
from tests.support import (
    as_if_huge,
    to_multiset,
    collect_tuples,
    get_executed_plan,
    stored_rows,
)
from wreckon.llm import host_reputation, url_filter
from wreckon.operators.frames import create_literal_df


def run_url_filter(spark, pages, label_rows=(), rules=url_filter.RULES, **options):
    return url_filter.classify_urls(
        with_clashing_columns(
            create_literal_df(spark, pages, "page_id long, url string")
        ),
        with_clashing_columns(
            create_literal_df(spark, label_rows, "url string, bad boolean")
        ),
        rules,
        **options,
    )


def labels(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [
        (f"http://{host}/", is_bad)
        for is_bad in [True] * bad_count + [False] * good_count
    ]


def test_parses_host_and_path_and_matches_longest_rule(spark):
    long_path = "/de/" + "x" * 500_000
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?b",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#/es/",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        (f"http://com{long_path}", "com", long_path, "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result = run_url_filter(spark, [(n, case[0]) for n, case in rows]).drop(
        "bad_rate", "bad_rate_bound"
    )
    assert to_multiset(result) == to_multiset((n, *case[1:]) for n, case in rows)


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    result = run_url_filter(
        spark, [(1, "http://a.org/xy")], rules={"org/xy": "allow", "a.org/": "block"}
    )
    assert collect_tuples(result.select("rule", "verdict")) == [("a.org/", "block")]


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    label_rows = labels("huge.good0.net", 900, 100) + labels("unlucky.good1.net", 1, 0)
    label_rows += [(None, True), ("http://a.good2.net/", None)]
    for host_index in range(12):
        label_rows += labels(f"s{host_index}.spam.net", 19, 1)
        for domain_index in range(5):
            label_rows += labels(
                f"s{host_index}.good{domain_index}.net", host_index % 3, 20
            )
    expected = {
        "huge.good0.net": "block",
        "user@huge.good0.net:8080": "block",
        "new.good0.net": "allow",
        "unlucky.good1.net": "allow",
        "s1.spam.net": "block",
        "excused.spam.net": "allow",
        "unheard.of": "allow",
    }
    pages = [
        (1, f"http://{host}/")
        for host in [*expected, "new.spam.net"] + ["unheard.of"] * 30
    ]
    with as_if_huge(spark):
        rows = run_url_filter(
            spark, pages, label_rows, {"excused.spam.net/": "allow"}
        ).collect()
    row_by_host = {row.host: row for row in rows}
    assert len(rows) == len(pages)
    assert {host: row_by_host[host].verdict for host in expected} == expected
    assert (
        row_by_host["new.spam.net"].bad_rate
        > 0.8
        > 0.3
        > row_by_host["new.good0.net"].bad_rate
    )
    assert all(0 <= row.bad_rate_bound <= row.bad_rate for row in rows)


def test_prior_strength_and_lower_bound_coverage_on_simulated_domain(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{n}.site.co.uk": rate for n, rate in enumerate(rng.beta(6, 14, 500))
    }
    label_rows = [
        (h, bool(x < rate)) for h, rate in true_rates.items() for x in rng.random(40)
    ]
    reputation = host_reputation.fit(
        create_literal_df(spark, label_rows, "host string, bad boolean")
    )
    assert reputation.levels[-1].prior_pages == pytest.approx(20, rel=0.25)
    domains = reputation.levels[1].counts.select("suffix", "domain")
    assert collect_tuples(domains) == [("co.uk", "site.co.uk")]
    hosts = create_literal_df(spark, zip(true_rates), "host string")
    posterior = host_reputation.with_posterior(hosts, reputation, 1.645).collect()
    assert (
        0.92
        < np.mean([row.bad_rate_bound <= true_rates[row.host] for row in posterior])
        < 0.98
    )


def test_hosts_under_custom_suffix_use_registrable_domain_prior(spark):
    label_rows = []
    for host_index in range(8):
        label_rows += labels(f"s{host_index}.spam.blogs.net", 19, 1)
        label_rows += labels(f"s{host_index}.good.blogs.net", 1, 19)
    pages = [(1, "http://new.spam.blogs.net/"), (2, "http://new.good.blogs.net/")]
    result = run_url_filter(spark, pages, label_rows, long_suffixes=["blogs.net"])
    assert to_multiset(result.select("page_id", "verdict")) == to_multiset(
        [(1, "block"), (2, "allow")]
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], rules={}).count() == 0


def test_sample_pages_are_classified_without_python_udfs(spark, medium_dir):
    result = url_filter.url_verdicts(spark, medium_dir)
    pages = stored_rows(medium_dir, "pages")
    expected = [(row["page_id"], *urlsplit(row["url"])[1:3]) for row in pages]
    assert to_multiset(result.select("page_id", "host", "path")) == to_multiset(
        expected
    )
    assert result.where("bad_rate BETWEEN 0.01 AND 0.9").count() == len(pages)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )
