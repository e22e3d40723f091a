"""Tests that sweep-based URL matching selects the same rule as a brute-force search."""

import re
from random import Random

from tests.llm.corpus import sort_rows, table, collect_sorted, with_conflicting_columns
from tillstream.llm import url_filter
from tillstream.llm.queries import URL_RULES
from tillstream.llm.url_filter import apply_url_rules, create_rule_table

COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def make_pages_df(spark, urls):
    rows = [(i % 50, url, "stale") for i, url in enumerate(urls)]
    return with_conflicting_columns(
        table(spark, "page_id long, url string, verdict string", rows)
    )


def brute_force_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_parses_and_classifies_edge_case_urls(spark):
    # Fake URLs for testing only.
    expected = {
        "HTTP://M.Example.NET/en/a?b#c": (
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.network/": ("example.network", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a://É.org/fr/\nx://b": ("É.org", "/fr/\nx://b", "org/fr/", "allow"),
        "://net/" + "x" * 100_000: ("net", "/" + "x" * 100_000, "net/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = apply_url_rules(
        make_pages_df(spark, expected), create_rule_table(spark, URL_RULES)
    )
    assert {
        row.url: row[1:] for row in result_df.select("url", *COLUMNS[1:]).collect()
    } == expected


def test_nested_rules_match_brute_force_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "tasks_for", lambda *_: 11)
    rng = Random(5)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "😀"], k=rng.randint(1, 3)))

    def make_path(max_segments):
        segments = ["/", "/x", "/xy", "/\U0010ffff"]
        return "".join(rng.choices(segments, k=rng.randint(0, max_segments)))

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path(3)) for _ in range(150)
    ]
    urls = [f"http://{make_host()}{make_path(4)}" for _ in range(900)] + [
        "http://b.a/x"
    ] * 450
    invalid_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "", "")]
    result_df = apply_url_rules(
        make_pages_df(spark, urls), create_rule_table(spark, rules + invalid_rules)
    )
    expected = (
        (i % 50, *brute_force_verdict(url, rules)) for i, url in enumerate(urls)
    )
    assert collect_sorted(result_df.select(COLUMNS)) == sort_rows(expected)


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        make_pages_df(spark, ["http://a.net/"]),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_sorted(result_df.select("rule", "verdict", "key")) == [
        (None, "block", "clash")
    ]
