"""Tests for URL filtering against a brute-force reference that checks every rule on every URL."""

import random

import pytest

from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, make_df, run_sql, values
from wanderscore.llm import sql
from wanderscore.llm.prefix_join import with_matching_prefixes
from wanderscore.llm.queries import URL_RULES, url_verdicts
from wanderscore.llm.url_filter import apply_url_rules


def run_url_filter(spark, pages: list[tuple], rules, **options):
    return apply_url_rules(
        with_conflicting_columns(make_df(spark, "page_id long, url string", pages)),
        make_df(spark, "verdict string, host string, path string", list(rules)),
        **options,
    )


def test_verdicts_match_sql_on_sample_pages(spark, medium_data):
    assert_same_rows(
        url_verdicts(spark, medium_data), run_sql(medium_data, sql.URL_VERDICTS)
    )


def test_handles_edge_case_urls(spark):
    long_path = "/de/" + "x" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://A.Example.ORG/es/#x": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/19?a": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/\n😀?u=http://a.org/": ("É.com", "/de/\n😀", "com/de/", "block"),
        f"://com{long_path}": ("com", long_path, "com/de/", "block"),
    }
    pages = [*enumerate(expected), (None, None), (None, None)]
    actual = values(
        run_url_filter(spark, pages, URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [
        (page_id, *expected[url]) for page_id, url in pages[-2:] + pages[:-2]
    ]


def test_deeply_nested_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(4)

    def generate_host_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("ab/😀", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path(3)) for _ in range(250)
    ]
    host_paths = [generate_host_path(4) for _ in range(1500)] + [("a.b", "/ab")] * 700

    def match_rule(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for verdict, rule_host, rule_path in [*rules, ("allow", "a.a", "")]
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
        return rule, verdict

    pages = [(n, f"https://{host}{path}") for n, (host, path) in enumerate(host_paths)]
    edge_case_rules = [
        ("allow", "A.a", None),
        (None, "a", "/"),
        ("block", None, "/"),
        rules[0],
    ]
    result_df = run_url_filter(spark, pages, rules + edge_case_rules, default="block")
    assert values(result_df, "page_id", "rule", "verdict") == [
        (n, *match_rule(*host_path)) for n, host_path in enumerate(host_paths)
    ]


def test_stack_lists_matching_prefixes_shortest_first(spark):
    keys_df = make_df(
        spark, "key binary", [(b"",), (b"ab",), (b"abcd",), (b"ad",), (b"b",)]
    )
    prefixes_df = make_df(
        spark, "prefix string", [("a",), ("abc",), ("ab",), ("ac",), ("a",)]
    )
    result_df = with_matching_prefixes(keys_df, prefixes_df)
    stacks = [stack for _, stack in values(result_df, "key", "stack")]
    assert stacks == [[], ["a", "ab"], ["a", "ab", "abc"], ["a"], []]
    assert_native_plan(result_df)


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    assert values(run_url_filter(spark, [(1, "http://a/")], []), "verdict") == ["allow"]
    with pytest.raises(Exception, match="unknown verdict deny"):
        run_url_filter(spark, [], [("deny", "a", "/")])
