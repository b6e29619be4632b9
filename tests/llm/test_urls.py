"""Test URL rule matching. All URLs and rules are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from gridtally.llm import urls
from gridtally.llm.jobs import page_verdicts
from gridtally.llm.urls import apply_url_rules
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_job_matches_sql

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "block"),
    ("b.test", "/en/", "allow"),
    ("A.b.test", "/e", "allow"),
    ("c.b.test", "/e", "block"),
    ("b.test", "/en/ads", "block"),
    ("example", None, "allow"),
    ("x.example", "/", "allow"),
    ("x.example", "/", "block"),
]


def brute_force_match_rule(host: str, path: str) -> tuple:
    normalised = [
        (rule_host.lower(), path_prefix or "", verdict)
        for rule_host, path_prefix, verdict in RULES
    ]
    matches = [
        rule
        for rule in normalised
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matches,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        default=None,
    )
    return (best[0] + best[1], best[2]) if best else (None, "allow")


@pytest.mark.parametrize(
    "prefix_digits", [8, 1], ids=["usual prefixes", "colliding prefixes"]
)
def test_longest_matching_rule_takes_precedence(
    spark, any_size, monkeypatch, prefix_digits
):
    monkeypatch.setattr(urls, "PREFIX_HEX_DIGITS", prefix_digits)
    hosts = [
        "test",
        "b.test",
        "ab.test",
        "a.b.test",
        "z.y.c.b.test",
        "contest",
        "test.org",
        "example",
        "x.example",
    ]
    url_parts = list(
        itertools.product(
            hosts, ["", "/", "/e", "/en", "/en/", "/EN/", "/en/ads.html", "/x/en/"]
        )
    )
    url_parts += url_parts[:1] * 60
    pages = make_dataframe(
        spark, "url string", [(f"https://{host}{path}",) for host, path in url_parts]
    )
    actual = apply_url_rules(pages, make_dataframe(spark, RULES_SCHEMA, RULES)).drop(
        "url"
    )
    assert_rows_equal(
        actual, [(*parts, *brute_force_match_rule(*parts)) for parts in url_parts]
    )


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    parts_by_url = {
        None: ("", ""),
        "": ("", ""),
        "b.test/en/": ("", ""),
        "HTTP://É.B.Test/en/A?q=/#f": ("É.b.test", "/en/A"),
        "://b.test?next=http://x.example/": ("b.test", ""),
        "x://b.test#/en/": ("b.test", ""),
        "x://me@b.test:80/\n": ("me@b.test:80", "/\n"),
        "file:///test/": ("", "/test/"),
        f"x://{'a.' * 20_000}test{'/en' * 20_000}": (
            f"{'a.' * 20_000}test",
            "/en" * 20_000,
        ),
    }
    conflicting_columns = {
        "page": F.lit(1),
        "digest": F.lit(None).cast("int"),
        "a.b": F.lit(2),
        "HOST": F.lit(3),
    }
    pages = make_dataframe(
        spark, "url string", [(url,) for url in parts_by_url]
    ).withColumns(conflicting_columns)
    actual = apply_url_rules(pages, make_dataframe(spark, RULES_SCHEMA, RULES))
    assert_rows_equal(
        actual,
        [
            (url, 1, None, 2, *parts, *brute_force_match_rule(*parts))
            for url, parts in parts_by_url.items()
        ],
    )


def test_handles_empty_tables(spark):
    pages = make_dataframe(spark, "url string", [("x://test/",)])
    rules = make_dataframe(spark, RULES_SCHEMA, RULES)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert_rows_equal(
        apply_url_rules(pages, rules.limit(0), default="block"),
        [("x://test/", "test", "/", None, "block")],
    )


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("tes", "t/", "block"), ("test", "/", None)]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="Not a valid rule"):
        apply_url_rules(
            make_dataframe(spark, "url string", []),
            make_dataframe(spark, RULES_SCHEMA, [rule]),
        )


def test_job_matches_reference_sql(spark, medium_data):
    assert_job_matches_sql(spark, page_verdicts, medium_data, "pages")
