"""Test indexed URL rule matching against brute-force evaluation of every rule. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from chubasco.llm import queries, sql
from chubasco.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, index_rules, classify_urls
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import assert_matches_corpus_sql, with_clashing_columns

RULES = [
    *queries.URL_RULES,
    ("ads*.org", "/", BLOCK),
    ("*", "/*/a+b(", BLOCK),
    ("*", "*s.ht*", BLOCK),
    ("ORG", "/en", ALLOW),
    ("org", "/en", BLOCK),
    ("a.net", None, ALLOW),
    (None, "/", BLOCK),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "a://example.com",
    "a://É.COM/é?b://x",
    "x://net/es/\n",
    "x:///s.htm",
]


def _brute_force_match_rules(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )

    def wildcard_to_regex(pattern: str) -> str:
        return ".*".join(map(re.escape, pattern.split("*")))

    valid_rules = [
        (site.lower(), prefix or "", verdict)
        for site, prefix, verdict in rules
        if site is not None
    ]
    matching_rules = [
        (len(site + prefix), verdict == BLOCK, site + prefix, verdict)
        for site, prefix, verdict in valid_rules
        if re.fullmatch(rf"(.*\.)?{wildcard_to_regex(site)}", host, re.S)
        and re.match(wildcard_to_regex(prefix), path, re.S)
    ]
    return (
        host,
        path,
        *(
            max(matching_rules)[2:]
            if matching_rules
            else (None, ALLOW if host else BLOCK)
        ),
    )


@pytest.mark.parametrize("rules", [RULES, []])
def test_verdicts_match_brute_force(spark, rules):
    rng = random.Random(8)
    url_parts = (
        ["http://", "HTTPS://WWW.", "x://my-", "x://ads.", "x://a.", "x://u@"],
        [
            "example.com",
            "example.com:80",
            "examplexcom",
            "net",
            "planet",
            "b.org",
            "com.org",
        ],
        [
            "/",
            "/en/",
            "/EN/",
            "/english",
            "/es/",
            "/fr/a+b(",
            "/x/news.html",
            "?/en/",
            "#/es/",
        ],
    )
    urls = [
        "".join(map(rng.choice, url_parts)) for _ in range(1500)
    ] + EDGE_CASE_URLS * 2
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, zip(urls), "url string"),
        "address",
        "winner",
        "host",
    )
    classified_df = classify_urls(
        pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA)
    )
    assert_rows(
        classified_df,
        [
            (url, "address", "winner", *_brute_force_match_rules(url, rules))
            for url in urls
        ],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = create_small_dataframe(
        spark, zip(["", "com"] * 9 + ["en"] * 5 + ["shop"]), "token string"
    )
    rules = [
        ("shop.com", "/en/", BLOCK),
        ("com", "/en/rare", BLOCK),
        ("*", "/rare", BLOCK),
    ]
    index_df = index_rules(create_small_dataframe(spark, rules, RULE_SCHEMA), tokens_df)
    assert_rows(
        index_df.select("rule", "token"),
        [("shop.com/en/", "shop"), ("com/en/rare", "en"), ("*/rare", "")],
    )


def test_handles_empty_input(spark):
    assert classify_urls(
        create_small_dataframe(spark, [], "url string"),
        create_small_dataframe(spark, RULES, RULE_SCHEMA),
    ).isEmpty()


def test_query_matches_sql(spark, medium_dir):
    assert_matches_corpus_sql(
        queries.url_verdicts(spark, medium_dir), medium_dir, sql.URL_VERDICTS
    )
