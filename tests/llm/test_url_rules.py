"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import itertools
import re

from gavel.llm.queries import url_verdicts
from gavel.llm.sql import URL_VERDICTS
from gavel.llm.url_rules import index_rules, apply_url_rules, create_rules_df
from gavel.sources.scratch import Scratch
from gavel.sources.tables import create_small_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import sort_rows, with_conflicting_columns, write_tables
from tests.rows import read_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.EXAMPLE.ORG/ES/",
    "http://notexample.org/es/1",
    "http://example.org/en/19?next=http://a.com/de/",
    "x?y=://a.com/de/#/fr/",
    "http://example.org:80/es/",
    "http://ÉXAMPLE.\ncom.com/de/\n",
    "http://casino.spam.example.net",
    "http://occasion-roads.example.net/casino",
    "http://casino.example.com/fr/",
    "http://" + "a." * 3000 + "com/de/" + "b/" * 50_000,
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string")
    )


def matches_pattern(pattern: str, host: str, path: str) -> bool:
    def to_regex(part: str) -> str:
        boundary = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
        return "".join(
            {"*": ".*", "^": boundary}.get(char, re.escape(char)) for char in part
        )

    host_pattern, slash, path_pattern = pattern.partition("/")
    labels = host.split(".")
    domains = (".".join(labels[n:]) for n in range(len(labels)))
    host_matches = any(
        re.fullmatch(to_regex(host_pattern.lower()), domain) for domain in domains
    )
    return host_matches and bool(re.match(to_regex(slash + path_pattern), path))


def test_url_verdicts_match_reference_sql(spark, small_dir, tmp_path):
    urls = [*EDGE_CASE_URLS, *(row["url"] for row in read_rows(small_dir, "pages"))]
    data_dir = write_tables(tmp_path, pages=create_pages_df(spark, enumerate(urls)))
    assert_matches_sql(url_verdicts(spark, data_dir), URL_VERDICTS, data_dir)


def test_indexed_rule_lookup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("gavel.operators.joins._MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("gavel.operators.joins._ROWS_PER_SALT", 10)
    hosts = [
        "a.test",
        "b.a.test",
        "ba.test",
        "ad-s.test",
        "bad.invalid",
        "a+b.invalid",
        "test",
    ]
    paths = ["", "/", "/ad/1", "/ads", "/x/ad", "/X/(1).gif", "/x/1xgif"]
    host_patterns = ["A.test", "*a.test", "*^ad^*", "b*", "a+b.invalid", "test"]
    path_patterns = ["", "/ad", "/ad^", "/*.gif", "/*/ad", "/X/(1)"]
    patterns = map("".join, itertools.product(host_patterns, path_patterns))
    rules = [
        (("allow", "block")[n % 2], pattern, n % 3)
        for n, pattern in enumerate(patterns)
    ]
    rules += [("block", "test", 0), rules[0]]
    url_parts = list(itertools.product(hosts, paths))

    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (priority, len(x), action, x)
            for action, x, priority in rules
            if matches_pattern(x, host, path)
        ]
        priority, _, action, pattern = max(matches, default=(None, 0, "review", None))
        expected.append((page_id, host, path, pattern, priority, action))
    pages_df = create_pages_df(
        spark, enumerate(f"https://{host}{path}?ad" for host, path in url_parts)
    )
    assert sort_rows(
        apply_url_rules(pages_df, create_rules_df(spark, rules), "review")
    ) == sort_rows(expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = create_small_df(
        spark, zip(["", "", "", "test", "test", "shop"]), "token string"
    )
    token_by_pattern = {
        "shop.test": "shop",
        "shop.test/cart/x": "cart",
        "test/x": "test",
        "sh*p": "",
    }
    with Scratch(spark, "test") as scratch:
        rules_df = create_rules_df(
            spark, [("block", pattern, 0) for pattern in token_by_pattern]
        )
        assert (
            dict(
                index_rules(rules_df, tokens_df, scratch)["pattern", "token"].collect()
            )
            == token_by_pattern
        )


def test_handles_nulls_and_empty_input_in_pages_and_rules(spark):
    pages_df = create_pages_df(
        spark, [(None, "x://a.test/"), (None, "x://a.test/"), (None, None)]
    )
    rules_df = create_rules_df(
        spark, [("block", "a.test", None), (None, "test", 5), ("allow", None, 5)]
    )
    assert sort_rows(apply_url_rules(pages_df, rules_df).select("verdict")) == [
        ("allow",),
        *[("block",)] * 2,
    ]
    assert (
        sort_rows(
            apply_url_rules(pages_df, create_rules_df(spark, [])).select("verdict")
        )
        == [("allow",)] * 3
    )
    assert apply_url_rules(create_pages_df(spark, []), rules_df).collect() == []
