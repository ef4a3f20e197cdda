"""Test the glob automaton against regular expressions, and URL rules against known results."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.globs import GlobSet
from quayside.llm.queries import URL_RULES_SQL, url_verdicts
from quayside.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_url,
    sort_rules_by_precedence,
)
from tests.comparison import assert_matches_sql
from tests.helpers import get_physical_plan
from tests.llm.corpora import evaluate_on_texts


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab#*?é", max_size=9), max_size=40),
    st.lists(st.text("abc#é", max_size=9)),
)
def test_glob_automaton_matches_regex_reference(patterns, strings):
    regexes = [
        pattern.replace("?", "[^#]").replace("*", "[^#]*") for pattern in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if re.fullmatch(regex, string)), -1)
        for string in strings
    ]
    assert GlobSet(patterns, "#").first_match(strings).tolist() == expected


def test_pattern_can_span_multiple_64_bit_words():
    globs = GlobSet(["a" * 63, "a" * 150 + "*b", "a" * 64], "#")
    strings = ["a" * 62, "a" * 63, "a" * 64, "a" * 149 + "b", "a" * 170 + "b"]
    assert globs.first_match(strings).tolist() == [-1, 0, 2, -1, 1]


# Synthetic URLs, used only for testing.
CASES = {
    "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", ALLOW),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "http://example.com?/en/": ("example.com", "", None, ALLOW),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "ftp://net/es/x": ("net", "/es/x", "net/es/", BLOCK),
    "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
    "x://É\n.net/fr/://y": ("É\n.net", "/fr/://y", "net/fr/", BLOCK),
    "http://best-casino.example.org/": ("best-casino.example.org", "/", None, BLOCK),
    "http://example.org/casino": ("example.org", "/casino", None, ALLOW),
    f"http://{'a' * 20_000}.net/fr/": (f"{'a' * 20_000}.net", "/fr/", "net/fr/", BLOCK),
    "http://example.com./en/": ("example.com.", "/en/", None, BLOCK),
    "example.com/en/": ("", "", None, BLOCK),
    "": ("", "", None, BLOCK),
    None: ("", "", None, BLOCK),
}


def test_classifies_known_urls_without_shuffle(spark, tmp_path, capsys):
    rows = [(n, url, "clash", "clash") for n, url in enumerate([*CASES, *CASES])]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, host string, verdict string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert [row[1:5] for row in sorted(verdicts_df.collect())] == [*CASES.values()] * 2
    assert "Exchange" not in get_physical_plan(verdicts_df, capsys)


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = sort_rules_by_precedence(
        [UrlRule(ALLOW, "a.org/"), UrlRule(BLOCK, "org/x?")]
    )
    assert evaluate_on_texts(
        spark, ["http://a.org/xy"], classify_url("text", rules)
    ) == [("org/x?", BLOCK)]


def test_empty_rules_and_empty_input(spark):
    assert evaluate_on_texts(
        spark, ["http://a.org/"], classify_url("text", [], BLOCK)
    ) == [(None, BLOCK)]
    assert evaluate_on_texts(spark, [], classify_url("text", [])) == []


def test_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="Not a URL rule"):
        UrlRule("deny", "com/")


def test_sample_pages_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    matched_rules_df = url_verdicts(spark, data_dir).drop("verdict", "wildcard")
    assert_matches_sql(matched_rules_df, URL_RULES_SQL, data_dir)
