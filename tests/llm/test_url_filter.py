"""Tests for the wildcard automaton (compared with regexes) and the URL rules built on it. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.arrays import unpack_bytes
from marketframe.llm.statements import URL_VERDICTS_SQL
from marketframe.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from marketframe.llm.wildcards import WildcardAutomaton
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_plan_string,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)


def wildcard_to_regex(pattern):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(token, re.escape(token))
        for token in re.findall(r"\*\*?|.", pattern)
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab/é*?", max_size=7), max_size=40),
    st.lists(st.text("ab/é€", max_size=8), max_size=20),
)
def test_automaton_matches_regex_reference(patterns, texts):
    patterns = ["x" * 61, *patterns]
    expected = [
        next(
            (
                n
                for n, p in enumerate(patterns)
                if re.fullmatch(wildcard_to_regex(p), text)
            ),
            -1,
        )
        for text in texts
    ]
    actual = WildcardAutomaton(patterns).first_matches(
        *unpack_bytes(pa.array(texts, pa.string()))
    )
    assert actual.tolist() == expected


def test_automaton_handles_thousands_of_patterns():
    automaton = WildcardAutomaton([f"*.site{n}.test/**" for n in range(3000)])
    urls = pa.array([f"www.site{n}.test/page" for n in range(0, 3300, 7)])
    assert automaton.first_matches(*unpack_bytes(urls)).tolist() == [
        n if n < 3000 else -1 for n in range(0, 3300, 7)
    ]


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.url_verdicts(spark, medium_data)
    assert "Exchange" not in get_plan_string(result_df)
    assert_same_rows(result_df, arrow_to_tuples(run_sql(URL_VERDICTS_SQL, medium_data)))


def test_applies_rules_to_typical_and_edge_case_urls(spark):
    long_path = "/en/" + "x" * 1_000_000
    expected = [
        (
            "HTTP://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://É.net/es/\n1", "É.net", "/es/\n1", "net/es/", BLOCK),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, ALLOW),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        ("x?y=://net/fr/://com/", "net", "/fr/://com/", "net/fr/", BLOCK),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        *(
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    pages_df = make_df(spark, [row[:1] for row in expected], "url string").withColumn(
        "host", F.lit(0)
    )
    result_df = apply_url_rules(with_conflicting_columns(pages_df), queries.URL_RULES)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_rows(apply_url_rules(pages_df.limit(0), queries.URL_RULES)) == []


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule(ALLOW, "a?.test"),
        UrlRule(BLOCK, "?B.test"),
        UrlRule(ALLOW, "shop-*.test", "/*/docs/"),
    ]
    expected = [
        ("http://ab.test", "?b.test", BLOCK),
        ("http://ac.test/x", "a?.test", ALLOW),
        ("http://ac.testing/", None, BLOCK),
        ("http://m.shop-12.test/en/docs/a", "shop-*.test/*/docs/", ALLOW),
        ("http://shop-12.test/en/old/docs/", None, BLOCK),
    ]
    pages_df = make_df(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        apply_url_rules(pages_df, rules, default=BLOCK).drop("host", "path"), expected
    )
    assert_same_rows(
        apply_url_rules(pages_df, []).select("rule", "verdict"), [(None, ALLOW)] * 5
    )


@pytest.mark.parametrize(
    "fields", [("deny", "a.test", "/"), (BLOCK, "", "/"), (BLOCK, "a.test", "x")]
)
def test_rejects_malformed_rules(fields):
    with pytest.raises(ValueError):
        UrlRule(*fields)
