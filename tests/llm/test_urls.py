"""Tests for glob matching against equivalent regexes and for classification of synthetic URLs."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import with_conflicting_columns
from wattledger.llm.globs import GlobSet
from wattledger.llm.queries import SITE_RULES
from wattledger.llm.urls import UrlRule, classify_urls

GLOB_TOKEN_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    "\\*": r"\*",
    "a": "a",
    "é": "é",
    "/": "/",
}
PATTERNS = st.lists(st.sampled_from(list(GLOB_TOKEN_TO_REGEX)), max_size=7).map("".join)


def glob_to_regex(pattern: str) -> str:
    return re.sub(
        r"\\\*|\*+|\?", lambda match: GLOB_TOKEN_TO_REGEX[match[0][:2]], pattern
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    patterns=st.lists(PATTERNS, max_size=40),
    texts=st.lists(st.text("aé/*😀", max_size=6)),
)
def test_globs_match_equivalent_regexes(patterns, texts):
    actual = GlobSet(patterns).matches(pa.array(texts, pa.string()))
    assert actual.tolist() == [
        [bool(re.fullmatch(glob_to_regex(p), x)) for p in patterns] for x in texts
    ]


def test_long_pattern_can_span_multiple_bitset_words():
    globs = GlobSet(["b", "a" * 100 + "*" + "b" * 100, "a*"])
    texts = pa.array(["a" * 150 + "b" * 100, "a" * 99 + "b" * 100])
    assert globs.matches(texts).tolist() == [[False, True, True], [False, False, True]]


def test_classify_urls_applies_site_and_glob_rules(spark):
    expected = {
        "https://NET/x": ("net/", None, "block"),
        "https://blog.example.net/en/1?x#y": ("example.net/en/", None, "allow"),
        "https://casino.example.net/en/": ("example.net/en/", "gambling", "allow"),
        "https://badexample.net/en/": ("net/", None, "block"),
        "https://example.net": (None, None, "allow"),
        "https://example.com/a.net/": (None, None, "allow"),
        "https://example.com/DE/": (None, None, "allow"),
        "https://example.com?to=http://x.net/": (None, None, "allow"),
        "https://user@ADS.example.com.:8080": (None, "advertising", "block"),
        "https://roads.example.com/ads/": (None, None, "allow"),
        "https://example.com//./%6Cogin#form": (None, "account page", "block"),
        "https://example.com/%zz/" + "a" * 20_000 + ".exe": (None, "download", "block"),
        "casino.example.net/": (None, None, "allow"),
        "": (None, None, "allow"),
        None: (None, None, "allow"),
    }
    pages = create_dataframe(
        spark, "page_id bigint, url string", [*enumerate(expected)] * 2
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages, "Host", "verdict"), SITE_RULES
    )
    actual = rows_of(classified_df, "page_id", "site_rule", "glob_rule", "verdict")
    assert (
        actual[::2]
        == actual[1::2]
        == [(n, *row) for n, row in enumerate(expected.values())]
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            create_dataframe(spark, "url string", []),
            rules=[UrlRule("odd", "maybe", ("**",))],
        )
