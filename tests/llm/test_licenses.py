"""Test license detection on synthetic files."""

import math

import pytest

from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm.license_templates import DEFAULT_TEMPLATES, NAMES, NOTICES
from wattledger.llm.licenses import compute_idf, scan_licenses

MIT_NOTICE = NOTICES[0].text


def test_locates_every_template_in_long_file(spark, random):
    parts = [
        f"{generate_prose(random, 2000)}\n// {template.text.upper()}"
        for template in DEFAULT_TEMPLATES
    ]
    ((matches,),) = rows_of(
        scan_licenses(documents(spark, [" ".join(parts)])), "license_matches"
    )
    assert {match["template"] for match in matches} == set(
        range(len(DEFAULT_TEMPLATES))
    )
    assert matches[0] == {"start": 2000, "template": 0, "label": "mit", "score": 1}


def test_allows_wording_variations_but_requires_key_phrases(spark):
    expected = {
        MIT_NOTICE.replace("any person", "any natural or legal person"): ["mit"],
        MIT_NOTICE.replace("this software", "the program"): ["mit"],
        MIT_NOTICE.replace("free of charge", "for a charge"): [],
        "Permission is hereby granted, free of charge, to park here.": [],
        "Wir kommen mit der license; general and public license.": [],
        "SPDX-License-Identifier: BSD-3-Clause\nCC BY-NC": ["bsd", "cc-by-nc"],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs = with_conflicting_columns(
        documents(spark, expected), "licenses", "word", "count"
    )
    actual = rows_of(scan_licenses(docs.union(docs)), "doc_id", "licenses")
    assert actual[::2] == actual[1::2] == list(enumerate(expected.values()))


def test_reports_one_match_per_position(spark):
    scanned_df = scan_licenses(
        documents(spark, ["license mit " * 3 + "mit_LICENSE"]), NAMES
    )
    assert rows_of(scanned_df, "n_words", "license_matches.start") == [(8, [1, 3, 6])]


def test_idf_uses_document_frequency(spark):
    docs = documents(spark, ["mit mit license", "MIT", None])
    assert compute_idf(docs, ["mit", "license", "gnu"]) == pytest.approx(
        {"mit": 1 + math.log(4 / 3), "license": 1 + math.log(2), "gnu": 1 + math.log(4)}
    )
