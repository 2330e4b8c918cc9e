"""Test language identification against a pure-Python reference and on unseen texts."""

from collections import Counter
from random import Random

import pytest

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm.languages import (
    LanguageProfiles,
    drop_unidentified,
    identify_languages,
    learn_profiles,
)

EXAMPLES = {lang: generate_prose(Random(1), 2000, lang) for lang in sorted(LANGUAGES)}
SIZE = 120


def ranked_ngrams(text: str | None, top_k: int) -> list[str]:
    letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    counts = Counter(
        f" {word} "[start : start + n]
        for word in letters.split()
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def nearest(text: str | None, top_k: int) -> tuple[str, float]:
    if not (doc_ngrams := ranked_ngrams(text, top_k)):
        return "und", 0
    distances = {}
    for lang, example in EXAMPLES.items():
        ranks = {ngram: rank for rank, ngram in enumerate(ranked_ngrams(example, SIZE))}
        distances[lang] = sum(
            abs(ranks[x] - n) if x in ranks else SIZE for n, x in enumerate(doc_ngrams)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(1 - distances[best_lang] / (len(doc_ngrams) * SIZE))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*EXAMPLES.items(), (None, "unlabelled"), ("north", None), ("digits", "123")]
    return learn_profiles(
        create_dataframe(spark, "lang string, text string", rows), SIZE
    )


def test_predictions_and_scores_match_reference(spark, random, profiles):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_prose(random, n, lang) for lang in LANGUAGES for n in (1, 5, 300)],
    ]
    docs = with_conflicting_columns(documents(spark, texts), "lang_pred")
    actual = rows_of(
        identify_languages(docs, profiles, 50), "doc_id", "lang_pred", "lang_score"
    )
    assert actual == [(n, *nearest(text, 50)) for n, text in enumerate(texts)]


def test_prediction_uses_full_text_not_prefix_or_label(spark, random, profiles):
    docs = documents(
        spark,
        [generate_prose(random, 2000) + generate_prose(random, 150_000, "south")],
        lang="north",
    )
    assert rows_of(identify_languages(docs, profiles), "lang_pred") == [("south",)]


def test_drops_unknown_scripts_and_texts_without_letters(spark, random, profiles):
    known_texts = [generate_prose(random, 30, lang) for lang in LANGUAGES]
    texts = [*known_texts, "αβγ δεζ ηθι", "123", None]
    docs = with_conflicting_columns(documents(spark, texts), "document", "lang_pred")
    assert rows_of(drop_unidentified(docs, profiles)) == rows_of(docs)[:3]


def test_empty_profiles_identify_and_drop_nothing(spark):
    docs = documents(spark, ["some text"])
    empty_profiles = LanguageProfiles({}, SIZE)
    assert rows_of(
        identify_languages(docs, empty_profiles), "lang_pred", "lang_score"
    ) == [("und", 0)]
    assert drop_unidentified(docs, empty_profiles).count() == 1
