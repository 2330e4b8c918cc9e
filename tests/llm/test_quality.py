"""Test that quality filtering keeps prose and drops synthetic low-quality text."""

import math

import pytest
from pyspark.sql.functions import col

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm.quality import assess_quality, drop_low_quality, jensen_shannon


def test_jensen_shannon_distance_for_equal_overlapping_and_disjoint_histograms(spark):
    rows = [
        ([2, 2], [0.5, 0.5]),
        ([4, 0], [0.5, 0.5]),
        ([4, 0], [0.0, 1.0]),
        ([0, 0], [0.0, 1.0]),
    ]
    histograms_df = spark.createDataFrame(rows, ["counts", "shares"])
    actual = rows_of(histograms_df.select(jensen_shannon(col("counts"), col("shares"))))
    assert actual == [
        (None,),
        (0,),
        (pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),),
        (1,),
    ]


def test_quality_metrics_and_thresholds(spark):
    repeated_phrase = "a b c d e f g h i"
    filler = [f"w{n}" for n in range(42)]
    texts = [
        "#é😀 <b>\n#é😀 <b>\n \n \n#é😀 <b> ",
        " ".join([repeated_phrase, *filler, repeated_phrase]),
        " ".join([repeated_phrase, *filler[1:], repeated_phrase]),
        "x " * 9,
        " ".join(filler[:20]),
        None,
    ]
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words kept".split()
    )
    assert rows_of(assess_quality(documents(spark, texts)), *columns) == [
        (0, 6, 18, 9, 1, 0, False),
        (1, 60, 134, 0, 0, 18, True),
        (2, 59, 132, 0, 0, 18, False),
        (3, 9, 9, 0, 0, 9, False),
        (4, 20, 50, 0, 0, 0, True),
        (5, 0, 0, 0, 0, 0, False),
    ]


def test_keeps_only_prose_when_a_third_of_rows_are_low_quality_duplicates(
    spark, random
):
    clean_texts = [
        (generate_prose(random, n, lang), lang)
        for lang in LANGUAGES
        for n in range(20, 420, 10)
    ]
    clean_texts += [(generate_prose(random, 100_000), "north")]
    clean_texts += [
        (generate_prose(random, 200, "south"), lang) for lang in (None, "east")
    ]
    low_quality_texts = [
        generate_prose(random, 200).upper(),
        generate_prose(random, 200).replace(" ", "### "),
        " | ".join(random.sample(RARE_WORDS["north"], 100)),
        " ".join(random.sample(RARE_WORDS["north"], 200)),
        " ".join(str(random.random()) for _ in range(100)),
    ]
    texts = clean_texts + [
        (text, "north")
        for text in [*low_quality_texts, *low_quality_texts[:1] * 70, *EDGE_CASE_TEXTS]
    ]
    rows = [(n or None, *row) for n, row in enumerate(texts)]
    duplicate_id_rows = [rows[1], (1, low_quality_texts[0], "north")]
    docs = create_dataframe(
        spark, "doc_id bigint, text string, lang string", rows + duplicate_id_rows
    )
    docs = with_conflicting_columns(docs, "kept", "text_hash", "word")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "text", "lang") == [
        *rows[:2],
        *rows[1 : len(clean_texts)],
    ]
