"""Test that each filter stage drops the expected documents and the remainder is packed."""

import corpus_pipeline
from tests.builders import rows_of
from tests.llm.corpus import (
    LANGUAGES,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from wattledger.llm.tables import read_table
from wattledger.sources.folders import materialize


def test_each_stage_produces_expected_rows(spark, random, encode, tmp_path):
    clean_texts = [
        (generate_prose(random, 150, lang), lang)
        for lang in LANGUAGES
        for _ in range(15)
    ]
    benchmark_item = generate_prose(random, 25)
    rejects_by_stage = {
        "language_id": [None, "", "123 456", "αβγ δεζ " * 50],
        "quality_rules": [
            generate_prose(random, 10),
            generate_prose(random, 150).upper(),
            generate_prose(random, 30) * 5,
        ],
        "near_duplicates": [
            clean_texts[0][0],
            make_near_duplicate(random, clean_texts[1][0], 2),
        ],
        "decontamination": [f"{generate_prose(random, 900)} {benchmark_item}"],
    }
    texts = clean_texts + [
        (text, None)
        for stage_rejects in rejects_by_stage.values()
        for text in stage_rejects
    ]
    rows = [(n, text, lang, None, None) for n, (text, lang) in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])

    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "kept", "leaks"
    )
    expected = rows
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(rejects_by_stage)
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, data_dir))
        expected = (
            expected[: len(clean_texts)]
            + expected[len(clean_texts) + len(rejects_by_stage[name]) :]
        )
        assert (
            filtered_df.dtypes == docs.dtypes
            and [row[:5] for row in rows_of(filtered_df)] == expected
        )
        docs = filtered_df
    token_counts_df = pack(spark, docs, data_dir).groupBy("doc_id").sum("length")
    assert rows_of(token_counts_df) == [
        (n, len(encode(text)) + 1) for n, (text, _) in enumerate(clean_texts)
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
