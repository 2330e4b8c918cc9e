"""Tests for the named corpus queries on sample, edge-case and empty tables."""

import zlib
from random import Random

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import rows_of
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from wattledger.llm import queries
from wattledger.llm.__main__ import main
from wattledger.llm.statements import load_statement
from wattledger.llm.tables import SCHEMAS

QUERIES_WITH_SQL = {
    "balanced_shards": queries.balanced_shards,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "base_quality_counts": queries.quality_verdicts,
    "fitting_site_rules": queries.url_verdicts,
    "license_name_places": queries.license_labels,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.language_predictions,
    queries.packed_pieces,
    queries.token_histogram,
    queries.benchmark_leaks,
]
FRAGMENTS = (
    "MIT,mit-,License,general,public,Apache,a,#,É,\u212a, , ,\n,\r\n,a b a b ".split(
        ","
    )
)
URL_PARTS = "http :// . / / ? # @ :80 NET net example.net example.com org /en/ /de/ /fr/ é".split()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write a corpus of fuzzed texts and URLs, with nulls in every non-ID column."""
    rng = Random(5)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=n % 90)) for n in range(300)
    ]
    urls = [
        "x://" * (n % 3) + "".join(rng.choices(URL_PARTS, k=n % 7)) for n in range(2000)
    ]
    urls.append(None)
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            ((n - 9) * 2**53 + 1, text, None, None, None)
            for n, text in enumerate(texts)
        ],
        pages=[(n, url, None) for n, url in enumerate(urls)],
    )


@pytest.fixture(scope="module")
def large_dir(sample_dirs):
    return str(sample_dirs / "sf0.1")


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_statement(name)))
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, data_dir).select(expected.column_names), expected
    )


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL.values(), *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.quality_verdicts, queries.license_labels]
)
def test_query_runs_without_python_workers(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-here")
    assert len(query(spark, sample_dir).collect()) == 200


def test_checksums_match_crc32_of_text_and_token_ids(spark, tmp_path, encode):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "déjà vu", *[None] * 3), (2, *[None] * 4)]
    )
    assert rows_of(
        queries.balanced_shards(spark, data_dir), "doc_id", "text_crc32"
    ) == [
        (1, zlib.crc32("déjà vu".encode())),
        (2, 0),
    ]
    id_bytes = b"".join(n.to_bytes(4, "little") for n in [*encode("déjà vu"), 0])
    assert rows_of(queries.packed_pieces(spark, data_dir), "doc_id", "ids_crc32") == [
        (1, zlib.crc32(id_bytes)),
        (2, zlib.crc32(bytes(4))),
    ]


def test_query_runs_from_cli(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 50


def test_language_accuracy_on_held_out_documents(spark, large_dir):
    predictions = queries.language_predictions(spark, large_dir).toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{large_dir}/documents.parquet"))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.985
    assert predictions.score.between(0, 1).all()


def test_detects_held_out_toxic_documents(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).where("held_out").toPandas()
    flagged = (
        scores.merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted
    )
    assert flagged.mean()[1] > 0.9 and flagged.mean()[0] < 0.01
