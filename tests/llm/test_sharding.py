"""Tests that shards are contiguous, balanced and complete."""

from collections import Counter

import pytest

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from wattledger.llm.sharding import assign_shards, write_shards


def test_shards_are_balanced_by_byte_size(spark):
    docs = documents(spark, ["é" * 6, None, "abcd", "x" * 32, "", "y" * 24])
    assert rows_of(assign_shards(docs, 3), "doc_id", "size", "shard", "slot") == [
        (0, 20, 0, 0),
        (1, 8, 0, 1),
        (2, 12, 0, 2),
        (3, 40, 1, 0),
        (4, 8, 2, 0),
        (5, 32, 2, 1),
    ]


def test_edge_case_rows_get_unique_slots(spark):
    ids = [None, None, -(2**63), 7, 7, 7, 2**63 - 1, 2**63 - 2]
    rows = [(doc_id, text) for doc_id in ids for text in EDGE_CASE_TEXTS]
    docs = create_dataframe(spark, "doc_id bigint, text string", rows)
    docs = with_conflicting_columns(docs, "SIZE", "block", "document")
    sharded_df = assign_shards(docs, 24)
    assert sharded_df.columns == [*docs.drop("size").columns, "size", "shard", "slot"]

    actual = rows_of(sharded_df, "shard", "slot", "doc_id", "text", "block")
    assert Counter(row[2:] for row in actual) == Counter(
        (*row, "extra") for row in rows
    )
    row_counts = Counter(shard for shard, *_ in actual)
    assert [row[:2] for row in actual] == [
        (n, slot) for n in row_counts for slot in range(row_counts[n])
    ]
    assert set(row_counts) <= set(range(24))


def test_write_shards_preserves_all_texts_in_order(spark, random, tmp_path):
    texts = ["x" * random.randrange(200) for _ in range(500)]
    manifest = rows_of(write_shards(documents(spark, texts), f"{tmp_path}/shards", 5))
    written = rows_of(spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot", "text")
    assert [text for *_, text in written] == texts
    mean_size = sum(len(text) + 8 for text in texts) / 5
    assert [size for _, _, size, *_ in manifest] == pytest.approx(
        [mean_size] * 5, abs=208
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0)
