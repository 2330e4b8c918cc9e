"""Tests for JSON and file edge cases in page ingestion. All response bodies are synthetic."""

import pytest

from tests.builders import (
    body,
    create_dataframe,
    history_url,
    meter_row,
    page_row,
    ramp_day,
    rows_of,
)
from wattledger.plans import ingest
from wattledger.sources import page_files
from wattledger.sources.pages import flatten_pages
from wattledger.sources.store import Store

RAMP = ramp_day()
VALID_BODY = body(RAMP[:1])


@pytest.fixture
def plain(spark):
    """Return a fresh session that is unaffected by page parsing in earlier tests."""
    return spark.newSession()


def parse_page_statuses(spark, *bodies):
    pages_df = create_dataframe(
        spark, "api_pages", [page_row(n, text) for n, text in enumerate(bodies)]
    )
    result_df = flatten_pages(pages_df).filter("status != 'good_page'")
    return rows_of(result_df, "page_id", "status", "consumption")


def test_duplicate_json_key_uses_last_value(plain):
    duplicate_at_root = '{"note": 1, "note": 2, ' + VALID_BODY[1:]
    duplicate_in_result = VALID_BODY.replace(
        '"consumption"', '"consumption": 9, "consumption"'
    )
    duplicate_in_sibling = VALID_BODY.replace("]", ', {"x": 1, "x": 2}]')
    assert parse_page_statuses(
        plain, duplicate_at_root, duplicate_in_result, duplicate_in_sibling
    ) == [
        (0, "ok", 1),
        (1, "ok", 1),
        (2, "bad_consumption", None),
        (2, "ok", 1),
    ]


def test_duplicate_json_key_does_not_stop_pagination(plain, tmp_path):
    middle_body = '{"next": null, ' + body(RAMP[1:2], history_url(1, "?page=3"))[1:]
    pages = [
        page_row(1, body(RAMP[:1], history_url(1, "?page=2"))),
        page_row(2, middle_body, query="?page=2"),
        page_row(3, body(RAMP[2:3]), query="?page=3"),
    ]
    store = Store(plain, str(tmp_path))
    meters_df = create_dataframe(plain, "meters", [meter_row(1)])
    ingest.load_history(store, meters_df, create_dataframe(plain, "api_pages", pages))
    assert rows_of(store.raw_archive.read(), "consumption") == [(1,), (2,), (3,)]


def test_very_long_json_string_or_key_does_not_invalidate_page(spark):
    pages_df = spark.range(3, numPartitions=1).selectExpr(
        "id as page_id",
        "id as meter_id",
        "null as fetched_at",
        f"""concat('{{"', repeat('n', if(id = 1, 60000, 1)),
            '": "', repeat('x', if(id = 1, 1, 21000000)),
            if(id = 2, '', '", {VALID_BODY[1:]}')) as body""",
    )
    statuses = rows_of(
        flatten_pages(pages_df).filter("status != 'good_page'"), "page_id", "status"
    )
    assert statuses == [(0, "ok"), (1, "ok"), (2, "bad_page")]


def test_empty_file_counts_as_bad_page(spark, store, tmp_path):
    partition_dir = tmp_path / "landing" / "meter_id=5"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text(VALID_BODY)
    (partition_dir / "2.json").touch()
    ingest.load_pages(
        store, page_files.read_page_files(spark, str(partition_dir.parent))
    )
    assert rows_of(ingest.summarise_inbox(store)) == [(5, 2, 1, 1, 0, 1)]


def test_large_batch_shuffles_only_duplicate_page_bodies(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr(ingest, "SMALL_DELIVERY", 0)
    ingest.ingest_to_inbox(
        store, create_dataframe(spark, "api_pages", [page_row(1, VALID_BODY)])
    )
    pages_df = create_dataframe(
        spark, "api_pages", [page_row(n, VALID_BODY) for n in (1, 1, 2, 3, 3, 4)]
    )
    unseen_df = ingest.find_unseen_pages(
        store.inbox, pages_df, pages_df.filter("page_id < 4").select("page_id")
    )

    unseen_df.explain()
    plan = capsys.readouterr().out
    _, shuffle_input_plan = plan.split("Exchange hashpartitioning")
    assert (
        "BroadcastHashJoin" in shuffle_input_plan and "LeftSemi" in shuffle_input_plan
    )
    assert rows_of(unseen_df, "page_id") == [(2,), (3,)]
