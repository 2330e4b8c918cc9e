"""Tests for API fetching. Responses are stubbed from a dictionary, so no connection is opened."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest
import requests

from tests.builders import (
    body,
    create_dataframe,
    history_url,
    meter_row,
    ramp_day,
    raw_rows,
    rows_of,
)
from wattledger.plans import archive, fetch, ingest, update
from wattledger.sources.service import API_KEY_ENV_VAR, Service, https_transport

RAMP = ramp_day()
FULL_HISTORY_QUERY = "?period_from=2021-01-01T00%3A00%3A00Z"


def make_stub_service(pages: dict[str, str]) -> Service:
    transport = pages.get
    return Service(connections=2, connect=lambda: transport)


@pytest.fixture
def meters(spark):
    return create_dataframe(
        spark, "meters", [meter_row(1), meter_row(2), (3, 1, None, "S3", None, None)]
    )


def test_pagination_stops_on_cycle_or_foreign_host(store, meters):
    foreign_url = "https://api.supplier.example.other.example/"
    pages = {
        history_url(1): body(RAMP[:1], history_url(1)),
        history_url(2): body(RAMP[:1], foreign_url),
        foreign_url: body(RAMP),
    }
    fetched_df = fetch.fetch_histories(store, meters, make_stub_service(pages))
    assert rows_of(fetched_df, "url") == [(history_url(1),), (history_url(2),)]


def test_history_fetch_resumes_from_failed_page(store, meters):
    second_page_url = history_url(1, "?page=2")
    pages = {history_url(1): body(RAMP[2:], second_page_url), history_url(2): body([])}
    fetch.fetch_histories(store, meters, make_stub_service(pages))
    resumed_df = fetch.fetch_histories(
        store, meters, make_stub_service({**pages, second_page_url: body(RAMP[:2])})
    )
    assert rows_of(resumed_df, "url") == [(second_page_url,)]

    ingest.load_history(store, meters, store.responses.read())
    assert (
        rows_of(store.raw_archive.read(), "consumption", "start_time", "end_time")
        == RAMP
    )
    assert store.failed_walks.read().isEmpty()


def test_failed_pagination_does_not_advance_cursor(store, meters):
    pages = {
        history_url(1, FULL_HISTORY_QUERY): body(RAMP),
        history_url(2, FULL_HISTORY_QUERY): body(RAMP[24:], history_url(2, "?page=2")),
    }
    update.update(store, fetch.fetch_new_pages(store, meters, make_stub_service(pages)))
    assert rows_of(store.days()) == [(1, date(2022, 1, 1), 1132, 44, 1176)]

    fetch.fetch_new_pages(
        store, meters, make_stub_service({}), lookback=timedelta(hours=1)
    )
    assert rows_of(store.failed_walks.read(), "failed_url") == [
        (history_url(1, "?period_from=2022-01-01T23%3A00%3A00Z"),),
        (history_url(2, "?period_from=2020-12-31T23%3A00%3A00Z"),),
    ]


def test_interrupted_fetch_preserves_completed_slices(spark, store, monkeypatch):
    monkeypatch.setattr(fetch, "WALKS_PER_SLICE", 4)
    meters = create_dataframe(spark, "meters", [meter_row(n) for n in range(8)])
    service = make_stub_service(
        {history_url(n, FULL_HISTORY_QUERY): body(RAMP[:1]) for n in range(8)}
    )

    def fail_after_first_slice(*args):
        if not store.responses.is_blank():
            raise InterruptedError
        return service.fetch(*args)

    with pytest.raises(InterruptedError):
        fetch.fetch_new_pages(
            store, meters, Mock(root=service.root, fetch=fail_after_first_slice)
        )
    assert 0 < store.responses.size() < 8
    assert rows_of(fetch.fetch_new_pages(store, meters, service), "meter_id") == [
        (n,) for n in range(8)
    ]
    assert store.responses.read().select("page_id").distinct().count() == 8


def test_gaps_are_backfilled(spark, store, meters):
    archive.compact_archive(
        store, create_dataframe(spark, "raw_readings", raw_rows(RAMP[:2] + RAMP[4:]))
    )
    gap_query = (
        "?period_from=2022-01-01T01%3A00%3A00Z&period_to=2022-01-01T02%3A00%3A00Z"
    )
    service = make_stub_service({history_url(1, gap_query): body(RAMP[2:4])})
    update.apply_late_corrections(store, fetch.fetch_gaps(store, meters, service))
    assert rows_of(store.days()) == [(1, date(2022, 1, 1), 1132, 44, 1176)]


def test_api_key_is_read_from_environment(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=API_KEY_ENV_VAR):
        https_transport()

    # Dummy key, not a real credential.
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    client = Mock()
    ok_response = Mock(status_code=200, text="{}")
    unauthorized_response = Mock(status_code=401)
    client.get.side_effect = [ok_response, requests.Timeout(), unauthorized_response]
    monkeypatch.setattr(requests, "Session", lambda: client)
    get = https_transport()
    assert client.auth == ("made-up-key", "")
    assert [get(history_url(1)), get(history_url(1))] == ["{}", None]
    with pytest.raises(PermissionError):
        get(history_url(1))
