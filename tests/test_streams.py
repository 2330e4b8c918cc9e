"""Tests that streaming tables stay correct across micro-batches, restarts and corrections."""

import os
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    arrow_table,
    body,
    create_dataframe,
    half_hourly_readings,
    meter_row,
    page_row,
    ramp_day,
    raw_rows,
    reading,
    rows_of,
    staged_rows,
)
from tests.interruptions import run_with_stops
from wattledger.plans import archive
from wattledger.sources.dataset import Dataset
from wattledger.streaming import aggregates, repeats, views
from wattledger.streaming.runner import replay_table, start_stream, read_folder_stream

NEW_YEAR = date(2022, 1, 1)
RAMP = ramp_day()


class LandingZone:
    """A landing directory that acts as the streaming file source for one input table."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.stream = read_folder_stream(spark, str(folder), table, files_per_batch=1)

    def add(self, rows):
        pq.write_table(
            arrow_table(self.table, rows), self.folder / f"{next(self.numbers)}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path / "landing", table)


def test_replay_emits_all_rows_in_multiple_batches(spark, store, sample_dir):
    dataset = Dataset(spark, sample_dir)
    batch_sizes = []
    stream = replay_table(dataset, "raw_readings")
    query = start_stream(
        stream, store, "sizes", lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query.awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == dataset["raw_readings"].count()


def test_page_stream_handles_out_of_order_pages_and_interruptions(store, landing):
    source = landing("api_pages")
    correction = page_row(9, body([(12.0, *RAMP[1][1:])]))
    source.add([correction, page_row(3, None)])
    source.add([page_row(1, body(RAMP)), correction])

    assert (
        run_with_stops(
            lambda: views.start_page_stream(store, source.stream).awaitTermination()
        )
        == 3
    )
    assert rows_of(store.days()) == [(1, NEW_YEAR, 1132, 54, 1186)]
    assert store.archive.read().count() == 48
    assert rows_of(store.quarantine(), "page_id", "status") == [(3, "bad_page")]


def test_reading_resent_with_different_utc_offset_moves_to_new_date(store, landing):
    source = landing("api_pages")
    source.add([page_row(1, body([reading(1.0, "2021-05-31T23:30:00Z")]))])
    source.add([page_row(2, body([reading(1.0, "2021-06-01T00:30:00+01:00")]))])
    views.start_page_stream(store, source.stream).awaitTermination()
    assert rows_of(store.days()) == [(1, date(2021, 6, 1), 0, 1, 1)]


def test_running_totals_survive_restarts_and_include_backdated_files(store, landing):
    def run_stream():
        aggregates.start_running_summary_stream(store, source.stream).awaitTermination()

    source = landing("staged_readings")
    summary = store.table(aggregates.RUNNING_SUMMARY)
    source.add(staged_rows(RAMP[:4]))
    run_stream()
    assert rows_of(summary.read()) == [(1, NEW_YEAR, 1, 9, 10, 4)]
    source.add(staged_rows(RAMP[4:], first_id=5))
    os.utime(source.folder / "1.parquet", (0, datetime(2020, 1, 1).timestamp()))
    assert run_with_stops(run_stream) == 1
    assert rows_of(summary.read()) == [(1, NEW_YEAR, 1132, 44, 1176, 48)]


def test_deduplication_stream_emits_each_distinct_reading_once(store, landing):
    source = landing("raw_readings")
    # The second reading's start time is intentionally malformed.
    initial_readings = [
        reading(1.0, "2021-06-01T00:00:00Z"),
        (1.0, "noon", "2021-06-01T12:30:00Z"),
    ]
    resent_readings = [
        reading(kwh, "2021-06-01T01:00:00+01:00") for kwh in (1.0, 2.0, 2.0)
    ]
    for rows in (raw_rows(initial_readings), raw_rows(resent_readings, first_id=3)):
        source.add(rows)
        run_with_stops(
            lambda: repeats.start_deduplication_stream(
                store, source.stream
            ).awaitTermination()
        )
    assert rows_of(store.table(repeats.DISTINCT_READINGS).read(), "consumption") == [
        (1,),
        (2,),
    ]
    assert rows_of(store.rejected_readings.read(), "start_time") == [("noon",)]


def test_cursors_are_monotonic(spark, store, landing):
    source = landing("raw_readings")
    start_times = {
        1: "2022-01-03T00:00:00Z",
        2: "2022-01-01T00:00:00Z",
        3: "2021-12-31T23:30:00Z",
    }
    recent_rows = [
        row
        for n, start in start_times.items()
        for row in raw_rows([reading(1.0, start)], n, n)
    ]
    for rows in (
        recent_rows,
        raw_rows([reading(1.0, "2021-01-01T00:00:00Z")], first_id=9),
    ):
        source.add(rows)
        run_with_stops(
            lambda: aggregates.start_cursor_stream(
                store, source.stream
            ).awaitTermination()
        )
    meters = create_dataframe(spark, "meters", [meter_row(4)])
    actual_df = aggregates.flag_stale_meters(
        store.table(aggregates.LATEST_ARRIVALS).read(), meters
    )
    assert rows_of(actual_df, "meter_id", "is_silent") == [
        (1, False),
        (2, False),
        (3, True),
        (4, True),
    ]


def test_corrections_update_alerts_costs_and_fleet_load(spark, store, landing):
    tariffs = create_dataframe(
        spark, "tariffs", [(1, "Flat", 0.5, None, None, None, None, None, 1.0)]
    )
    meters = create_dataframe(spark, "meters", [meter_row(1, "Flat")])
    materialized_views = [
        views.build_usage_alerts_view(),
        views.daily_costs(meters, tariffs),
        views.build_fleet_load_view(hours=1),
    ]
    source = landing("raw_readings")
    ids = count(step=10)

    def run_stream():
        views.start_reading_stream(
            store, source.stream, materialized_views
        ).awaitTermination()

    def ingest_and_collect(readings, runner=lambda job: job()):
        source.add(raw_rows(readings, first_id=next(ids)))
        runner(run_stream)
        return (
            rows_of(
                store.table(views.ALERTS).read(), "crossed_start_utc", "running_kwh"
            ),
            rows_of(store.table(views.DAILY_COSTS).read(), "cost"),
            rows_of(
                store.table(views.SLIDING_LOAD).read(), "reading_count", "total_kwh"
            ),
        )

    noon = datetime(2022, 1, 1, 12)
    half_past = datetime(2022, 1, 1, 12, 30)
    assert ingest_and_collect(half_hourly_readings(f"{noon}Z", [1e30, 10]))[0] == [
        (noon, 1e30)
    ]
    assert ingest_and_collect(half_hourly_readings(f"{noon}Z", [20])) == (
        [(half_past, 30)],
        [(16,)],
        [(2, 30)],
    )
    assert ingest_and_collect(
        half_hourly_readings(f"{noon}Z", [2]), run_with_stops
    ) == ([], [(7,)], [(2, 12)])


def test_view_refresh_includes_compacted_changes(spark, store):
    def load_reading(kwh):
        rows = raw_rows([reading(float(kwh), "2022-01-01T12:00:00Z")], first_id=kwh)
        archive.compact_archive(store, create_dataframe(spark, "raw_readings", rows))

    refresh = views.build_fleet_load_view(hours=1)
    load_reading(1)
    refresh(store)
    load_reading(2)
    load_reading(7)
    archive.compact_store(store)
    refresh(store)
    assert rows_of(
        store.table(views.SLIDING_LOAD).read(), "reading_count", "total_kwh"
    ) == [(1, 7)]
