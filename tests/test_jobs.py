"""Tests for the batch jobs: stored output, recovery from interruptions and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    body,
    create_dataframe,
    history_url,
    meter_row,
    page_row,
    ramp_day,
    raw_rows,
    reading,
    rows_of,
    staged_rows,
)
from tests.interruptions import run_with_stops
from wattledger.functions.bands import Bands
from wattledger.operators.days import DAY_KEY, MEASURES
from wattledger.plans import (
    archive,
    cursors,
    ingest,
    migrations,
    rebuild,
    retention,
    update,
)
from wattledger.sources import page_files

NEW_YEAR = date(2022, 1, 1)
RAMP = ramp_day()
FULL_DAY_SUMMARY = (1, NEW_YEAR, 1132, 44, 1176)
# Intentionally malformed test data.
BAD_RESULTS = [("0.5", *RAMP[0][1:]), (1.0, "yesterday", RAMP[0][2])]
BAD_BODY = "<html>busy</html>"


def create_pages_df(spark, *bodies, first_id=1):
    return create_dataframe(
        spark,
        "api_pages",
        [page_row(n, text) for n, text in enumerate(bodies, first_id)],
    )


def summary_rows(store):
    return rows_of(store.daily.read(), *DAY_KEY, *MEASURES)


def run_with_interruptions(job):
    """Interrupt a job at each of its writes, rerun it and return the interruption count."""
    interruption_count = run_with_stops(job)
    job()
    return interruption_count


@pytest.fixture
def with_summary(spark, store):
    rows = [(1, 1, NEW_YEAR, 5.0, 1.0, 6.0), (2, 2, NEW_YEAR, None, 2.0, 9.0)]
    store.daily.replace(create_dataframe(spark, "stored_days", rows))


@pytest.fixture
def with_staging(spark, store, with_summary):
    store.wall_staging.replace(
        create_dataframe(spark, "staged_readings", staged_rows(RAMP))
    )


OTHER_METER = (2, NEW_YEAR, None, 2, 9)


def test_update_completes_day_split_within_offpeak_band(spark, store, with_summary):
    archive.compact_archive(
        store, create_dataframe(spark, "raw_readings", raw_rows(RAMP[:4]))
    )
    pages_df = create_pages_df(spark, body(RAMP[2:] + BAD_RESULTS), BAD_BODY)

    assert run_with_interruptions(lambda: update.update(store, pages_df)) == 6
    assert summary_rows(store) == [FULL_DAY_SUMMARY, OTHER_METER]
    assert store.archive.read().count() == 48
    assert store.staging.read().isEmpty()
    quarantine = rows_of(store.quarantine(), "status", "text")
    assert [status for status, _ in quarantine] == [
        "bad_consumption",
        "bad_page",
        "bad_time",
    ]
    assert quarantine[1][1] == BAD_BODY and "yesterday" in quarantine[2][1]


def test_cursors_advance_and_rewind_with_archive(spark, store):
    def compact_and_get_cursors(rows):
        archive.compact_archive(store, create_dataframe(spark, "raw_readings", rows))
        return rows_of(cursors.get_current_cursors(store).rows)

    one_am = datetime(2022, 1, 1, 1)
    two_am = datetime(2022, 1, 1, 2)
    assert compact_and_get_cursors(raw_rows(RAMP[:2], 1) + raw_rows(RAMP[:2], 2)) == [
        (1, one_am),
        (2, one_am),
    ]
    assert compact_and_get_cursors(raw_rows(RAMP[2:4], 2)) == [(1, one_am), (2, two_am)]
    store.archive.clear()
    assert compact_and_get_cursors(raw_rows(RAMP[:2], 2)) == [(2, one_am)]


def test_late_readings_and_corrections_are_applied_once(spark, store):
    update.update(store, create_pages_df(spark, body(RAMP[1:])))
    late_pages_df = create_pages_df(
        spark, body([RAMP[0], (12.0, *RAMP[1][1:]), RAMP[2]]), first_id=2
    )

    assert rows_of(update.apply_late_corrections(store, late_pages_df)) == [
        (1, datetime(2022, 1, 1, 0, 0), "late", None, 1),
        (1, datetime(2022, 1, 1, 0, 30), "corrected", 2, 12),
    ]
    assert summary_rows(store) == [(1, NEW_YEAR, 1132, 54, 1186)]
    assert update.apply_late_corrections(store, late_pages_df).isEmpty()

    readings = rows_of(store.readings(), "start_utc", "consumption")
    archive.compact_store(store)
    assert rows_of(store.archive.read(), "start_utc", "consumption") == readings


def test_interrupted_correction_still_updates_summary(spark, store):
    archive.compact_archive(
        store, create_dataframe(spark, "raw_readings", raw_rows(RAMP[1:]))
    )
    pages_df = create_pages_df(spark, body(RAMP[:1]))
    assert run_with_stops(lambda: update.apply_late_corrections(store, pages_df)) == 4
    assert summary_rows(store) == [FULL_DAY_SUMMARY]


def test_utc_update_appends_daily_summary_once(spark, store, with_summary):
    pages_df = create_pages_df(spark, body(RAMP + BAD_RESULTS))
    assert run_with_interruptions(lambda: update.update_utc(store, pages_df)) == 5
    assert summary_rows(store) == [
        (1, NEW_YEAR, 1132, 1, 1176),
        FULL_DAY_SUMMARY,
        OTHER_METER,
    ]
    assert (
        rows_of(store.raw_archive.read(), "consumption", "start_time", "end_time")
        == RAMP
    )
    assert store.quarantine().count() == 2
    assert store.staging.read().isEmpty()


def test_pagination_failure_is_recorded_and_earlier_pages_are_loaded(spark, store):
    meters_df = create_dataframe(spark, "meters", [meter_row(n) for n in (1, 2, 3, 4)])
    responses = [
        page_row(1, body(RAMP[:2], history_url(1, "?page=2")), 1),
        page_row(2, body(RAMP[2:3] + BAD_RESULTS), 1, "?page=2"),
        page_row(3, body(RAMP[:1]), 1, "?unlinked"),
        page_row(4, body(RAMP[:1], history_url(2)), 2),
        page_row(5, body(RAMP[:1], history_url(3, "?page=2")), 3),
        page_row(6, BAD_BODY, 3, "?page=2"),
    ]
    pages_df = create_dataframe(spark, "api_pages", responses)
    run_with_interruptions(lambda: ingest.load_history(store, meters_df, pages_df))

    loaded = rows_of(store.raw_archive.read(), "meter_id", "consumption")
    assert loaded == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]
    assert rows_of(store.failed_walks.read(), "meter_id", "outcome", "failed_url") == [
        (2, "loop", None),
        (3, "bad_page", history_url(3, "?page=2")),
        (4, "missing_page", history_url(4)),
    ]
    assert store.quarantine().count() == 3


def test_fetches_are_staged_and_archived_once(spark, store):
    store.end_archive.replace(
        create_dataframe(spark, "end_readings", [(1, 1, 0.5, datetime(2022, 1, 1, 23))])
    )
    pages_df = create_pages_df(spark, body(RAMP + BAD_RESULTS))
    run_with_interruptions(lambda: ingest.stage_fetches(store, pages_df))
    assert rows_of(store.wall_staging.read(), "consumption") == [(47,), (48,)]
    assert rows_of(store.end_archive.read(), "consumption") == [(0.5,), (47,), (48,)]
    assert store.quarantine().count() == 2


def test_loading_bundles_is_idempotent(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    page_files.write_bundles(
        create_pages_df(spark, body(RAMP + BAD_RESULTS), None, BAD_BODY), landing_dir
    )
    run_with_interruptions(
        lambda: ingest.load_pages(store, page_files.read_bundles(spark, landing_dir))
    )
    assert rows_of(ingest.summarise_inbox(store)) == [(1, 3, 2, 48, 2, 1176)]
    assert store.raw_archive.read().count() == 48


def test_rebuild_does_not_duplicate_days(spark, store, with_summary):
    raw_df = create_dataframe(
        spark, "raw_readings", raw_rows([*RAMP, reading(1.0, "2022-01-02T12:00:00Z")])
    )
    for job in (
        rebuild.rebuild_daily,
        rebuild.rebuild_daily_ymd,
        rebuild.update_by_ymd,
    ):
        job(store, raw_df)
        job(store, raw_df)
    assert summary_rows(store) == [FULL_DAY_SUMMARY]
    assert rows_of(store.daily_ymd.read().drop("row_id")) == [
        (1, 2022, 1, 1, 1132, 44, 1176)
    ]


def test_compaction_rejects_invalid_rows_once(spark, store):
    raw_df = create_dataframe(
        spark, "raw_readings", raw_rows([RAMP[0], RAMP[0], BAD_RESULTS[1]])
    )
    run_with_interruptions(lambda: archive.compact_archive(store, raw_df))
    assert rows_of(store.archive.read(), "reading_id", "copy_count") == [(2, 2)]
    assert rows_of(store.rejected_readings.read(), "reading_id", "start_time") == [
        (3, "yesterday")
    ]


def test_migration_quarantines_unresolvable_dates_and_times(spark, store, with_summary):
    end_times = [
        datetime(2021, 6, 1, 1),
        datetime(2021, 10, 31, 1),
        datetime(2021, 3, 28, 1),
    ]
    archived_rows = [(n, 1, 1.0, end) for n, end in enumerate(end_times)]
    store.end_archive.replace(create_dataframe(spark, "end_readings", archived_rows))
    dates = [(2022, 1, 1), (2, 1, 2022), (2021, 2, 29)]
    ymd_rows = [(n, 1, *parts, 7.0, 7.0, 14.0) for n, parts in enumerate(dates, 10)]
    store.daily_ymd.replace(create_dataframe(spark, "stored_ymd", ymd_rows))
    store.daily.append(
        create_dataframe(spark, "stored_days", [(3, 1, None, 1.0, 1.0, 2.0)])
    )

    for _ in range(2):
        migrations.migrate_store(store)
    repaired = (1, date(2022, 1, 2), 7, 7, 14)
    assert summary_rows(store) == [(1, NEW_YEAR, 5, 1, 6), repaired, OTHER_METER]
    assert rows_of(store.table(migrations.REJECTED_DAYS).read(), "row_id") == [
        (3,),
        (12,),
    ]
    assert rows_of(store.archive.read(), "start_utc") == [
        (datetime(2021, 5, 31, 23, 30),)
    ]
    unresolved_df = store.table(migrations.RECOVERED_ARCHIVE).read(
        ["ambiguous", "nonexistent"]
    )
    assert rows_of(unresolved_df, "archive_id", "status") == [
        (1, "ambiguous"),
        (2, "nonexistent"),
    ]


def test_repeated_update_is_noop_and_late_reading_rewrites_one_day(spark, store):
    pages_df = create_pages_df(
        spark, body(RAMP[1:] + ramp_day("2022-01-02") + ramp_day("2022-01-03"))
    )
    update.update(store, pages_df)
    files_before = sorted(Path(store.location.path).rglob("*"))
    update.update(store, pages_df)
    assert sorted(Path(store.location.path).rglob("*")) == files_before

    version_before = store.daily.version()
    update.apply_late_corrections(
        store, create_pages_df(spark, body(RAMP[:1]), first_id=2)
    )
    assert rows_of(store.daily.read(after=version_before), *DAY_KEY, *MEASURES) == [
        FULL_DAY_SUMMARY
    ]


def test_reload_from_date_restates_summary_with_new_bands(spark, store, with_summary):
    second_day = ramp_day("2022-01-02")
    archive.compact_archive(
        store, create_dataframe(spark, "raw_readings", raw_rows(second_day[40:]))
    )
    pages_df = create_pages_df(spark, body(RAMP + second_day[:40]))
    bands = Bands.offpeak("23:30-01:00")
    update.update(store, pages_df)

    run_with_stops(lambda: update.reload_from(store, pages_df, date(2022, 1, 2), bands))
    state_before = [table.live() for table in store.tables.values()]
    update.reload_from(store, pages_df, date(2022, 1, 2), bands)
    assert [table.live() for table in store.tables.values()] == state_before
    restated = (1, date(2022, 1, 2), 1125, 51, 1176)
    assert summary_rows(store) == [(1, NEW_YEAR, 5, 1, 6), restated, OTHER_METER]


def test_expiry_preserves_energy_totals_and_cursors(spark, store):
    same_instant_readings = [
        reading(7.0, "2022-01-02T00:30:00+01:00"),
        reading(50.0, "2022-01-01T23:30:00Z"),
    ]
    rows = raw_rows([*RAMP, *same_instant_readings, BAD_RESULTS[1]]) + raw_rows(
        reversed(same_instant_readings), 2, 100
    )
    store.raw_archive.append(create_dataframe(spark, "raw_readings", rows))
    assert (
        run_with_interruptions(
            lambda: retention.expire_readings(store, date(2022, 1, 2))
        )
        == 2
    )
    assert rows_of(retention.summarise_retention(store)) == [
        (1, 50, 1, 1, 1178, 0, datetime(2022, 1, 2)),
        (2, 0, 2, 0, 0, 7, datetime(2022, 1, 2)),
    ]


def test_merge_uses_end_readings_only_for_gaps_in_raw_archive(spark, store):
    raw_df = create_dataframe(
        spark,
        "raw_readings",
        raw_rows([RAMP[0], reading(5, "2022-01-01T00:45:00Z", 15)]),
    )
    newer_rows = staged_rows(RAMP[:3] + RAMP[2:3], first_id=9)
    end_readings_df = create_dataframe(
        spark, "end_readings", [(n, 1, n, end) for n, *_, end in newer_rows]
    )
    for _ in range(2):
        migrations.merge_archives(store, raw_df, end_readings_df)
    merged_df = store.table(migrations.MERGED_ARCHIVE).read()
    assert rows_of(merged_df, "consumption", "origin", "disputed_kwh") == [
        (1, "raw_readings", 9),
        (5, "raw_readings", None),
        (12, "end_readings", None),
    ]
