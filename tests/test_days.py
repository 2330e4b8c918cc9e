"""Tests for timestamps, time-of-use bands and daily totals against hand-calculated values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward import BAD_TIMES
from tests.builders import (
    create_dataframe,
    half_hourly_readings,
    ramp_day,
    raw_rows,
    reading,
    rows_of,
)
from wattledger.analytics import tariffs, usage
from wattledger.functions import times
from wattledger.functions.bands import Bands
from wattledger.operators.days import summarise_days
from wattledger.operators.readings import (
    deduplicate_readings,
    parse_valid_readings,
    with_bands,
    filter_by_time_range,
)

NEW_YEAR = date(2022, 1, 1)


@pytest.fixture
def raw(spark):
    return lambda readings: create_dataframe(spark, "raw_readings", raw_rows(readings))


@pytest.fixture
def summary(raw):
    def summarise(readings, **options):
        return rows_of(
            summarise_days(deduplicate_readings(raw(readings)), **options).drop(
                "meter_id"
            )
        )

    return summarise


def test_peak_and_offpeak_sum_to_daily_total(summary):
    assert summary(ramp_day()) == [(NEW_YEAR, 1132, 44, 1176)]


def test_band_boundaries(raw):
    expected_flags = {
        "00:00": (False, True),
        "00:15": (False, False),
        "00:30": (True, False),
        "04:00": (True, False),
        "04:15": (True, False),
        "04:30": (False, True),
        "23:00": (False, True),
        "23:15": (False, False),
        "23:30": (False, True),
    }
    readings = parse_valid_readings(
        raw(reading(1.0, f"2022-01-01T{start}:00Z") for start in expected_flags)
    )
    actual = rows_of(with_bands(readings), "reading_id", "is_offpeak", "is_peak")
    assert [row[1:] for row in actual] == list(expected_flags.values())


def test_band_can_span_midnight(summary):
    overnight_bands = Bands(timedelta(hours=23), timedelta(hours=1), peak_end=None)
    assert summary(ramp_day(), bands=overnight_bands) == [
        (NEW_YEAR, 1078, 47 + 48 + 1 + 2, 1176)
    ]
    with pytest.raises(ValueError, match="wraps midnight"):
        Bands(timedelta(hours=23), timedelta(hours=1))


def test_clock_option_determines_date_and_band(summary):
    dst_readings = [reading(1.0, "2021-06-01T00:30:00+01:00")]
    assert summary(dst_readings) == [(date(2021, 6, 1), 0, 1, 1)]
    assert summary(dst_readings, clock="utc") == [(date(2021, 5, 31), 1, 0, 1)]


def test_summary_handles_dst_transition_days(summary):
    readings = [
        *half_hourly_readings("2021-03-28T00:00:00Z", [1] * 2),
        *half_hourly_readings("2021-03-28T02:00:00+01:00", [1] * 44),
        *half_hourly_readings("2021-10-31T00:00:00+01:00", [1] * 4),
        *half_hourly_readings("2021-10-31T01:00:00Z", [1] * 46),
    ]
    assert summary(readings) == [
        (date(2021, 3, 28), 40, 6, 46),
        (date(2021, 10, 31), 40, 10, 50),
    ]


def test_bands_without_readings(summary):
    readings = [
        reading(2.0, "2022-01-01T12:00:00Z"),
        reading(3.0, "2022-01-02T01:00:00Z"),
    ]
    assert summary(readings) == [(NEW_YEAR, 2, 0, 2), (date(2022, 1, 2), 0, 3, 3)]
    legacy_summary = summary(readings, empty_band=None, require_offpeak=True)
    assert legacy_summary == [(date(2022, 1, 2), None, 3, 3)]


def test_summary_excludes_dates_before_2021(summary):
    assert summary(half_hourly_readings("2020-12-31T23:30:00Z", [1, 2])) == [
        (date(2021, 1, 1), 2, 0, 2)
    ]


def test_deduplication_keeps_latest_valid_version_across_timestamp_formats(summary):
    versions = [
        reading(1.0, "2022-01-01T12:00:00Z"),
        (2.0, "2022-01-01T13:00:00+0100", "2022-01-01T07:00:00-05:30"),
        (4.0, "2022-01-01T12:00:00Z", "2022-01-01T12:30:00"),
    ]
    assert summary(versions) == [(NEW_YEAR, 2, 0, 2)]


def test_drops_malformed_timestamps(raw):
    assert parse_valid_readings(
        raw((1.0, text, "2022-01-01T00:00:00Z") for text in BAD_TIMES)
    ).isEmpty()


@pytest.mark.parametrize(
    ("inclusive", "total"),
    [("both", 1176), ("left", 1128), ("right", 1175), ("neither", 1127)],
)
def test_time_range_inclusive_and_exclusive_bounds(raw, inclusive, total):
    readings = parse_valid_readings(raw(ramp_day()))
    filtered_df = filter_by_time_range(
        readings, datetime(2022, 1, 1), datetime(2022, 1, 2), inclusive
    )
    assert rows_of(filtered_df.agg(F.sum("consumption"))) == [(total,)]


def test_local_time_maps_to_zero_one_or_two_utc_instants(spark):
    local_times = [
        datetime(2021, 3, 28, 1, 30),
        datetime(2021, 6, 1, 1),
        datetime(2021, 10, 31, 1, 30),
    ]
    df = create_dataframe(spark, "wall timestamp_ntz", [(ts,) for ts in local_times])
    candidates = rows_of(df.select("wall", times.local_to_utc_candidates(col("wall"))))
    assert [utc for _, utc in candidates] == [
        [],
        [datetime(2021, 6, 1, 0)],
        [datetime(2021, 10, 31, 0, 30), datetime(2021, 10, 31, 1, 30)],
    ]


def test_weekly_and_monthly_totals(spark):
    dates = [
        date(2021, 1, 3),
        date(2021, 1, 4),
        date(2021, 1, 4),
        date(2021, 2, 1),
        None,
    ]
    daily_df = create_dataframe(
        spark,
        "stored_days",
        [(n, 1, day, None, 1.0, 3.0) for n, day in enumerate(dates)],
    )
    monthly_rows = rows_of(usage.monthly_totals(daily_df))
    assert monthly_rows == [(1, "2021-01", None, 3, 9), (1, "2021-02", None, 1, 3)]
    assert rows_of(
        usage.weekly_totals(daily_df), "week_start", "total_kwh", "day_count"
    ) == [
        (date(2020, 12, 28), 3, 1),
        (date(2021, 1, 4), 6, 1),
        (date(2021, 2, 1), 3, 1),
    ]


def test_daily_cost_per_tariff(spark, raw):
    tariff_rows = [
        (1, "Night", 0.3, 0.05, "00:30:00", "04:30:00", None, None, 0.25),
        (2, "Owl", 0.3, 0.05, "23:30:00", "00:30:00", NEW_YEAR, NEW_YEAR, None),
        (3, "Flat", 0.2, None, None, None, None, None, 1.0),
        (4, "Expired", 0.1, None, None, None, None, date(2021, 12, 31), None),
        (5, "Unpriced", None, 0.1, "00:30:00", "04:30:00", None, None, None),
    ]
    readings = deduplicate_readings(raw(ramp_day()))
    costs = tariffs.cost_under_every_tariff(
        readings, create_dataframe(spark, "tariffs", tariff_rows)
    )
    assert rows_of(costs, "tariff_id", "low_kwh", "high_kwh", "cost") == [
        (1, 44, 1132, pytest.approx(342.05)),
        (2, 49, 1127, pytest.approx(340.55)),
        (3, 0, 1176, pytest.approx(236.2)),
    ]
