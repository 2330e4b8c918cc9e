"""Tests for report edge cases against hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    create_dataframe,
    half_hourly_readings,
    meter_row,
    raw_rows,
    reading,
    rows_of,
    write_tables,
)
from wattledger.analytics import (
    demand,
    history,
    intervals,
    quality,
    queries,
    tariffs,
    trends,
)
from wattledger.operators.readings import deduplicate_readings, parse_valid_readings


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2022, 1, 1, hour, minute)


@pytest.fixture
def readings_of(spark):
    def build(*histories):
        rows = [
            row
            for n, values in enumerate(histories)
            for row in raw_rows(values, n, n * 1000)
        ]
        return deduplicate_readings(create_dataframe(spark, "raw_readings", rows))

    return build


@pytest.fixture
def totals_of(spark):
    schema = "meter_id bigint, usage_date date, total_kwh double"
    return lambda kwh_by_date: create_dataframe(
        spark, schema, [(1, *item) for item in kwh_by_date.items()]
    )


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given input tables and collects its rows."""
    return lambda query, **tables: rows_of(
        query(spark, write_tables(tmp_path, **tables))
    )


def stored_day_rows(*days: tuple) -> list[tuple]:
    """Build `stored_days` rows with sequential IDs from (meter, date, off-peak kWh, total kWh)."""
    return [(n, meter, day, None, *kwh) for n, (meter, day, *kwh) in enumerate(days)]


def test_long_reading_overlaps_multiple_readings_and_covers_their_gap(readings_of):
    spans = [
        (at(0), 120),
        (at(0, 30), 30),
        (at(1, 45), 30),
        (at(2, 15), 15),
        (at(3), 30),
    ]
    readings_df = readings_of(
        [reading(1.0, f"{start.isoformat()}Z", minutes) for start, minutes in spans]
    )
    assert rows_of(intervals.overlapping_pairs(readings_df)) == [
        (0, 1, 0, 1800),
        (0, 2, 0, 900),
    ]
    assert rows_of(intervals.reading_gaps(readings_df)) == [(0, at(2, 30), at(3), 1800)]


def test_only_gaps_of_up_to_two_hours_are_interpolated(readings_of):
    values = {"00:00": 1.0, "02:30": 6.0, "05:30": 0.0}
    readings_df = readings_of(
        [reading(kwh, f"2022-01-01T{start}:00Z") for start, kwh in values.items()]
    )
    assert rows_of(
        intervals.fill_short_gaps(readings_df), "slot_start", "estimated_kwh"
    ) == [
        (at(0, 30), 2),
        (at(1), 3),
        (at(1, 30), 4),
        (at(2), 5),
    ]


def test_dst_start_day_expects_46_half_hours(readings_of):
    readings_df = readings_of(
        [reading(1.0, f"2021-03-{day}T23:00:00Z") for day in (27, 28)]
    )
    assert rows_of(
        quality.day_completeness(readings_df).drop("meter_id", "is_complete")
    ) == [
        (date(2021, 3, 27), 48, 1),
        (date(2021, 3, 28), 46, 0),
        (date(2021, 3, 29), 48, 1),
    ]


def test_peak_power_accounts_for_reading_duration(readings_of):
    values = [
        reading(3.0, "2022-01-01T00:00:00Z", 105),
        reading(1.0, "2022-01-01T05:00:00Z", 15),
    ]
    assert rows_of(demand.monthly_peaks(readings_of(values))) == [
        (0, "2022-01", 4, at(5), 2, 0.5)
    ]


def test_coincident_peak_when_account_meters_peak_at_different_times(
    spark, readings_of
):
    histories = [
        half_hourly_readings("2022-01-01T00:00:00Z", kwh)
        for kwh in ([4, 3, 0], [0, 3, 5])
    ]
    meters_df = create_dataframe(spark, "meters", [meter_row(0), meter_row(1)])
    peaks_df = demand.coincident_peaks(readings_of(*histories), meters_df)
    assert rows_of(peaks_df) == [(1, "2022-01", at(0, 30), 6, 2, 9)]


def test_standby_load_is_lowest_decile_of_positive_readings(readings_of):
    readings_df = readings_of(
        half_hourly_readings("2022-01-01T00:00:00Z", range(-1, 12))
    )
    assert rows_of(demand.standby_loads(readings_df)) == [
        (0, "2022-01", 11, 4, 22 / 66)
    ]


def test_best_offpeak_window_can_span_midnight(readings_of):
    readings_df = readings_of(half_hourly_readings("2022-01-01T22:00:00Z", [1] * 8))
    assert rows_of(tariffs.best_offpeak_windows(readings_df)) == [(0, "22:00", 8, 3, 8)]


def test_recommendations_exclude_products_with_unpriced_days(spark, readings_of):
    readings_df = readings_of(
        [reading(10.0, f"2022-01-0{day}T12:00:00Z") for day in (1, 2)]
    )
    tariff_versions = [
        (1, "Dear", 0.5, None, None, None, None, None, 1.0),
        (2, "Fair", 0.25, None, None, None, None, None, None),
        (3, "Late", 0.01, None, None, None, date(2022, 1, 2), None, None),
    ]
    meters_df = create_dataframe(spark, "meters", [meter_row(0, "Dear")])
    tariffs_df = create_dataframe(spark, "tariffs", tariff_versions)
    savings_df = tariffs.switch_savings(readings_df, meters_df, tariffs_df)
    assert rows_of(savings_df) == [(0, "Dear", 12, "Fair", 7, 2)]
    assert tariffs.cheapest_products(
        readings_df, tariffs_df.filter("tariff_id = 3")
    ).isEmpty()


def test_month_close_cutoff_is_start_of_third_day_of_next_month(spark):
    first, second = half_hourly_readings("2022-01-31T23:00:00Z", [1, 2])
    before_cutoff = datetime(2022, 2, 2, 23, 59, 59)
    cutoff = datetime(2022, 2, 3)
    rows = [
        (1, 1, *first, before_cutoff),
        (2, 1, 5.0, *first[1:], cutoff),
        (3, 1, *second, cutoff),
    ]
    totals_df = history.totals_as_of_close(
        parse_valid_readings(create_dataframe(spark, "raw_readings", rows))
    )
    assert rows_of(totals_df) == [(1, "2022-01", 1, 7, 1, 1)]


def test_month_over_month_compares_only_consecutive_months(totals_of):
    totals_df = totals_of(
        {date(2021, 12, 5): 2.0, date(2022, 1, 5): 3.0, date(2022, 3, 5): 4.0}
    )
    ratios = rows_of(trends.month_over_month(totals_df), "month_label", "usage_ratio")
    assert ratios == [("2021-12", None), ("2022-01", 1.5), ("2022-03", None)]


def test_month_to_date_total_is_correct_across_three_years(totals_of):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(1096)]
    rolling_df = trends.rolling_usage(totals_of(dict.fromkeys(days, 1.0)))
    assert rows_of(rolling_df, "usage_date", "month_to_date_kwh") == [
        (day, day.day) for day in days
    ]


def test_usage_at_exactly_double_or_half_baseline_is_not_flagged(totals_of):
    values = [10.0] * 13 + [99.0, 20.0, 5.0, 20.1, 4.9]
    totals_df = totals_of(
        {date(2022, 1, day): kwh for day, kwh in enumerate(values, 1)}
    )
    anomalies = rows_of(trends.unusual_days(totals_df), "total_kwh", "direction")
    assert anomalies == [(4.9, "low"), (20.1, "high")]


def test_reading_ending_in_year_9999_overlaps_all_later_readings(readings_of):
    long_reading = (1.0, "2022-01-01T00:00:00Z", "9999-12-31T00:00:00Z")
    later_readings = [reading(1.0, f"{year}-06-01T00:00:00Z") for year in (2022, 9999)]
    readings_df = readings_of([long_reading, *later_readings])
    assert rows_of(intervals.overlapping_pairs(readings_df)) == [
        (0, 1, 0, 1800),
        (0, 2, 0, 1800),
    ]


@pytest.mark.parametrize("max_stretches", [1, tariffs.MAX_STRETCHES])
def test_monthly_bill_handles_price_change_and_unpriced_day(
    report, monkeypatch, max_stretches
):
    monkeypatch.setattr(tariffs, "MAX_STRETCHES", max_stretches)
    readings = [
        value
        for day in (1, 2, 3)
        for value in half_hourly_readings(f"2022-01-0{day}T23:00:00Z", [4, 8])
    ]
    tariff_versions = [
        (1, "Night", 0.5, 0.25, "23:30:00", "05:00:00", None, date(2022, 1, 2), 1.0),
        (2, "Night", 1.0, None, None, None, date(2022, 1, 2), date(2022, 1, 2), None),
    ]
    tables = {
        "raw_readings": raw_rows(readings),
        "meters": [meter_row(1, "Night")],
        "tariffs": tariff_versions,
    }
    assert report(queries.monthly_bill, **tables) == [(1, "2022-01", 2, 1, 36, 5 + 12)]


def test_account_rollup_counts_each_meter_once_per_period(report):
    december = date(2021, 12, 31)
    january = date(2022, 1, 1)
    days = [(1, december, 9, 9), (1, december, 1, 4)]
    days += [(1, january, 2, 4), (2, january, 1, 8), (3, january, 5, 5)]
    meters = [meter_row(1), meter_row(2)]
    assert report(
        queries.account_rollup, stored_days=stored_day_rows(*days), meters=meters
    ) == [
        *[(1, period, 1, None, 1, 4, 0.25) for period in ("2021", "2021-12")],
        *[(1, period, 2, None, 3, 12, 0.25) for period in ("2022", "2022-01")],
        (1, "all", 2, None, 4, 16, 0.25),
    ]


def test_row_can_fail_multiple_quality_checks(report):
    noon = "2022-01-01T12:00:00Z"
    # The last row's end time is intentionally malformed.
    duplicate = reading(-1.0, "2022-01-01T13:00:00+01:00", 0)
    rows = raw_rows([reading(1.0, noon), duplicate, (-1.0, noon, "")])
    result = report(
        queries.reading_quality_report, raw_readings=rows, meters=[meter_row(2)]
    )
    assert result == [(1, 3, 1, 1, 1, 1, 1), (2, 0, 0, 0, 0, 0, 0)]


def test_audit_reports_dst_shifts_and_irregular_intervals_outside_bands(report):
    values = [
        (1.0, "00:30", 30),
        (2.0, "05:00", 30),
        (4.0, "23:15", 30),
        (8.0, "04:00", 20 * 60),
    ]
    rows = raw_rows(
        reading(kwh, f"2021-06-01T{start}:00+01:00", minutes)
        for kwh, start, minutes in values
    )
    assert report(queries.clock_and_band_audit, raw_readings=rows) == [
        (1, 1 + 8, 2 + 8, 1, 4, 8)
    ]


def test_reconciliation_classifies_mismatches_between_summary_and_archive(report):
    days = [date(2022, 1, day) for day in (1, 2, 3, 4)]
    rows = raw_rows(reading(2.0, f"{day}T12:00:00Z") for day in days[:3])
    totals = [(0, 9), (0, 2.0004), (1, None), (3, 1)]
    summary = stored_day_rows(*[(1, days[n], 0, kwh) for n, kwh in totals])
    assert report(
        queries.reconcile_summary, raw_readings=rows, stored_days=summary
    ) == [
        (1, days[0], 2, 2.0004, 2, "equal"),
        (1, days[1], 1, None, 2, "differs"),
        (1, days[2], 0, None, 2, "not_stored"),
        (1, days[3], 1, 1, None, "no_readings"),
    ]


def test_arrival_delay_uses_first_arrival_of_each_reading(report):
    first, second = half_hourly_readings("2022-01-01T00:00:00Z", [1, 1])
    day = timedelta(days=1)
    arrivals = [
        (1, first, at(0, 29) + day),
        (1, first, at(0) + 9 * day),
        (1, second, at(0)),
    ]
    arrivals += [(2, first, at(0, 30) + day), (3, first, at(9) + day)]
    rows = [
        (n, meter, *values, loaded_at)
        for n, (meter, values, loaded_at) in enumerate(arrivals)
    ]
    assert report(queries.arrival_delay_report, raw_readings=rows) == [
        (0, 2, 1, 0.5),
        (1, 2, 2, 1),
    ]


def test_load_profile_separates_weekdays_and_weekends(report):
    kwh_by_day = {2: 7.0, 3: 1.0, 4: 2.0, 5: 4.0, 6: 13.0}
    rows = raw_rows(
        reading(kwh, f"2022-01-0{day}T01:30:00Z") for day, kwh in kwh_by_day.items()
    )
    assert report(queries.load_profile, raw_readings=rows) == [
        (1, "weekday", 3, 4, 5, 3),
        (1, "weekend", 3, 1, 7, 7),
    ]


def test_fleet_load_curve_breaks_top_meter_ties_by_lowest_id(report):
    kwh_by_meter = {3: 5.0, 2: 5.0, 1: -1.0}
    start = "2022-01-01T01:00:00+01:00"
    rows = [raw_rows([reading(kwh, start)], n, n)[0] for n, kwh in kwh_by_meter.items()]
    assert report(queries.fleet_load_curve, raw_readings=rows) == [(at(0), 3, 9, 3, 2)]


def test_heavy_hitters_exclude_meters_below_one_thousandth_of_rows(report):
    single_reading = [reading(1.0, "2022-01-01T00:00:00Z")]
    rows = (
        raw_rows(single_reading * 1994, 1)
        + raw_rows(single_reading * 5, 2, 3000)
        + raw_rows(single_reading, 3, 4000)
    )
    assert report(queries.approx_heavy_meters, raw_readings=rows) == [(1, 1994), (2, 5)]


def test_high_load_session_spans_midnight_and_requires_two_half_hours(report):
    rows = raw_rows(half_hourly_readings("2021-12-31T23:30:00Z", [1.5, 2, 3, 1.4, 9]))
    result = report(queries.high_load_sessions, raw_readings=rows)
    assert result == [(1, datetime(2021, 12, 31, 23, 30), at(1), 6.5, 3)]


def test_stuck_meter_run_requires_twelve_equal_readings(report):
    rows = raw_rows(half_hourly_readings("2022-01-01T00:00:00Z", [0] * 12 + [2] * 11))
    assert report(queries.stuck_meter_runs, raw_readings=rows) == [
        (1, at(0), at(6), 12, 0)
    ]


def test_ties_share_a_rank_and_leave_a_gap(report):
    first_day = date(2022, 1, 1)
    second_day = date(2022, 1, 2)
    totals = [
        (1, first_day, 0.1),
        (1, second_day, 0.2),
        (2, first_day, 0.3),
        (3, first_day, 0.1),
        (4, first_day, 9),
    ]
    days = stored_day_rows(*[(meter, day, 0, kwh) for meter, day, kwh in totals])
    assert [
        row[1:] for row in report(queries.monthly_usage_ranking, stored_days=days)
    ] == [
        (1, 0.3, 2, 0.25),
        (2, 0.3, 2, 0.25),
        (3, 0.1, 4, 0),
        (4, 9, 1, 0.75),
    ]


def test_meter_groups_handle_transitive_links_and_skewed_serial_number(spark, tmp_path):
    identifiers = {
        n: (f"P{n}", " unknown" if n % 3 == 0 else f"S{n}") for n in range(3, 903)
    }
    identifiers |= {0: ("p4 ", "S5"), 1: ("S7", ""), 2: (None, "")}
    input_dir = write_tables(
        tmp_path, meters=[(n, 1, *x, None, None) for n, x in identifiers.items()]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    expected_groups = dict.fromkeys(range(3, 903, 3), (3, 300)) | dict.fromkeys(
        [0, 4, 5], (0, 3)
    )
    result = rows_of(queries.linked_meter_groups(session, input_dir))
    assert result == [(n, *expected_groups.get(n, (n, 1))) for n in range(903)]
