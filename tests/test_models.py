"""Tests for the models on small histories with known results, including data leakage checks."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import month

from tests.builders import (
    HALF_HOUR,
    create_dataframe,
    half_hourly_readings,
    meter_row,
    raw_rows,
    reading,
    rows_of,
)
from wattledger.catalog import all_queries
from wattledger.models import chargers, end_uses, forecasts, habits, shapes
from wattledger.operators.readings import deduplicate_readings

MONDAY = date(2021, 11, 1)
QUIET_DAY = [0.1] * 48
CHARGING_DAY = [0.1] * 36 + [3.6] * 4 + [0.1] * 8


@pytest.fixture
def readings_of(spark):
    def build(by_meter):
        rows = [
            row
            for n, values in by_meter.items()
            for row in raw_rows(values, n, n * 10**6)
        ]
        return deduplicate_readings(create_dataframe(spark, "raw_readings", rows))

    return build


@pytest.mark.parametrize(
    "name",
    [name for name, query in all_queries().items() if ".models." in query.__module__],
)
def test_estimates_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, name, awkward_dir, empty_dir
):
    result_df, empty_df = (
        all_queries()[name](spark, input_dir) for input_dir in (awkward_dir, empty_dir)
    )
    estimates = (
        result_df.drop("actual_kwh").toArrow().to_pandas().select_dtypes("float")
    )
    assert len(estimates) and np.isfinite(estimates).all(axis=None)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_daily_forecasts_capture_weekly_seasonality_without_holdout_leakage(spark):
    week = [10.0] * 5 + [4.0] * 2
    histories = {1: week * 4 + [999.0] * 7, 2: [1.0] * 34, 3: [-1.0] * 35}
    rows = [
        (meter, MONDAY + timedelta(n), kwh)
        for meter, days in histories.items()
        for n, kwh in enumerate(days)
    ]
    totals_df = create_dataframe(
        spark, "meter_id bigint, usage_date date, total_kwh double", rows
    )
    result_df = forecasts.backtest_days(totals_df)
    assert [(meter, forecast) for meter, _, _, forecast in rows_of(result_df)] == [
        *[(1, kwh) for kwh in week],
        *[(3, 0)] * 7,
    ]


def test_next_week_forecast_starts_after_latest_day_per_meter(spark):
    week = [10.0] * 5 + [4.0] * 2
    rows = [(1, MONDAY + timedelta(n), kwh) for n, kwh in enumerate(week)] + [
        (2, MONDAY, 3.0)
    ]
    totals_df = create_dataframe(
        spark, "meter_id bigint, usage_date date, total_kwh double", rows
    )
    assert rows_of(forecasts.forecast_next_days(totals_df)) == [
        *[(1, MONDAY + timedelta(n), kwh) for n, kwh in enumerate(week, 7)],
        *[(2, MONDAY + timedelta(n), 3) for n in range(1, 8)],
    ]


def test_fleet_forecasts_capture_daily_seasonality_without_holdout_leakage(spark):
    means = [float(n % 48) for n in range(336)] + [999.0] * 336
    rows = [(datetime(2021, 11, 1) + n * HALF_HOUR, kwh) for n, kwh in enumerate(means)]
    load_curve_df = create_dataframe(
        spark, "slot_start timestamp_ntz, mean_kwh double", rows
    )
    result_df = forecasts.backtest_slots(load_curve_df)
    assert [forecast for _, _, forecast in rows_of(result_df)] == means[:336]


def test_gap_imputation_follows_usage_profile_without_holdout_leakage(readings_of):
    daily_profile = [0.1] * 24 + [1.0] * 24
    history = half_hourly_readings(
        "2021-11-01T00:00:00Z", daily_profile * 14 + [99.0] * 48 + daily_profile
    )
    history = history[:22] + history[27:100] + history[104:]
    holdout_only = [reading(99.0, "2021-11-15T20:00:00Z")]
    result_df = habits.fill_long_gaps(readings_of({1: history, 2: holdout_only}))
    estimates = [estimate for *_, estimate in rows_of(result_df)]
    assert estimates == pytest.approx(
        daily_profile[22:27] + daily_profile + [1.0], rel=0.01
    )


def test_meter_label_does_not_leak_into_its_charger_score(spark, readings_of):
    def compute_scores(labels):
        meters_df = create_dataframe(
            spark, "meters", [meter_row(n, None, labels[n]) for n in labels]
        )
        return dict(
            rows_of(
                chargers.score_charger_likelihood(readings_df, meters_df),
                "meter_id",
                "charger_score",
            )
        )

    true_labels = {n: n % 2 == 1 for n in range(20)}
    usage_by_label = {True: CHARGING_DAY, False: QUIET_DAY}
    histories = {
        n: half_hourly_readings("2021-11-01T00:00:00Z", usage_by_label[true_labels[n]])
        for n in true_labels
    }
    readings_df = readings_of(
        {**histories, 20: [reading(9.0, "2021-11-01T00:00:00Z", minutes=1440)]}
    )

    scores = compute_scores({**true_labels, 20: None})
    mislabelled_scores = compute_scores({**true_labels, 1: False})
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[20] < 0.1
    assert mislabelled_scores[1] == pytest.approx(scores[1], abs=1e-12)
    assert set(compute_scores({1: True, 2: None, 3: True}).values()) == {0.5}


def test_clustering_handles_fewer_distinct_shapes_than_clusters(spark):
    rows = [(1, [0.75, 0.25]), (2, [0.75, 0.25]), (3, [0.5, 0.5])]
    result_df = shapes.cluster_load_shapes(
        create_dataframe(spark, "meter_id bigint, shape array<double>", rows)
    )
    first, second, third = rows_of(result_df)
    assert first[1] == second[1] != third[1]
    assert first[2] == second[2] == third[2] == 0


def test_evening_charging_is_detected_as_shiftable_load(spark, readings_of):
    history = half_hourly_readings(
        "2021-07-01T00:00:00+01:00", QUIET_DAY * 5 + CHARGING_DAY
    )
    end_uses_df = end_uses.disaggregate_end_uses(
        readings_of({1: history}), create_dataframe(spark, "meters", [])
    )
    kwh_columns = ["standby_kwh", "charging_kwh", "other_kwh", "shiftable_kwh"]
    *_, last_day = rows_of(end_uses_df, "usage_date", *kwh_columns)
    assert last_day[1:] == pytest.approx((4.8, 14, 0, 14), abs=1e-9)


def test_seasonal_usage_is_attributed_to_heating(spark, readings_of):
    history = []
    for day_offset in range(0, 365, 4):
        seasonal_factor = (1 + math.cos(2 * math.pi * (day_offset - 19) / 365)) / 2
        day = date(2021, 1, 1) + timedelta(day_offset)
        history += half_hourly_readings(
            f"{day}T00:00:00Z", [0.1] * 28 + [0.2 + 0.3 * seasonal_factor] * 20
        )
    end_uses_df = end_uses.disaggregate_end_uses(
        readings_of({1: history}), create_dataframe(spark, "meters", [])
    )
    by_month = dict(
        rows_of(end_uses_df.groupBy(month("usage_date")).avg("heating_kwh"))
    )
    assert by_month[1] == pytest.approx(6, rel=0.1) and by_month[7] < 0.3


def test_forecast_uses_history_older_than_twelve_weeks(spark):
    rows = [(1, MONDAY - timedelta(age), 5.0) for age in range(84, 300)] + [
        (1, MONDAY, 1.0)
    ]
    totals_df = create_dataframe(
        spark, "meter_id bigint, usage_date date, total_kwh double", rows
    )
    assert (
        rows_of(forecasts.forecast_next_days(totals_df), "forecast_kwh") == [(5,)] * 7
    )


def test_clustering_iterates_until_assignments_converge(spark):
    points = np.random.default_rng(2).uniform(size=(200, 2))
    shapes_df = create_dataframe(
        spark, "meter_id bigint, shape array<double>", enumerate(points.tolist())
    )
    result_df = shapes.cluster_load_shapes(shapes_df, settled=0.99, steps=1)
    assignments = np.array(
        [cluster_no for _, cluster_no in rows_of(result_df, "meter_id", "cluster_no")]
    )
    centroids = np.stack(
        [points[assignments == cluster_no].mean(0) for cluster_no in range(6)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == assignments
        )
        >= 0.99
    )
