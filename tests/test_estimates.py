"""Accuracy tests for the approximate and model-based queries on the largest sample dataset."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_statement
from wattledger.catalog import all_queries
from wattledger.statements import load_statements

EXACT_STATEMENTS = {
    **load_statements("wattledger.analytics", "sql/accuracy"),
    **load_statements("wattledger.models", "sql/accuracy"),
}


@pytest.fixture(scope="module")
def folder(sample_dirs):
    return str(sample_dirs / "sf0.1")


@pytest.fixture
def result(spark, folder):
    return lambda name: all_queries()[name](spark, folder).toArrow().to_pandas()


@pytest.fixture(scope="module")
def exact(folder):
    return lambda name: run_statement(EXACT_STATEMENTS[name], folder).to_pandas()


@pytest.fixture(scope="module")
def shapes(exact):
    means = exact("half_hour_means")
    profiles = means.pivot(index="meter_id", columns="slot_no", values="kwh").dropna()
    profiles = profiles[profiles.sum(axis=1) > 0]
    return profiles.div(profiles.sum(axis=1), axis=0)


def join_with_expected(
    actual: pd.DataFrame, expected: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    joined = actual.merge(expected, on=join_keys, validate="one_to_one")
    assert len(joined) == len(actual) == len(expected)
    return joined


def error_ratio_to_baseline(df: pd.DataFrame, estimate_col: str) -> float:
    np.testing.assert_allclose(df["actual_kwh"], df["true_kwh"])
    assert np.isfinite(df[estimate_col]).all() and (df[estimate_col] >= 0).all()
    mae = df[[estimate_col, "baseline_kwh"]].sub(df["true_kwh"], axis=0).abs().mean()
    return mae[estimate_col] / mae["baseline_kwh"]


def pairwise_distances(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    return np.linalg.norm(left.to_numpy()[:, None] - right.to_numpy(), axis=2)


def test_approx_quantile_rank_error_is_within_tolerance(result, exact):
    expected = exact("sorted_consumption")
    joined = join_with_expected(
        result("approx_consumption_quantiles"), expected, ["month_label", "band"]
    )
    for row in joined.itertuples():
        assert row.reading_count == len(row.kwh)
        for quantile, value in [
            (0.5, row.p50_kwh),
            (0.9, row.p90_kwh),
            (0.99, row.p99_kwh),
        ]:
            ranks = np.flatnonzero(row.kwh == value) + 1
            assert (
                abs(ranks - quantile * len(row.kwh)).min() <= 0.001 * len(row.kwh) + 1
            )


def test_approx_meter_counts_are_within_five_percent(result, exact):
    expected = exact("exact_reporting_meters")
    joined = join_with_expected(
        result("approx_reporting_meters"), expected, ["usage_date"]
    )
    assert (joined["row_count"] == joined["rows"]).all()
    for window_days in (1, 7, 28):
        np.testing.assert_allclose(
            joined[f"meters_{window_days}d"], joined[f"true_{window_days}d"], rtol=0.05
        )


def test_similar_meters_approximate_nearest_neighbours(result, shapes):
    neighbours = result("similar_meters").sort_values(["meter_id", "neighbour_no"])
    distances = pairwise_distances(shapes, shapes)
    np.fill_diagonal(distances, np.inf)
    meter_idx, neighbour_idx = (
        shapes.index.get_indexer(neighbours[name])
        for name in ("meter_id", "neighbour_id")
    )
    assert list(neighbours["meter_id"]) == list(shapes.index.repeat(5))
    np.testing.assert_allclose(
        neighbours["distance"], distances[meter_idx, neighbour_idx]
    )
    assert (
        np.mean(neighbours["distance"] <= 1.25 * np.sort(distances)[:, :5].ravel())
        >= 0.9
    )


def test_clusters_converge_and_explain_most_variance(result, shapes):
    assignments = result("load_shape_clusters").set_index("meter_id").sort_index()
    assert list(assignments.index) == list(shapes.index)
    assert set(assignments["cluster_no"]) == set(range(6))
    distances = pairwise_distances(
        shapes, shapes.groupby(assignments["cluster_no"]).mean()
    )
    assigned_centroid_distances = distances[
        range(len(shapes)), assignments["cluster_no"]
    ]
    np.testing.assert_allclose(assignments["distance"], assigned_centroid_distances)
    assert np.mean(distances.argmin(axis=1) == assignments["cluster_no"]) >= 0.95
    assert (assignments["distance"] ** 2).mean() <= 0.35 * shapes.var(ddof=0).sum()


def test_daily_forecasts_beat_mean_baseline(result, exact):
    held_out = exact("held_out_days")
    joined = join_with_expected(
        result("forecast_daily_usage"), held_out, ["meter_id", "usage_date"]
    )
    assert error_ratio_to_baseline(joined, "forecast_kwh") <= 0.95


def test_fleet_forecasts_beat_mean_baseline(result, exact):
    held_out = exact("held_out_half_hours")
    joined = join_with_expected(result("forecast_fleet_load"), held_out, ["slot_start"])
    assert error_ratio_to_baseline(joined, "forecast_kwh") <= 0.5


def test_gap_estimates_beat_mean_baseline(result, exact):
    expected = exact("withheld_and_missing_half_hours")
    joined = join_with_expected(
        result("estimate_long_gaps"), expected, ["meter_id", "slot_start"]
    )
    assert error_ratio_to_baseline(joined, "estimated_kwh") <= 0.75


def test_charger_detection_meets_auc_threshold(result, exact):
    labels = exact("charger_answers")
    scores = join_with_expected(
        result("detect_car_chargers"), labels, ["meter_id", "has_charger"]
    )
    assert scores["charger_score"].between(0, 1).all()
    by_label = scores.groupby("has_charger")["charger_score"]
    margins = (
        by_label.get_group(True).to_numpy()[:, None]
        - by_label.get_group(False).to_numpy()
    )
    assert np.mean((np.sign(margins) + 1) / 2) >= 0.85


def test_disaggregated_load_sums_to_total_and_reflects_chargers_and_seasons(
    result, exact
):
    totals = exact("totals_to_split")
    joined = join_with_expected(
        result("split_load_by_use"), totals, ["meter_id", "usage_date"]
    )
    components = joined[["standby_kwh", "heating_kwh", "charging_kwh", "other_kwh"]]
    np.testing.assert_allclose(components.sum(axis=1), joined["kwh"], atol=1e-9)
    assert (components[joined["kwh"] >= 0] >= 0).all(axis=None)
    assert (
        joined["shiftable_kwh"]
        .between(0, joined["heating_kwh"] + joined["charging_kwh"] + 1e-9)
        .all()
    )
    charging = joined.groupby("has_charger")["charging_kwh"].mean()
    heating = joined.groupby("month")["heating_kwh"].mean()
    assert charging[True] > 5 * charging[False] and heating[1] > 5 * heating[7]
