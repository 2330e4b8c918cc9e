"""Tests for the physical plans, which determine how the queries scale to large tables."""

import re

import pytest

from wattledger.analytics import queries
from wattledger.catalog import all_queries

REPORTS = [
    name
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that explains a query as if no table were small enough to broadcast."""
    monkeypatch.setattr("wattledger.operators.joins.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("wattledger.operators.joins.MAX_HOT_KEYS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        all_queries()[name](session, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_archive_rescans_python_udfs_cross_joins_and_broadcasts(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("start_time:string") <= 1
    for operator in ("Python", "InPandas", "CartesianProduct", "Broadcast"):
        assert operator not in plan


def test_daily_summary_scans_once_and_partially_deduplicates_before_shuffle(plan_of):
    plan = plan_of("daily_summary")
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "partial_max_by" in plan.rsplit("Exchange", 1)[1]
    assert "Sort" not in plan and "loaded_at" not in plan


@pytest.mark.parametrize(
    "name", ["daily_summary", "year_daily_peak", "normalize_readings"]
)
def test_each_timestamp_is_parsed_once(plan_of, name):
    assert plan_of(name).count("RLIKE") == 2


@pytest.mark.parametrize(
    "name",
    [
        "range_total",
        "month_daily_totals",
        "year_daily_totals",
        "daily_summary",
        "tariff_cost",
    ],
)
def test_period_filters_are_pushed_down_to_scan(plan_of, name):
    assert "GreaterThanOrEqual(start_time," in plan_of(name)


@pytest.mark.parametrize(
    "name", ["monthly_report", "weekly_report", "year_daily_offpeak"]
)
def test_simple_aggregations_shuffle_once(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


@pytest.mark.parametrize("name", ["tariff_cost", "monthly_bill", "cheapest_tariff"])
def test_readings_are_aggregated_by_day_before_joins(plan_of, name):
    join_input_plan = plan_of(name).rsplit("Join", 1)[1]
    assert re.search(
        r"HashAggregate\(keys=\[meter_id#\w+, usage_date#\w+\]", join_input_plan
    )
