"""Tests that exact queries return the same rows as their reference SQL statements."""

import pytest

from tests.compare import assert_same_rows, run_statement
from wattledger.catalog import all_queries
from wattledger.statements import load_statements

STATEMENTS = {
    **load_statements("wattledger.analytics"),
    **load_statements("wattledger.plans"),
    **load_statements("wattledger.streaming"),
}


@pytest.mark.parametrize(
    "name",
    [
        "account_coincident_peak",
        "cheapest_tariff",
        "incremental_fetch_stage",
        "monthly_bill",
        "tariff_cost",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, monkeypatch, awkward_dir, name
):
    monkeypatch.setattr("wattledger.operators.joins.MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual_df = all_queries()[name](session, awkward_dir)
    assert_same_rows(actual_df, run_statement(STATEMENTS[name], awkward_dir))
