"""Tests for JDBC tables, using the embedded Derby database that ships with Spark."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tests.builders import create_dataframe, rows_of
from wattledger.sources.database import CONFIG_PREFIX, Database


@pytest.fixture
def database(spark):
    return Database.in_process(spark)


@pytest.fixture
def machine_in_london(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/London"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_round_trip_preserves_ids_values_and_dst_timestamps(
    spark, database, machine_in_london
):
    nonexistent = datetime(2021, 3, 28, 1, 30)
    ambiguous = datetime(2021, 10, 31, 1, 30, 0, 1)
    rows = [
        (-(2**63), 1, 0.1 + 0.2, nonexistent, ambiguous),
        (2**63 - 1, 2**53 + 1, -1e-300, ambiguous, nonexistent),
    ]
    readings = create_dataframe(spark, "staged_readings", rows)
    database.create_table("readings", readings, required=readings.columns)
    assert (
        rows_of(database.read_table("readings", readings.schema, "staged_id")) == rows
    )
    assert (
        dict(spark.read.jdbc(database.url, "readings").dtypes)["end_time"]
        == "timestamp"
    )


def test_replace_rows_in_existing_table_is_idempotent_on_task_retry(spark, database):
    schema = "id int, note string, seen timestamp_ntz"
    original_save = Database._save
    rows = [
        (1, None, None),
        (2, "é", datetime(2022, 1, 1)),
        (2, "é", datetime(2022, 1, 1)),
    ]

    def save_twice(*args, **options):
        for _ in range(1 + (options.get("mode") == "append")):
            original_save(*args, **options)

    database.replace_rows(
        "report", create_dataframe(spark, schema, [(9, "yesterday", None)])
    )
    with patch.object(Database, "_save", save_twice):
        database.replace_rows("report", report := create_dataframe(spark, schema, rows))
    assert rows_of(database.read_table("report", report.schema, "id")) == rows


def test_required_columns_reject_nulls(spark, database):
    with pytest.raises(PySparkException, match="kwh is null"):
        database.create_table(
            "use", create_dataframe(spark, "id int, kwh double", [(1, None)]), ["kwh"]
        )
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    metadata = (
        connection.createStatement().executeQuery("SELECT * FROM use").getMetaData()
    )
    assert [metadata.isNullable(1), metadata.isNullable(2)] == [1, 0]
    connection.close()


def test_connection_error_does_not_leak_password(spark):
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:derby:memory:absent",
        "user": "nobody",
        "password": "made-up",
    }
    for name, value in settings.items():
        spark.conf.set(f"{CONFIG_PREFIX}.{name}", value)
    database = Database.from_settings(spark)
    for name in settings:
        spark.conf.unset(f"{CONFIG_PREFIX}.{name}")

    assert (database.user, database.password) == ("nobody", "made-up")
    with pytest.raises(ConnectionError, match="cannot reach") as exc_info:
        database.create_table("numbers", spark.range(1))
    assert "made-up" not in f"{exc_info.value} {database}"
