"""Tests that task sizes stay bounded and only relevant rows are shuffled as tables grow."""

import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    arrow_table,
    create_dataframe,
    half_hourly_readings,
    ramp_day,
    raw_rows,
    reading,
    rows_of,
    write_tables,
)
from tests.compare import assert_same_rows
from wattledger.catalog import all_queries
from wattledger.operators import joins
from wattledger.operators.readings import deduplicate_readings, parse_valid_readings
from wattledger.plans import archive, backups, migrations, refresh, retention
from wattledger.session import ROWS_PER_TASK, tune_partition_sizes
from wattledger.sources.dataset import Dataset, read_input
from wattledger.sources.layout import MERGED_ARCHIVE
from wattledger.sources.store import CORRECT, Store
from wattledger.sources.table import Table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
RAMP = ramp_day()
TWO_METERS = raw_rows(RAMP) + raw_rows(RAMP, meter_id=2, first_id=49)
CORRECTION = raw_rows([(11.0, *RAMP[0][1:])], first_id=97)


@pytest.fixture
def session(spark):
    """Return an isolated Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


@pytest.fixture
def store(session, tmp_path):
    return Store(session, str(tmp_path / "store"))


@pytest.fixture
def raw(session):
    return lambda rows: create_dataframe(session, "raw_readings", rows)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def last_write(plan_of):
    """Yield a function returning the physical plan of the last DataFrame written to a table."""
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        yield lambda: plan_of(write_spy.call_args.args[2])


def count_bloom_filter_joins(plan):
    return sum(
        "BroadcastHashJoin" in line and "_bits" in line for line in plan.splitlines()
    )


def rows_per_partition(df):
    return [
        size for (size,) in rows_of(df.groupBy(spark_partition_id()).count(), "count")
    ]


def test_large_store_lowers_split_size_but_never_raises_it(session, store, raw):
    archive.compact_archive(store, raw(TWO_METERS))
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    with patch("wattledger.session.ROWS_PER_TASK", 20):
        assert store.archive.read().rdd.getNumPartitions() > 4
        session.conf.set(MAX_PARTITION_BYTES_KEY, "100b")
        assert store.archive.read().count() == 96
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "100"


def test_archive_backup_and_restored_copy_are_sorted_and_compressed(store, raw):
    archive.compact_archive(store, raw(TWO_METERS[::-1]))
    backups.create_backup(store)
    backups.roll_back(store)
    paths = list(Path(store.location.path).glob("**/archive/**/part-*.parquet"))
    assert len(paths) == 3
    for file in map(pq.ParquetFile, paths):
        assert file.read()["reading_id"].to_pylist() == list(range(1, 97))
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    "name",
    [
        "stuck_meter_runs",
        "approx_consumption_quantiles",
        "clock_and_band_audit",
        "high_load_sessions",
        "load_profile",
        "reading_quality_report",
        "standby_load",
        "daily_summary",
    ],
)
def test_larger_archive_is_aggregated_in_more_tasks(spark, session, tmp_path, name):
    values = [n // 20 % 5 for n in range(4000)]
    data_dir = write_tables(
        tmp_path, raw_readings=raw_rows(half_hourly_readings(RAMP[0][1], values))
    )
    query = all_queries()[name]
    with patch("wattledger.session.ROWS_PER_TASK", 250):
        actual = query(session, data_dir)
    readings = deduplicate_readings(
        read_input(session, "raw_readings", f"{data_dir}/raw_readings.*")
    )
    partition_sizes = rows_of(readings.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) <= (500,)
    assert_same_rows(actual, query(spark, data_dir).toArrow())


@pytest.mark.parametrize(
    "name",
    [
        "approx_consumption_quantiles",
        "clock_and_band_audit",
        "high_load_sessions",
        "reading_quality_report",
        "daily_summary",
        "standby_load",
        "load_profile",
    ],
)
def test_large_row_group_is_split_across_tasks(spark, session, tmp_path, plan_of, name):
    original = half_hourly_readings(RAMP[0][1], [9.0] * 1999)
    corrected = half_hourly_readings(RAMP[0][1], [n // 20 % 5 for n in range(2001)])
    data_dir = write_tables(tmp_path, raw_readings=raw_rows(original + corrected))
    query = all_queries()[name]
    with patch("wattledger.session.ROWS_PER_TASK", 500):
        actual = query(session, data_dir)
        raw_df = Dataset(session, data_dir)["raw_readings"]
    assert rows_per_partition(raw_df) == [2000, 2000]
    assert plan_of(actual).count("% 2) = ") >= 2
    assert_same_rows(actual, query(spark, data_dir).toArrow())


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
@pytest.mark.parametrize(
    "name",
    [
        "clock_and_band_audit",
        "high_load_sessions",
        "load_profile",
        "reading_quality_report",
        "standby_load",
        "daily_summary",
    ],
)
def test_shuffle_partitions_scale_without_aqe_coalescing(
    spark, session, tmp_path, plan_of, name, switch
):
    session.conf.set(f"spark.sql.adaptive.{switch}", "false")
    values = [n // 20 % 5 for n in range(4000)]
    data_dir = write_tables(
        tmp_path, raw_readings=raw_rows(half_hourly_readings(RAMP[0][1], values))
    )
    query = all_queries()[name]
    with patch("wattledger.session.ROWS_PER_TASK", 250):
        actual = query(session, data_dir)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plan_of(actual)
    )
    assert min(map(int, partition_counts)) >= 4000 // 250
    assert max(rows_per_partition(Dataset(session, data_dir).readings())) <= 500
    assert_same_rows(actual, query(spark, data_dir).toArrow())


def test_shuffle_partitions_increase_only_without_coalescing_and_never_decrease(
    session,
):
    tune_partition_sizes(session, 600 * ROWS_PER_TASK)
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"
    session.conf.set("spark.sql.adaptive.enabled", "FALSE")
    for num_tasks in (600, 10):
        tune_partition_sizes(session, num_tasks * ROWS_PER_TASK)
        assert session.conf.get("spark.sql.shuffle.partitions") == "600"


def test_splits_only_oversized_files_and_returns_each_row_once(session, tmp_path):
    rows = raw_rows(half_hourly_readings(RAMP[0][1], range(2500))) * 2
    table_dir = tmp_path / "raw_readings.parquet"
    table_dir.mkdir()
    for name, file_rows in {
        "large": rows[:4500],
        "small": rows[4500:],
        "empty": [],
    }.items():
        pq.write_table(
            arrow_table("raw_readings", file_rows), table_dir / f"{name}.parquet"
        )
    with patch("wattledger.session.ROWS_PER_TASK", 500):
        raw_df = Dataset(session, tmp_path)["raw_readings"]
    assert rows_per_partition(raw_df) == [500, 1500, 1500, 1500]
    assert rows_of(raw_df) == sorted(rows)


@pytest.mark.parametrize("words, most", [(1, 1000), (1 << 19, 40)])
def test_bloom_filter_has_no_false_negatives_at_any_size(session, words, most):
    df = session.range(1000)
    matching_ids = range(0, 1000, 25)
    with patch.object(joins, "SIEVE_WORDS", words):
        candidates, unmatched = map(
            rows_of, joins.split_by_bloom_filter(df, session.range(0, 1000, 25), "id")
        )
    assert sorted(candidates + unmatched) == rows_of(df)
    assert set(zip(matching_ids)) <= set(candidates) and len(candidates) <= most


def test_merge_joins_only_rows_near_end_only_readings(session, store, raw, last_write):
    end_rows = [
        (1, 1, 9.0, datetime(2022, 1, 1, 0, 30)),
        (2, 1, 7.0, datetime(2022, 1, 2, 0, 30)),
    ]
    migrations.merge_archives(
        store, raw(TWO_METERS), create_dataframe(session, "end_readings", end_rows)
    )
    assert count_bloom_filter_joins(last_write()) == 3
    merged_df = store.table(MERGED_ARCHIVE).read()
    assert rows_of(merged_df.selectExpr("count(*)", "sum(disputed_kwh)")) == [(97, 9)]


def test_uncorrected_days_bypass_join_when_corrections_exceed_broadcast_limit(
    store, raw, plan_of
):
    for rows in (TWO_METERS, CORRECTION):
        archive.compact_archive(store, raw(rows))
    with patch.object(joins, "MAX_BROADCAST_ROWS", 0):
        readings = store.readings()
    assert count_bloom_filter_joins(plan_of(readings)) == 2
    assert rows_of(readings.groupBy("meter_id").sum("consumption")) == [
        (1, 1186),
        (2, 1176),
    ]


def test_refresh_shuffles_only_changed_days(store, raw, last_write):
    archive.compact_archive(store, raw(TWO_METERS))
    archive.upsert_readings(store, parse_valid_readings(raw(CORRECTION)), CORRECT)
    refresh.refresh_summary(store)
    assert count_bloom_filter_joins(last_write()) == 1
    assert rows_of(store.days()) == [(1, date(2022, 1, 1), 1142, 44, 1186)]


def test_corrections_join_only_archive_rows_for_affected_days(store, raw, plan_of):
    archive.compact_archive(store, raw(TWO_METERS))
    latest_df = archive.deduplicate_versions(parse_valid_readings(raw(CORRECTION)))
    changes_df = archive.build_change_records(store.archive, latest_df, CORRECT)
    plan = plan_of(changes_df)
    assert count_bloom_filter_joins(plan) == 1 and plan.count("SortMergeJoin") == 1
    assert rows_of(changes_df, "meter_id", "replaced_kwh", "is_newer") == [(1, 1, True)]


def test_timestamps_are_aggregated_as_deltas_and_restored_exactly(store, raw, plan_of):
    # The UTC offsets and interval durations are synthetic test values.
    longest_interval = (1.0, "2022-01-01T00:00:00Z", "9999-12-31T23:59:59Z")
    negative_interval = (2.0, "2022-01-01T05:45:00+05:45", "1600-01-01T00:00:01-2359")
    raw_df = raw(raw_rows([longest_interval, negative_interval]))
    plan = plan_of(archive.deduplicate_versions(parse_valid_readings(raw_df)))
    assert plan.count("partial_max_by") == 4 and " - start_utc" in plan

    archive.compact_archive(store, raw_df)
    assert rows_of(
        store.archive.read(), "start_wall", "end_wall", "end_utc", "cursor_utc"
    ) == [
        (
            datetime(2022, 1, 1, 5, 45),
            datetime(1600, 1, 1, 0, 0, 1),
            datetime(1600, 1, 1, 23, 59, 1),
            datetime(9999, 12, 31, 23, 59, 59),
        )
    ]


def test_expiry_skips_parsing_rows_well_after_cutoff(store, raw, last_write):
    store.raw_archive.replace(raw(raw_rows(RAMP + ramp_day("2022-01-04"))))
    retention.expire_readings(store, date(2022, 1, 2))
    plan = last_write()
    assert ">= 2022-01-04" in plan and ">= 2021-12-31" in plan
    assert store.raw_archive.read().count() == 48


def test_retention_summary_avoids_sort_until_fetched_readings_are_appended(
    store, raw, plan_of
):
    store.raw_archive.replace(raw(raw_rows(RAMP)))
    summary_df = retention.summarise_retention(store)
    assert "SortAggregate" not in plan_of(summary_df)
    assert rows_of(summary_df, "kept_kwh") == [(1176,)]

    fetched_df = raw(raw_rows([reading(11.0, RAMP[0][1])])).withColumnRenamed(
        "reading_id", "page_id"
    )
    store.raw_archive.append(fetched_df)
    assert rows_of(retention.summarise_retention(store), "kept_kwh") == [(1186,)]
