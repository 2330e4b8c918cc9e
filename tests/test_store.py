"""Tests for tables, stores, scratch space and backups."""

import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.builders import body, create_dataframe, page_row, ramp_day, raw_rows, rows_of
from tests.interruptions import run_with_stops
from wattledger.plans import archive, backups, ingest, update
from wattledger.sources.folders import Folder, scratch_folder
from wattledger.sources.store import Store
from wattledger.sources.table import Step

JANUARY = date(2022, 1, 10)
FEBRUARY = date(2022, 2, 10)


@pytest.fixture
def days(spark):
    def build_daily_df(*totals):
        rows = [(n, 1, day, None, 0.0, kwh) for n, (day, kwh) in enumerate(totals)]
        return create_dataframe(spark, "stored_days", rows)

    return build_daily_df


def collect_totals(df):
    return rows_of(df, "usage_date", "total_kwh")


def test_repeated_init_preserves_existing_rows(spark, tmp_path, days):
    with pytest.raises(FileNotFoundError, match="init"):
        Store.open(spark, str(tmp_path))
    Store.init(spark, str(tmp_path)).daily.append(days((JANUARY, 1.0)))
    assert collect_totals(Store.init(spark, str(tmp_path)).daily.read()) == [
        (JANUARY, 1)
    ]


def test_uncommitted_write_is_not_visible(store, days):
    assert run_with_stops(lambda: store.daily.append(days((JANUARY, 1.0)))) == 1
    assert collect_totals(store.daily.read()) == [(JANUARY, 1)]


def test_failed_write_preserves_existing_rows(store, days):
    store.daily.replace(days((JANUARY, 1.0)))
    with pytest.raises(PySparkException, match="daily.meter_id is null"):
        store.daily.replace(days((FEBRUARY, 2.0)).drop("meter_id"))
    assert collect_totals(store.daily.read()) == [(JANUARY, 1)]


def test_append_is_idempotent_per_step(store, days):
    for position in (1, 1, 2, 1):
        store.daily.append(days((JANUARY, float(position))), Step("job", position))
    assert collect_totals(store.daily.read()) == [(JANUARY, 1), (JANUARY, 2)]


def test_rewrite_writes_only_affected_keys(store, days):
    store.daily.replace(days((None, 0.0), (JANUARY, 1.0), (FEBRUARY, 2.0)))
    snapshot_df = store.daily.read()
    store.daily.rewrite(days((FEBRUARY, 0.0)), lambda df: df.limit(0))
    assert collect_totals(store.daily.read()) == [(None, 0), (JANUARY, 1)]
    assert snapshot_df.count() == 3
    assert [batch.rows for batch in store.daily.batches()] == [3, 1]


def test_upsert_replaces_earlier_rows_by_key_but_not_later_appends(store, days):
    store.daily.append(days((JANUARY, 1.0), (JANUARY, 2.0), (FEBRUARY, 3.0)))
    store.daily.put(days((JANUARY, 4.0)))
    store.daily.append(days((JANUARY, 5.0)))
    assert collect_totals(store.daily.read()) == [
        (JANUARY, 4),
        (JANUARY, 5),
        (FEBRUARY, 3),
    ]


def test_read_near_filters_dates_and_prunes_partitions(store, days):
    first_day, middle_day, last_day = (date(2022, 1, day) for day in (10, 11, 12))
    store.daily.replace(days((first_day, 1.0), (middle_day, 2.0), (last_day, 3.0)))
    store.daily.append(days((FEBRUARY, 4.0)))
    pruned_df = store.daily.read_near(days((first_day, 0.0), (last_day, 0.0)))
    assert collect_totals(pruned_df) == [(first_day, 1), (last_day, 3)]
    assert all("part=202201" in path for path in pruned_df.inputFiles())


def test_long_commit_history_is_listed_once(spark, store, days):
    for position in range(1, 51):
        store.daily.record(Step("job", position))
    daily = Store(spark, store.location.path).daily
    with patch.object(
        Folder, "glob", autospec=True, side_effect=Folder.glob
    ) as mock_glob:
        daily.put(days((JANUARY, 1.0)), Step("job", 51))
        assert (daily.position("job"), collect_totals(daily.read())) == (
            51,
            [(JANUARY, 1)],
        )
    assert mock_glob.call_count == 1


def test_files_are_sorted_by_date(store, days):
    dates = [date(2022, 1, day) for day in range(1, 29)]
    store.daily.replace(days(*[(day, 1.0) for day in reversed(dates)]))
    (path,) = Path(store.location.path).rglob("part-*.parquet")
    assert pq.ParquetFile(path).read()["usage_date"].to_pylist() == dates


def test_store_works_after_superseded_folders_are_removed(spark, store, tmp_path):
    half_day_pages = [
        page_row(1, body(ramp_day()[:24])),
        page_row(2, body(ramp_day()[24:])),
    ]
    morning_df = create_dataframe(spark, "api_pages", half_day_pages[:1])
    ingest.ingest_to_inbox(store, morning_df)
    with pytest.raises(ValueError, match="no job has taken"):
        ingest.trim_inbox(store)
    update.update(store, morning_df)
    archive.compact_store(store)
    ingest.trim_inbox(store)

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded]

    superseded = store.superseded()
    assert {
        Path(path).relative_to(store.location.path).parts[0] for path in superseded
    } == {
        "archive",
        "daily",
        "inbox",
        "staging",
    }
    vacuumed_store = Store(
        spark,
        shutil.copytree(
            store.location.path, tmp_path / "tidy", ignore=ignore_superseded
        ),
    )
    update.update(vacuumed_store, create_dataframe(spark, "api_pages", half_day_pages))
    assert rows_of(vacuumed_store.days()) == [(1, date(2022, 1, 1), 1132, 44, 1176)]
    assert vacuumed_store.archive.read().count() == 48


def test_store_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, str(tmp_path / "store[1]"))


def test_scratch_folder_uses_shared_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert scratch_folder(cluster_session, "rows").path.startswith("hdfs:///shared/")
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")


def test_backup_is_never_overwritten(store, days):
    store.daily.replace(days((JANUARY, 1.0)))
    backup = backups.create_backup(store, taken_at=datetime(2022, 2, 4, 3, 15))
    assert (
        backup.folder.path == f"{store.location.path}/backups/backup04-02-2022_03_15_00"
    )
    store.daily.replace(days((JANUARY, 2.0)))
    with pytest.raises(FileExistsError):
        backups.create_backup(store, taken_at=backup.taken_at)
    assert collect_totals(backup.read("daily")) == [(JANUARY, 1)]


def test_restore_uses_latest_complete_backup(store, days, tmp_path):
    backup_dir = tmp_path / "copies"
    with pytest.raises(FileNotFoundError):
        backups.restore_tables(store, str(backup_dir))
    for kwh, taken_at in [(1.0, datetime(2022, 1, 31)), (2.0, datetime(2022, 2, 1))]:
        store.daily.replace(days((JANUARY, kwh)))
        backups.create_backup(store, str(backup_dir), taken_at)
    days((JANUARY, 3.0)).write.parquet(
        str(backup_dir / "backup02-02-2022_00_00_00" / "daily")
    )
    store.daily.replace(days((FEBRUARY, 0.0)))

    backup_files = sorted(backup_dir.rglob("*"))
    assert backups.restore_tables(store, str(backup_dir)).taken_at == datetime(
        2022, 2, 1
    )
    assert collect_totals(store.daily.read()) == [(JANUARY, 2)]
    assert sorted(backup_dir.rglob("*")) == backup_files


def test_restored_archive_accepts_new_corrections(spark, store, tmp_path):
    def apply_correction(target_store, kwh):
        _, start, end = ramp_day()[0]
        raw_df = create_dataframe(
            spark, "raw_readings", raw_rows([(float(kwh), start, end)], first_id=kwh)
        )
        archive.compact_archive(target_store, raw_df)

    for kwh in (1, 2, 3):
        apply_correction(store, kwh)
    backups.create_backup(store, str(tmp_path / "copies"))
    restored_store = Store(spark, str(tmp_path / "other"))
    backups.roll_back(restored_store, str(tmp_path / "copies"))
    apply_correction(restored_store, 4)
    assert rows_of(restored_store.readings(), "consumption") == [(4,)]


def test_pages_ingested_since_backup_are_reprocessed_after_rollback(spark, store):
    morning_df, evening_df = (
        create_dataframe(spark, "api_pages", [page_row(n, body(readings))])
        for n, readings in enumerate([ramp_day()[:24], ramp_day()[24:]])
    )
    update.update(store, morning_df)
    backup = backups.create_backup(store)
    update.update(store, evening_df)

    backup_files = sorted(Path(backup.folder.path).rglob("*"))
    with patch.object(Folder, "touch", side_effect=OSError), pytest.raises(OSError):
        backups.roll_back(store)
    assert collect_totals(Store(spark, store.location.path).days()) == [
        (date(2022, 1, 1), 1176)
    ]
    backups.roll_back(store)
    assert collect_totals(store.days()) == [(date(2022, 1, 1), 300)]
    assert sorted(Path(backup.folder.path).rglob("*")) == backup_files

    update.update(store, morning_df.union(evening_df))
    assert store.archive.read().count() == 48
    assert collect_totals(store.days()) == [(date(2022, 1, 1), 1176)]


def test_late_corrections_apply_after_inbox_trim(spark, store):
    readings = ramp_day()
    archive.compact_archive(
        store, create_dataframe(spark, "raw_readings", raw_rows(readings[1:]))
    )
    first_page_df = create_dataframe(
        spark, "api_pages", [page_row(1, body([readings[0], (12.0, *readings[1][1:])]))]
    )
    update.update(store, first_page_df)
    ingest.trim_inbox(store)
    assert store.inbox.read(["ok"]).isEmpty()
    assert update.apply_late_corrections(store, first_page_df).count() == 2

    # The corrections job is now an inbox consumer, so trimming retains pages it has not processed.
    second_page_df = create_dataframe(
        spark, "api_pages", [page_row(2, body([(13.0, *readings[2][1:])]))]
    )
    update.update(store, second_page_df)
    ingest.trim_inbox(store)
    assert rows_of(
        update.apply_late_corrections(store, second_page_df.limit(0)), "new_kwh"
    ) == [(13,)]
