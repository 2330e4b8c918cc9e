"""Create and restore timestamped backups of a store.

A backup is a folder of plain Parquet tables plus each job's progress records. Its marker file is
written last, so an interrupted backup is never mistaken for a complete one.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from wattledger.session import run_concurrently
from wattledger.sources import layout
from wattledger.sources.folders import COMPRESSION, Folder
from wattledger.sources.store import (
    FINISHED_MARKER,
    RESTORED_PREFIX,
    STREAM_PROGRESS,
    Store,
)
from wattledger.sources.table import Table

# Backups are named by creation time, in day-first format.
BACKUP_NAME_FORMAT = "backup%d-%m-%Y_%H_%M_%S"

# No job reads these tables incrementally, so they can be restored individually.
RESTORABLE_TABLES = ["daily", "daily_ymd", "tariff", "meters"]

_PROGRESS_FOLDER = "_progress"


@dataclass(frozen=True)
class Backup:
    """A backup folder and its creation time."""

    folder: Folder
    taken_at: datetime

    def read(self, table: str) -> DataFrame:
        """Read a table from this backup."""
        return self.folder.spark.read.parquet((self.folder / table).path)


def create_backup(
    store: Store, location: str | None = None, taken_at: datetime | None = None
) -> Backup:
    """Copy the whole store into a new backup, by default under `<store>/backups`."""
    written_tables = {
        name: table for name, table in store.tables.items() if table.version()
    }
    progress = {name: table.markers for name, table in written_tables.items()}
    return write_backup(
        {name: table.scan(table.live()) for name, table in written_tables.items()},
        _resolve_backup_location(store, location),
        taken_at or datetime.now(UTC),
        progress | {STREAM_PROGRESS: store.folder / STREAM_PROGRESS},
    )


def write_backup(
    tables: Mapping[str, DataFrame],
    location: Folder,
    taken_at: datetime,
    progress: Mapping[str, Folder] | None = None,
) -> Backup:
    """Write tables and any progress records to a new backup folder, failing if it exists."""
    folder = location / taken_at.strftime(BACKUP_NAME_FORMAT)
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    copy_tasks = [
        partial(df.write.parquet, (folder / name).path, compression=COMPRESSION)
        for name, df in tables.items()
    ]
    if progress is not None:
        (progress_folder := folder / _PROGRESS_FOLDER).create()
        copy_tasks += [
            partial(source.copy_to, progress_folder / name)
            for name, source in progress.items()
        ]
    run_concurrently(location.spark, copy_tasks)
    folder.touch(FINISHED_MARKER)
    return Backup(folder, taken_at)


def list_finished_backups(location: Folder) -> list[Backup]:
    """List the finished backups in `location`, oldest first. Names do not sort chronologically."""
    backups = []
    for name, _ in location.glob(f"backup*/{FINISHED_MARKER}"):
        try:
            backups.append(
                Backup(location / name, datetime.strptime(name, BACKUP_NAME_FORMAT))
            )
        except ValueError:
            continue
    return sorted(backups, key=lambda backup: backup.taken_at)


def roll_back(store: Store, location: str | None = None) -> Backup:
    """Roll the whole store back to the latest finished backup and return that backup.

    Tables, cursors, seen pages and job and stream progress are restored together, so later data is
    simply reprocessed. Everything is copied to a new folder that becomes active only once complete;
    until then the store is unchanged, and an interrupted run can be retried.
    """
    latest = _get_latest_backup(store, location)
    progress = latest.folder / _PROGRESS_FOLDER
    if not progress.exists():
        raise ValueError(f"{latest.folder.path} holds single tables, not a whole store")
    attempts = [
        int(name.removeprefix(RESTORED_PREFIX))
        for (name,) in store.location.glob(f"{RESTORED_PREFIX}*")
    ]
    folder = store.location / f"{RESTORED_PREFIX}{max(attempts, default=0) + 1:06d}"

    def restore_table(table: Table) -> None:
        df = latest.read(table.spec.name).sortWithinPartitions(
            "batch", "part", "_position"
        )
        df.write.partitionBy("batch", "part").parquet(
            table.folder.path, compression=COMPRESSION
        )
        (progress / table.spec.name).copy_to(table.markers)
        for batch in table.live():
            table.folder_of(batch.number).create()

    tables = [
        Table(folder, spec) for spec in layout.TABLES if (progress / spec.name).exists()
    ]
    run_concurrently(store.spark, [partial(restore_table, table) for table in tables])
    (progress / STREAM_PROGRESS).copy_to(folder / STREAM_PROGRESS)
    folder.touch(FINISHED_MARKER)
    store.find_tables()
    return latest


def restore_tables(
    store: Store, location: str | None = None, tables: Iterable[str] = ("daily",)
) -> Backup:
    """Restore a subset of `RESTORABLE_TABLES` from the latest finished backup."""
    if unsupported := set(tables) - set(RESTORABLE_TABLES):
        raise ValueError(
            f"{min(unsupported)} can only be restored together with the whole store"
        )
    latest = _get_latest_backup(store, location)
    for table, df in {store.tables[name]: latest.read(name) for name in tables}.items():
        if "revision" in df.columns:
            # Shift revisions so they keep their order but rank below all future writes to the store.
            max_revision = df.agg({"revision": "max"}).first()[0] or 0
            df = df.withColumn("revision", df["revision"] - max_revision)
        table.replace(df.drop("_emptied"))
    return latest


def _get_latest_backup(store: Store, location: str | None) -> Backup:
    folder = _resolve_backup_location(store, location)
    if not (backups := list_finished_backups(folder)):
        raise FileNotFoundError(f"no finished backup in {folder.path}")
    return backups[-1]


def _resolve_backup_location(store: Store, location: str | None) -> Folder:
    return Folder(store.spark, location) if location else store.location / "backups"
