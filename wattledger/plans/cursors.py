"""Per-meter cursor (high-water mark) tables, which let runs avoid a full scan of each archive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.operators.cursors import Cursors, compute_cursors
from wattledger.operators.readings import parse_valid_readings
from wattledger.sources import layout
from wattledger.sources.store import Store
from wattledger.sources.table import Table

_FOLLOW_JOB = "follow"


def get_current_cursors(store: Store) -> Cursors:
    """Return each meter's latest UTC end time in the typed archive."""
    return _refresh_cursors(
        store.table(layout.ARCHIVE_CURSORS),
        store.archive,
        lambda df: df.select("meter_id", "cursor_utc"),
    )


def raw_cursors(store: Store) -> Cursors:
    """Return each meter's latest UTC end time in the raw archive, including expired rows."""
    return _refresh_cursors(
        store.table(layout.RAW_CURSORS),
        store.raw_archive,
        lambda df: parse_valid_readings(df).select("meter_id", "end_utc"),
        store.table(layout.EXPIRED_DAYS).read().select("meter_id", "cursor_utc"),
    )


def end_cursors(store: Store) -> Cursors:
    """Return each meter's latest wall-clock end time in the end-only archive."""
    return _refresh_cursors(
        store.table(layout.END_CURSORS),
        store.end_archive,
        lambda df: df.select("meter_id", "end_time"),
    )


def _refresh_cursors(
    cursors: Table,
    archive: Table,
    select_end_times: Callable[[DataFrame], DataFrame],
    expired_cursors: DataFrame | None = None,
) -> Cursors:
    """Update the cursors incrementally, or recompute them in full if the archive was rewritten."""
    new_rows, step = archive.unread_by(_FOLLOW_JOB, cursors)
    if not cursors.has_taken(step):
        was_rewritten = cursors.position(_FOLLOW_JOB) < archive.last_replaced()
        end_times = select_end_times(
            archive.read() if was_rewritten else new_rows
        ).toDF("meter_id", "end")
        previous = expired_cursors if was_rewritten else cursors.read()
        cursors.replace(
            compute_cursors(
                end_times if previous is None else end_times.union(previous), "end"
            ),
            step,
        )
    return Cursors(cursors.read().filter(col("cursor").isNotNull()), cursors.size())
