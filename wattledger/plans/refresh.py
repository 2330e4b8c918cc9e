"""Incrementally refresh the summary and other derived tables from the archive.

Every archive row records the revision that added it and the date that it replaced. A derived table
checkpoints the last revision it processed and recomputes only the days changed since, regardless of
which job changed them or where that job was interrupted.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, when

from wattledger.functions.bands import STANDARD_BANDS, Bands
from wattledger.operators.days import DAY_KEY, find_changed_days, summarise_days
from wattledger.operators.joins import split_by_bloom_filter
from wattledger.operators.latest import latest_per_key
from wattledger.operators.readings import FIRST_DAY
from wattledger.session import cached
from wattledger.sources.folders import materialize
from wattledger.sources.store import (
    IMPORT,
    RELOAD,
    UPDATE,
    Store,
    drop_superseded_versions,
)
from wattledger.sources.table import Step, Table

REFRESH_JOB = "refresh"

# Transforms full days of readings into the rows of a table keyed by meter and day.
DeriveFn = Callable[[DataFrame], DataFrame]


def refresh_summary(store: Store, bands: Bands = STANDARD_BANDS) -> None:
    """Recompute the summary for days changed by fetched readings since the last refresh."""
    changes, step = store.archive.unread_by(REFRESH_JOB, store.daily)
    job = col("changed_by")
    # The daily update only recomputes the days that its new readings fall on.
    fetched = changes.filter(~job.isin(IMPORT, RELOAD)).withColumn(
        "replaced_date", when(job != UPDATE, col("replaced_date"))
    )
    days = _explode_affected_dates(fetched).filter(col("usage_date") >= FIRST_DAY)
    _recompute_changed_days(
        store, store.daily, days, partial(summarise_days, bands=bands), step
    )


def resummarise(
    store: Store, since: date = FIRST_DAY, bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Recompute and return every day from `since` that has readings. Only changes are written."""
    min_day, max_day = (
        (day - date(1970, 1, 1)).days for day in (since - timedelta(days=1), date.max)
    )
    readings = drop_superseded_versions(store.archive.read_between(min_day, max_day))
    days = materialize(summarise_days(readings, bands=bands, since=since))
    store.daily.put(find_changed_days(days, store.daily.read_between(min_day, max_day)))
    return days


def needs_full_refresh(store: Store, table: Table) -> bool:
    """Return whether a derived table is new or the archive was rewritten since its last refresh."""
    return table.position(REFRESH_JOB) < max(1, store.archive.last_replaced())


def refresh_days(store: Store, table: Table, derive: DeriveFn) -> None:
    """Refresh a table keyed by meter and day so that it reflects all readings in the archive."""
    changes, step = store.archive.unread_by(REFRESH_JOB, table)
    if needs_full_refresh(store, table):
        table.replace(
            derive(
                _get_latest_versions_by_day(
                    _explode_affected_dates(store.archive.read())
                )
            ),
            step,
        )
    else:
        _recompute_changed_days(
            store, table, _explode_affected_dates(changes), derive, step
        )


def _recompute_changed_days(
    store: Store, table: Table, changes: DataFrame, derive: DeriveFn, step: Step
) -> None:
    if table.has_taken(step):
        return
    with cached(changes.select(*DAY_KEY).distinct()) as changed_days:
        # UTC offsets are under 24 hours, so reading one day either side is enough.
        utc_dates = explode(
            array(*[date_add("usage_date", offset) for offset in (-1, 0, 1)])
        )
        archive_rows = store.archive.read_near(
            changed_days.select(utc_dates.alias("start_utc"))
        )
        possible_matches, _ = split_by_bloom_filter(
            _explode_affected_dates(archive_rows), changed_days, *DAY_KEY
        )
        versions = possible_matches.join(changed_days, DAY_KEY, "left_semi")
        table.put(derive(_get_latest_versions_by_day(versions)), step, changed_days)


def _get_latest_versions_by_day(versions: DataFrame) -> DataFrame:
    # A meter-day has at most one version per reading and write, so it is a safe partition key.
    # The same shuffle then serves both the deduplication and any downstream per-day computation.
    latest = latest_per_key(
        versions.repartition(*DAY_KEY), [*DAY_KEY, "start_utc"], "revision"
    )
    return latest.filter(col("start_wall").cast("date") == col("usage_date"))


def _explode_affected_dates(versions: DataFrame) -> DataFrame:
    """Emit a row for each version's date, and another for the date it replaced, if different.

    A reading can change date when a newer version has the same instant with a different UTC offset.
    """
    new_date = col("start_wall").cast("date")
    old_date = col("replaced_date")
    dates = when(old_date != new_date, array(new_date, old_date)).otherwise(
        array(new_date)
    )
    return versions.withColumn("usage_date", explode(dates))
