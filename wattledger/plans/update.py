"""Daily incremental loads from each meter's cursor into staging, the archive and the summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wattledger.functions.bands import STANDARD_BANDS, Bands
from wattledger.operators.cursors import filter_before_cursor, filter_from_cursor
from wattledger.operators.days import DAY_KEY, summarise_days
from wattledger.operators.keyed import insert_rows, update_rows
from wattledger.operators.readings import READING_KEY, filter_starting_from
from wattledger.plans.archive import (
    build_change_records,
    deduplicate_versions,
    upsert_readings,
)
from wattledger.plans.cursors import get_current_cursors, raw_cursors
from wattledger.plans.ingest import (
    ingest_to_inbox,
    read_pending_results,
    union_trimmed_results,
)
from wattledger.plans.refresh import refresh_summary, resummarise
from wattledger.session import cached, run_concurrently
from wattledger.sources.pages import OK
from wattledger.sources.store import CORRECT, RELOAD, UPDATE, UPDATE_UTC, Store

_RAW_TIME_COLUMNS = ["start_time", "end_time", "loaded_at"]


def update(store: Store, pages: DataFrame, bands: Bands = STANDARD_BANDS) -> None:
    """Archive the results since each meter's cursor and recompute the days that they fall on.

    Days are recomputed from the full archive, so totals are correct when a day spans several runs.
    A batch left in staging by an interrupted run is merged first. Pages that were already
    processed cause no writes.
    """
    _merge_staging(store, bands)
    ingest_to_inbox(store, pages, meanwhile=[lambda: get_current_cursors(store)])
    results, step = read_pending_results(store, UPDATE, pages)
    if not store.staging.has_taken(step):
        # Deduplicate first to avoid skew in the join to the cursors.
        latest = deduplicate_versions(results, *_RAW_TIME_COLUMNS)
        store.staging.append(
            filter_from_cursor(latest, get_current_cursors(store)), step
        )
        _merge_staging(store, bands)


def _merge_staging(store: Store, bands: Bands) -> None:
    if store.staging.is_blank():
        return
    staged, step = store.staging.unread_by(UPDATE, store.archive)
    if not store.archive.has_taken(step):
        # Rows from a later run supersede archived rows, regardless of their page id.
        store.archive.append(build_change_records(store.archive, staged, UPDATE), step)
    refresh_summary(store, bands)
    store.staging.clear()


def reload_from(
    store: Store, pages: DataFrame, since: date, bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Upsert the results dated `since` or later, ignoring the cursors, and restate those days.

    Previously ingested pages are reprocessed. Every day from `since` onward that has readings is
    recomputed using `bands` and returned. Earlier days are unchanged, and cursors never move
    backwards.
    """
    _merge_staging(store, STANDARD_BANDS)
    refresh_summary(store)
    ingest_to_inbox(store, pages)
    results = store.inbox.read([OK]).join(pages, "page_id", "left_semi")
    upsert_readings(
        store,
        filter_starting_from(union_trimmed_results(store, results, pages), since),
        RELOAD,
    )
    return resummarise(store, since, bands)


def apply_late_corrections(
    store: Store, pages: DataFrame, bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Apply the results before each meter's cursor that add a reading or change its value.

    Returns the changes made by this call. They never advance a cursor, so the next update cannot
    skip readings because of them and repeated calls are idempotent.
    """
    archive = store.archive
    cursors, _ = run_concurrently(
        store.spark,
        [lambda: get_current_cursors(store), lambda: ingest_to_inbox(store, pages)],
    )
    start_version = archive.version()
    pending, step = store.inbox.unread_by(CORRECT, archive, [OK])
    # Trimmed pages can be resubmitted at any time and do not produce a new step.
    if not archive.has_taken(step) or store.inbox.last_replaced():
        results = deduplicate_versions(union_trimmed_results(store, pending, pages))
        is_changed = ~col("consumption").eqNullSafe(col("replaced_kwh"))
        with cached(filter_before_cursor(results, cursors)) as late_results:
            changes = build_change_records(archive, late_results, CORRECT).filter(
                col("is_newer") & is_changed
            )
            archive.append(
                changes.drop("cursor_utc"), None if archive.has_taken(step) else step
            )
    refresh_summary(store, bands)
    return archive.read(after=start_version).select(
        *READING_KEY,
        when(col("replaced_kwh").isNull(), "late")
        .otherwise("corrected")
        .alias("change_kind"),
        col("replaced_kwh").alias("old_kwh"),
        col("consumption").alias("new_kwh"),
    )


def update_utc(store: Store, pages: DataFrame) -> None:
    """Run the daily update for the raw-archive layout, aggregating only the new batch by UTC day.

    A summary row is inserted for each day in the batch with off-peak readings, even if one already
    exists. All rows for the batch's days are set to the batch's total and peak usage. A store uses
    either this function or `update`, not both.
    """
    _merge_staging_utc(store)
    ingest_to_inbox(store, pages, meanwhile=[lambda: raw_cursors(store)])
    results, step = read_pending_results(store, UPDATE_UTC, pages)
    if not store.staging.has_taken(step):
        latest = filter_starting_from(
            deduplicate_versions(results, *_RAW_TIME_COLUMNS), clock="utc"
        )
        store.staging.append(filter_from_cursor(latest, raw_cursors(store)), step)
        _merge_staging_utc(store)


def _merge_staging_utc(store: Store) -> None:
    if store.staging.is_blank():
        return
    store.raw_archive.append(*store.staging.unread_by(UPDATE_UTC, store.raw_archive))

    staged, step = store.staging.unread_by(UPDATE_UTC, store.daily)
    batch_totals = summarise_days(staged, clock="utc", empty_band=None)

    def merge_batch_totals(days: DataFrame) -> DataFrame:
        updated = update_rows(days, batch_totals.drop("offpeak_kwh"), DAY_KEY)
        return insert_rows(updated, batch_totals.filter(col("offpeak_kwh").isNotNull()))

    with cached(batch_totals):
        store.daily.rewrite(batch_totals, merge_batch_totals, step)
    store.staging.clear()
