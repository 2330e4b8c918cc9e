"""Ingest pages into a store.

Every page passes through the inbox, where it is validated and parsed once and its results are
partitioned by status. Jobs consume the valid results from there, each tracking its own checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from wattledger.functions.addresses import SERVICE_ROOT
from wattledger.operators.cursors import filter_from_cursor
from wattledger.operators.joins import materialize_lookup
from wattledger.plans.cursors import end_cursors
from wattledger.plans.staged import archive_staged
from wattledger.session import run_concurrently
from wattledger.sources import walks
from wattledger.sources.folders import materialize
from wattledger.sources.pages import BAD_PAGE, GOOD_PAGE, OK, flatten_pages
from wattledger.sources.store import (
    CORRECT,
    LOAD,
    STAGE,
    STREAM,
    UPDATE,
    UPDATE_UTC,
    Store,
)
from wattledger.sources.table import Step, Table

# Status of a valid page whose valid results have been removed from the inbox.
TRIMMED_PAGE = "trimmed_page"
# Batches of up to this many pages are fully shuffled, which parallelises parsing across all cores.
SMALL_DELIVERY = 20_000

# The table that each job writes inbox results to.
_TARGET_TABLE_BY_JOB = {
    LOAD: "raw_archive",
    STAGE: "wall_staging",
    UPDATE: "staging",
    UPDATE_UTC: "staging",
    CORRECT: "archive",
    STREAM: "archive",
}


def ingest_to_inbox(
    store: Store,
    pages: DataFrame,
    page_ids: DataFrame | None = None,
    meanwhile: Sequence[Callable[[], object]] = (),
) -> None:
    """Append unseen pages to the inbox, separating valid results from quarantined ones.

    Pages are deduplicated by id and restricted to `page_ids`, if given. Results, quarantined rows
    and seen-page markers are written atomically, so they stay consistent after an interruption.
    The `meanwhile` actions run concurrently with that write and are skipped if no page is new.
    """
    if (unseen := find_unseen_pages(store.inbox, pages, page_ids)) is not None:
        run_concurrently(
            store.spark, [lambda: store.inbox.append(flatten_pages(unseen)), *meanwhile]
        )


def find_unseen_pages(
    inbox: Table, pages: DataFrame, page_ids: DataFrame | None
) -> DataFrame | None:
    """Return one row for each page that is not yet in the inbox, or None if there are none.

    New pages are identified by id alone. For a large batch, only the bodies of duplicated pages
    are shuffled, provided the excluded ids are few enough to broadcast.
    """
    count, min_id, max_id = pages.agg(
        F.count("*"), F.min("page_id"), F.max("page_id")
    ).first()
    if not count:
        return None
    seen = inbox.read_between(
        min_id, max_id, col("part").isin(GOOD_PAGE, BAD_PAGE, TRIMMED_PAGE)
    )

    def filter_unseen(df: DataFrame) -> DataFrame:
        return _filter_by_page_ids(df.join(seen, "page_id", "left_anti"), page_ids)

    # Page ids usually increase. If they all exceed the inbox's ids, no page can have been seen.
    if (
        any(min_id <= batch.high for batch in inbox.live())
        and filter_unseen(pages).isEmpty()
    ):
        return None
    if count <= SMALL_DELIVERY:
        return filter_unseen(pages.dropDuplicates(["page_id"]))

    id_counts = materialize(pages.groupBy("page_id").count())
    is_unique = col("count") == 1
    excluded_ids = materialize_lookup(
        id_counts.join(
            filter_unseen(id_counts).filter(is_unique), "page_id", "left_anti"
        )
    )
    duplicates = pages.join(
        materialize_lookup(filter_unseen(id_counts).filter(~is_unique)),
        "page_id",
        "left_semi",
    )
    return pages.join(excluded_ids, "page_id", "left_anti").union(
        duplicates.dropDuplicates(["page_id"])
    )


def read_pending_results(
    store: Store, job: str, pages: DataFrame
) -> tuple[DataFrame, Step]:
    """Return the valid inbox results that `job` has not consumed, and the step to commit with them.

    If a job first runs after a trim, the results trimmed from the given pages are included too.
    """
    target = store.tables[_TARGET_TABLE_BY_JOB[job]]
    results, step = store.inbox.unread_by(job, target, [OK])
    return (
        results
        if target.position(job)
        else union_trimmed_results(store, results, pages)
    ), step


def union_trimmed_results(
    store: Store, results: DataFrame, pages: DataFrame
) -> DataFrame:
    """Re-parse any of `pages` that were trimmed and union their valid results with `results`."""
    if not store.inbox.last_replaced():
        return results
    trimmed = pages.join(store.inbox.read([TRIMMED_PAGE]), "page_id", "left_semi")
    reparsed = flatten_pages(trimmed.dropDuplicates(["page_id"])).filter(
        col("status") == OK
    )
    return reparsed.unionByName(results.drop("revision"))


def trim_inbox(store: Store) -> None:
    """Drop valid results consumed by every job in use. Keep page markers and quarantined rows."""
    positions = [
        store.tables[table].position(job) for job, table in _TARGET_TABLE_BY_JOB.items()
    ]
    if not any(positions) and not store.inbox.is_blank():
        raise ValueError("the inbox holds results that no job has taken yet")
    is_consumed = col("revision") <= min(filter(None, positions), default=0)
    status = col("status")
    retained = store.inbox.read().filter(~is_consumed | (status != OK))
    new_status = when(is_consumed & (status == GOOD_PAGE), TRIMMED_PAGE).otherwise(
        status
    )
    store.inbox.replace(retained.withColumn("status", new_status))


def load_pages(
    store: Store, pages: DataFrame, page_ids: DataFrame | None = None
) -> None:
    """Append the valid results of unseen pages to the raw archive, with timestamps as received."""
    ingest_to_inbox(store, pages, page_ids)
    store.raw_archive.append(
        *read_pending_results(store, LOAD, _filter_by_page_ids(pages, page_ids))
    )


def load_history(
    store: Store, meters: DataFrame, responses: DataFrame, root: str = SERVICE_ROOT
) -> None:
    """Load the pages of each meter's full history into the raw archive.

    If a walk fails partway, its earlier pages are still loaded and it is listed in `failed_walks`.
    """
    visits = materialize(walks.walk_histories(meters, responses, root))
    run_concurrently(
        store.spark,
        [
            lambda: load_pages(store, responses, visits),
            lambda: record_failed_walks(store, visits, ["meter_id"]),
        ],
    )


def stage_fetches(store: Store, responses: DataFrame) -> None:
    """Stage and archive each fetch's readings since its meter's wall-clock cursor.

    This is the ingestion path for the layout whose archive stores only an end time.
    """
    # Archive any rows staged by an interrupted run before reading cursors from the archive.
    archive_staged(store)

    visits = materialize(walks.walk_fetches(responses))
    cursors, *_ = run_concurrently(
        store.spark,
        [
            lambda: end_cursors(store),
            lambda: ingest_to_inbox(store, responses, visits),
            lambda: record_failed_walks(store, visits, walks.FETCH_KEY),
        ],
    )

    results, step = read_pending_results(
        store, STAGE, _filter_by_page_ids(responses, visits)
    )
    bounds = {"start_time": col("start_wall"), "end_time": col("end_wall")}
    store.wall_staging.append(
        filter_from_cursor(results, cursors, "wall").withColumns(bounds), step
    )
    archive_staged(store)


def summarise_inbox(store: Store) -> DataFrame:
    """Return each meter's inbox page and result counts by outcome, and its total loaded kWh."""
    is_page = col("item_no") == 0
    is_loaded = col("status") == OK
    return (
        store.inbox.read()
        .groupBy("meter_id")
        .agg(
            count_if(is_page).alias("page_count"),
            count_if(col("status") == BAD_PAGE).alias("bad_pages"),
            count_if(is_loaded).alias("loaded_readings"),
            count_if(~is_page & ~is_loaded).alias("rejected_results"),
            F.sum(when(is_loaded, col("consumption"))).alias("total_kwh"),
        )
    )


def record_failed_walks(
    store: Store, visits: DataFrame, keys: list[str], step: Step | None = None
) -> None:
    """Overwrite `failed_walks` with the walks in `visits` that did not reach their last page."""
    outcomes = walks.summarise_walks(visits, keys)
    store.failed_walks.replace(outcomes.filter(col("outcome") != walks.COMPLETE), step)


def _filter_by_page_ids(pages: DataFrame, page_ids: DataFrame | None) -> DataFrame:
    return pages if page_ids is None else pages.join(page_ids, "page_id", "left_semi")
