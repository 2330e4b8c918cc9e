"""Fetch pages from the live service and record them in the store's `responses` table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from wattledger.analytics.intervals import gap_requests
from wattledger.functions.addresses import request_url
from wattledger.functions.times import timestamp
from wattledger.operators.cursors import build_next_requests
from wattledger.plans.cursors import get_current_cursors
from wattledger.plans.ingest import record_failed_walks
from wattledger.sources import walks
from wattledger.sources.folders import materialize, materialize_with_metrics
from wattledger.sources.service import Service
from wattledger.sources.store import Store
from wattledger.sources.table import Step

# Commit responses after this many pagination walks to limit rework after a crash or a lost task.
WALKS_PER_SLICE = 20_000

_FETCH_JOB = "fetch"


def fetch_new_pages(
    store: Store,
    meters: DataFrame,
    service: Service,
    lookback: timedelta = timedelta(),
    since: date | None = None,
) -> DataFrame:
    """Fetch each meter's pages since its archive cursor and return the pages of completed walks.

    Pages arrive newest first, so loading a partial walk would advance the cursor past readings that
    were never fetched. Such meters are recorded in `failed_walks` and retried on the next run.
    Requests already recorded by an interrupted run are skipped.

    `lookback` starts the fetch that much earlier, to pick up late readings and corrections.
    `since` overrides the cursor so that the fetch covers that date in any time zone.
    """
    start = timestamp(since - timedelta(days=1)) if since else col("period_from")
    url = request_url(
        col("request_path"), service.root, period_from=start - lit(lookback)
    )
    requests = build_next_requests(meters, get_current_cursors(store).rows).select(
        "meter_id", url.alias("url")
    )

    checkpoint = store.failed_walks.position(_FETCH_JOB)
    already_fetched = store.responses.read(after=checkpoint)
    fetch_urls(
        store, requests.join(already_fetched, requests.columns, "left_anti"), service
    )

    responses = store.responses.read(after=checkpoint)
    fetch_keys = materialize(
        responses.join(requests, requests.columns).select(*walks.FETCH_KEY)
    )
    pages = responses.join(fetch_keys, walks.FETCH_KEY, "left_semi")
    step = Step(_FETCH_JOB, store.responses.version())
    record_failed_walks(store, walks.walk_fetches(pages), walks.FETCH_KEY, step)
    return pages.join(store.failed_walks.read(), walks.FETCH_KEY, "left_anti")


def fetch_histories(store: Store, meters: DataFrame, service: Service) -> DataFrame:
    """Fetch and return the pages of each meter's full history that are not yet recorded.

    An incomplete walk resumes at the failed page. A complete walk makes no requests.
    """
    visits = walks.walk_histories(meters, store.responses.read(), service.root)
    outcomes = walks.summarise_walks(visits, ["meter_id"])
    return fetch_urls(
        store, outcomes.select("meter_id", col("failed_url").alias("url")), service
    )


def fetch_gaps(store: Store, meters: DataFrame, service: Service) -> DataFrame:
    """Fetch and return the pages that cover the gaps in the archive."""
    return fetch_urls(
        store, gap_requests(store.readings(), meters, service.root), service
    )


def fetch_urls(store: Store, requests: DataFrame, service: Service) -> DataFrame:
    """Paginate from each `meter_id` and `url`, store the responses and return the stored rows."""
    responses = store.responses
    start_version = responses.version()
    requests, metrics = materialize_with_metrics(
        requests.filter(col("url").isNotNull()), walks=count("*")
    )
    num_slices = -(-metrics["walks"] // WALKS_PER_SLICE)
    for slice_index in range(num_slices):
        last_id = max((batch.high for batch in responses.batches()), default=0)
        in_slice = pmod(xxhash64("meter_id", "url"), num_slices) == slice_index
        responses.append(service.fetch(requests.filter(in_slice), last_id + 1))
    return responses.read(after=start_version)
