"""Replay pagination over recorded responses. A walk follows `next` links from a start URL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    when,
)

from wattledger.functions.addresses import SERVICE_ROOT, request_path, request_url
from wattledger.operators.chains import traverse_chains
from wattledger.operators.latest import latest_per_key
from wattledger.sources.folders import materialize
from wattledger.sources.pages import parse_pages

FETCH_KEY = ["meter_id", "fetch_id"]
COMPLETE = "complete"


def walk_fetches(pages: DataFrame) -> DataFrame:
    """Return the URLs that each fetch visits, starting from the URL of its earliest page.

    Each row has `url` and the response's `page_id`, `is_good`, `next_url`, `declared_count` and
    `result_count`, which are null if no response was recorded. `is_start` marks the first visit.
    """
    responses = _get_latest_responses(pages, FETCH_KEY)
    start_urls = responses.groupBy(*FETCH_KEY).agg(
        min_by("url", "first_page_id").alias("url")
    )
    return _build_visits(start_urls, responses, FETCH_KEY)


def walk_histories(
    meters: DataFrame, pages: DataFrame, base_url: str = SERVICE_ROOT
) -> DataFrame:
    """Like `walk_fetches`, but for each meter's full history, using responses from any fetch."""
    url = request_url(request_path(col("meter_point"), col("meter_serial")), base_url)
    start_urls = meters.select("meter_id", url.alias("url")).filter(
        col("url").isNotNull()
    )
    return _build_visits(
        start_urls, _get_latest_responses(pages, ["meter_id"]), ["meter_id"]
    )


def summarise_walks(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each walk's outcome and counts, with `failed_url` if a page was invalid or missing."""
    is_good = coalesce("is_good", lit(False))
    outcome = (
        when(bool_or(col("page_id").isNull()), "missing_page")
        .when(bool_or(~is_good), "bad_page")
        .when(bool_or(col("next_url").isNull()), COMPLETE)
        .otherwise("loop")
    )
    return visits.groupBy(*keys).agg(
        outcome.alias("outcome"),
        count_if(is_good).alias("page_count"),
        coalesce(F.sum("result_count"), lit(0)).alias("result_count"),
        F.max(when(col("is_start"), col("declared_count"))).alias("declared_count"),
        F.max(when(~is_good, col("url"))).alias("failed_url"),
    )


def _get_latest_responses(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest page for each URL of a walk. Bodies are dropped before the shuffle."""
    page_metadata = parse_pages(pages).select(
        *keys,
        "url",
        "page_id",
        "is_good",
        "next_url",
        "declared_count",
        array_size("results").alias("result_count"),
    )
    return materialize(
        latest_per_key(
            page_metadata, [*keys, "url"], "page_id", first_page_id=F.min("page_id")
        )
    )


def _build_visits(
    start_urls: DataFrame, responses: DataFrame, keys: list[str]
) -> DataFrame:
    column_map = {"url": "node", "next_url": "next"}
    visited = traverse_chains(
        start_urls.withColumnsRenamed(column_map),
        responses.withColumnsRenamed(column_map),
        keys,
    )
    return (
        visited.withColumnRenamed("node", "url")
        .join(responses.drop("first_page_id"), [*keys, "url"], "left")
        .join(start_urls.withColumn("is_start", lit(True)), [*keys, "url"], "left")
        .fillna(False, ["is_start"])
    )
