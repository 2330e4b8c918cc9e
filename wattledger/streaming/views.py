"""Materialized views of the archive, maintained from a stream of new, late and corrected readings.

A correction retracts an earlier value, which a streaming aggregate cannot do. So each batch is
upserted into the archive, and each view refreshes only the days or hours that have changed. One
stream can serve several views.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wattledger.analytics.demand import limit_crossings
from wattledger.analytics.fleet import (
    LOAD_MEASURES,
    WINDOW_HOURS,
    hourly_load,
    sliding_load,
)
from wattledger.analytics.tariffs import cost_under_own_tariff
from wattledger.operators.keyed import replace_rows
from wattledger.operators.readings import parse_valid_readings
from wattledger.plans.archive import upsert_readings
from wattledger.plans.ingest import ingest_to_inbox, read_pending_results
from wattledger.plans.refresh import (
    REFRESH_JOB,
    needs_full_refresh,
    refresh_days,
    refresh_summary,
)
from wattledger.sources.layout import ALERTS, DAILY_COSTS, HOURLY_LOAD, SLIDING_LOAD
from wattledger.sources.store import STREAM, Store
from wattledger.sources.table import Step
from wattledger.streaming.runner import start_stream

# A function that refreshes one store table from the archive.
View = Callable[[Store], None]

# Larger values cost a sum floating-point precision that subtracting them cannot restore.
_MAX_SUBTRACTABLE_KWH = 1e4


def start_page_stream(
    store: Store,
    pages: DataFrame,
    views: Iterable[View] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the archive, the daily summary and any additional views from a stream of pages."""

    def write_batch(batch: DataFrame, _step: Step) -> None:
        ingest_to_inbox(store, batch)
        results, step = read_pending_results(store, STREAM, batch)
        upsert_readings(store, results, STREAM, step)
        for refresh in refreshers:
            refresh(store)

    refreshers = [refresh_summary, *views]
    return start_stream(pages, store, "pages", write_batch, trigger_interval)


def start_reading_stream(
    store: Store,
    raw: DataFrame,
    views: Iterable[View],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the archive and the given views from a stream of raw archive rows."""

    def write_batch(batch: DataFrame, step: Step) -> None:
        upsert_readings(store, parse_valid_readings(batch), STREAM, step)
        for refresh in refreshers:
            refresh(store)

    refreshers = list(views)
    return start_stream(raw, store, "readings", write_batch, trigger_interval)


def daily_costs(meters: DataFrame, tariffs: DataFrame) -> View:
    """Build the `daily_costs` view: each meter's daily cost under its own tariff."""
    return lambda store: refresh_days(
        store,
        store.table(DAILY_COSTS),
        lambda df: cost_under_own_tariff(df, meters, tariffs),
    )


def build_usage_alerts_view(limit_kwh: float = 30.0) -> View:
    """Build the `alerts` view: days reaching a limit. Corrections can update or retract alerts."""
    return lambda store: refresh_days(
        store, store.table(ALERTS), lambda df: limit_crossings(df, limit_kwh)
    )


def build_fleet_load_view(hours: int = WINDOW_HOURS) -> View:
    """Build the `sliding_load` view: fleet-wide consumption over windows that slide by one hour."""

    def refresh(store: Store) -> None:
        hourly = store.table(HOURLY_LOAD)
        changes, step = store.archive.unread_by(REFRESH_JOB, hourly)
        if needs_full_refresh(store, hourly):
            hourly.replace(hourly_load(store.readings()), step)
        else:
            hourly.replace(_apply_hourly_deltas(store, hourly.read(), changes), step)
        store.table(SLIDING_LOAD).replace(sliding_load(hourly.read(), hours), step)

    return refresh


def _apply_hourly_deltas(
    store: Store, hourly: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add each change's delta to the hourly totals, so a late reading needs no fleet-wide scan."""
    old_kwh = col("replaced_kwh")
    deltas = changes.withColumn("consumption", col("consumption") - zeroifnull(old_kwh))
    updated_totals = (
        hourly.unionByName(hourly_load(deltas, counted=old_kwh.isNull()))
        .groupBy("start_utc")
        .agg(*[F.sum(name).alias(name) for name in LOAD_MEASURES])
    )
    spike_day_readings = store.readings(
        near=changes.filter(F.abs(old_kwh) > _MAX_SUBTRACTABLE_KWH)
    )
    return replace_rows(updated_totals, hourly_load(spike_day_readings), ["start_utc"])
