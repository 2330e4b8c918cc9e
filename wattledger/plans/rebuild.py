"""Rebuild summaries by UTC day from a full raw archive, without deduplicating its rows."""

from pyspark.sql import DataFrame

from wattledger.operators.days import YMD_KEY, to_ymd_key, summarise_days
from wattledger.operators.keyed import update_rows
from wattledger.operators.readings import parse_valid_readings
from wattledger.sources.store import Store


def rebuild_daily(store: Store, raw: DataFrame) -> None:
    """Overwrite the daily summary with one row per meter and UTC day that has off-peak readings."""
    store.daily.replace(_summarise_utc_days(raw, require_offpeak=True))


def rebuild_daily_ymd(store: Store, raw: DataFrame) -> None:
    """Like `rebuild_daily`, but for the summary keyed by year, month and day."""
    store.daily_ymd.replace(to_ymd_key(_summarise_utc_days(raw, require_offpeak=True)))


def update_by_ymd(store: Store, raw: DataFrame) -> None:
    """Update peak and total usage for existing rows of the year/month/day summary."""
    daily_totals = to_ymd_key(_summarise_utc_days(raw, require_offpeak=False)).drop(
        "offpeak_kwh"
    )
    store.daily_ymd.replace(update_rows(store.daily_ymd.read(), daily_totals, YMD_KEY))


def _summarise_utc_days(raw: DataFrame, require_offpeak: bool) -> DataFrame:
    readings = parse_valid_readings(raw)
    return summarise_days(
        readings, clock="utc", empty_band=None, require_offpeak=require_offpeak
    )
