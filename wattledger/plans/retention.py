"""Limit the size of the raw archive by rolling up old readings into daily totals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from wattledger.functions.times import timestamp
from wattledger.operators.days import DAY_KEY
from wattledger.operators.joins import adaptive_salted_join
from wattledger.operators.readings import (
    READING_KEY,
    has_valid_times,
    parse_valid_readings,
    with_parsed_times,
)
from wattledger.plans.archive import deduplicate_versions
from wattledger.plans.cursors import raw_cursors
from wattledger.sources import layout
from wattledger.sources.folders import materialize_with_metrics
from wattledger.sources.store import Store
from wattledger.sources.table import Step

_EXPIRE = "expire"


def expire_readings(store: Store, cutoff: date) -> None:
    """Replace readings whose wall-clock date precedes `cutoff` with totals in `expired_days`.

    Expiry is based on a reading's latest version and also removes its superseded versions. Rows
    with invalid times are retained. The totals are written first, but are only considered
    committed once their source rows are deleted.
    """
    archive = store.raw_archive
    totals = store.table(layout.EXPIRED_DAYS)
    # UTC offsets are under 24 hours, so local times for one instant are less than two days apart.
    candidates = archive.read().filter(
        col("start_time") < (cutoff + timedelta(days=2)).isoformat()
    )
    before_cutoff = _deduplicate_archive_rows(candidates).filter(
        col("start_wall") < timestamp(cutoff)
    )
    expiring, metrics = materialize_with_metrics(
        before_cutoff.select(
            *READING_KEY, "start_wall", "consumption", "copy_count", "cursor_utc"
        ),
        readings=count("*"),
    )
    if not metrics["readings"]:
        return
    daily_totals = expiring.groupBy(
        "meter_id", col("start_wall").cast("date").alias("usage_date")
    ).agg(
        F.sum("consumption").alias("total_kwh"),
        F.sum("copy_count").alias("removed_rows"),
        F.max("cursor_utc").alias("cursor_utc"),
    )
    totals.replace(
        _read_committed_totals(store).unionByName(
            daily_totals, allowMissingColumns=True
        )
    )
    archive.replace(
        _drop_expired_rows(archive.read(), expiring, cutoff),
        Step(_EXPIRE, totals.version()),
    )


def expired_days(store: Store) -> DataFrame:
    """Return the `total_kwh` and `removed_rows` of expired readings for each meter and day."""
    aggregations = [F.sum(name).alias(name) for name in ("total_kwh", "removed_rows")]
    return _read_committed_totals(store).groupBy(*DAY_KEY).agg(*aggregations)


def summarise_retention(store: Store) -> DataFrame:
    """Return each meter's expired and retained row counts and energy totals, and its cursor."""
    raw = store.raw_archive.read()
    expired = (
        expired_days(store)
        .groupBy("meter_id")
        .agg(
            F.sum("removed_rows").alias("removed_rows"),
            count("*").alias("expired_days"),
            F.sum("total_kwh").alias("expired_kwh"),
        )
    )
    retained = (
        _deduplicate_archive_rows(raw)
        .groupBy("meter_id")
        .agg(F.sum("consumption").alias("kept_kwh"))
    )
    metric_columns = [
        "removed_rows",
        "kept_rows",
        "expired_days",
        "expired_kwh",
        "kept_kwh",
    ]
    return (
        raw.groupBy("meter_id")
        .agg(count("*").alias("kept_rows"))
        .join(retained, "meter_id", "left")
        .join(expired, "meter_id", "full")
        .join(raw_cursors(store).rows, "meter_id", "left")
        .select("meter_id", *metric_columns, col("cursor").alias("cursor_utc"))
        .fillna(0, metric_columns)
    )


def _deduplicate_archive_rows(raw: DataFrame) -> DataFrame:
    """Apply `deduplicate_versions` to archive rows, avoiding a sort when ids alone order them."""
    is_imported = expr("reading_id is not null and page_id is null and item_no is null")
    if raw.filter(~is_imported).isEmpty():
        raw = raw.drop("page_id", "item_no")
    return deduplicate_versions(parse_valid_readings(raw))


def _read_committed_totals(store: Store) -> DataFrame:
    """Read expired totals, excluding those from a run interrupted before it deleted the rows."""
    totals = store.table(layout.EXPIRED_DAYS).read()
    return totals.filter(col("revision") <= store.raw_archive.position(_EXPIRE))


def _drop_expired_rows(raw: DataFrame, expiring: DataFrame, cutoff: date) -> DataFrame:
    """Drop all versions of the expiring readings.

    A reading's versions can only disagree on expiry within a day of the cutoff, so only those rows
    need a join. Rows dated two or more days after the cutoff are retained without parsing, whether
    or not their times are valid.
    """
    window_start, window_end = (
        timestamp(cutoff + timedelta(days=offset)) for offset in (-1, 1)
    )
    scan_start, scan_end = (
        (cutoff + timedelta(days=offset)).isoformat() for offset in (-2, 2)
    )
    start_time = col("start_time")
    in_window = col("start_utc").between(window_start, window_end)
    join_key = struct(*READING_KEY).alias("reading")
    candidates = parse_valid_readings(
        raw.filter((start_time >= scan_start) & (start_time < scan_end))
    )
    salt = xxhash64(*raw.columns).alias("draw")
    joined = adaptive_salted_join(
        candidates.filter(in_window).select(*raw.columns, join_key, salt),
        expiring.filter(in_window).select(join_key, "copy_count"),
        "reading",
        "left",
        size="copy_count",
        spread_by="draw",
    )
    parsed = with_parsed_times(raw.filter(start_time < scan_end))
    invalid_or_after_window = parsed.filter(
        ~has_valid_times() | (col("start_utc") > window_end)
    ).select(*raw.columns)
    retained_in_window = joined.filter("copy_count is null").select(*raw.columns)
    return (
        raw.filter(start_time >= scan_end)
        .union(invalid_or_after_window)
        .union(retained_in_window)
    )
