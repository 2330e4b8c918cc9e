"""Daily summaries: aggregation from readings, deduplication and change detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, month, when, year

from wattledger.functions.bands import STANDARD_BANDS, Bands
from wattledger.functions.numbers import sums_are_close
from wattledger.operators.latest import latest_per_key
from wattledger.operators.readings import (
    FIRST_DAY,
    Clock,
    filter_starting_from,
    convert_wall_clock_readings,
    with_bands,
)

DAY_KEY = ["meter_id", "usage_date"]
YMD_KEY = ["meter_id", "year_no", "month_no", "day_no"]
MEASURES = ["peak_kwh", "offpeak_kwh", "total_kwh"]


def summarise_days(
    readings: DataFrame,
    *,
    clock: Clock = "wall",
    bands: Bands = STANDARD_BANDS,
    since: date = FIRST_DAY,
    empty_band: float | None = 0.0,
    require_offpeak: bool = False,
    with_count: bool = False,
) -> DataFrame:
    """Compute peak, off-peak and total consumption per meter and day in a single aggregation.

    `clock` determines both the day and the bands. A band without readings is filled with
    `empty_band`, and `require_offpeak` drops days without an off-peak reading. `with_count` adds
    `reading_count`. `readings` may be a streaming DataFrame.
    """
    kwh = col("consumption")
    days = (
        with_bands(filter_starting_from(readings, since, clock), clock, bands)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(when(col("is_peak"), kwh)).alias("peak_kwh"),
            F.sum(when(col("is_offpeak"), kwh)).alias("offpeak_kwh"),
            F.sum(kwh).alias("total_kwh"),
            *([count("*").alias("reading_count")] if with_count else []),
        )
    )
    if require_offpeak:
        days = days.filter(col("offpeak_kwh").isNotNull())
    return (
        days
        if empty_band is None
        else days.fillna(empty_band, ["peak_kwh", "offpeak_kwh"])
    )


def aggregate_staged_days(staged: DataFrame) -> DataFrame:
    """Sum staged wall-clock readings by meter, day and band. Bands without readings are null."""
    return summarise_days(convert_wall_clock_readings(staged), empty_band=None)


def aggregate_staged_measure(staged: DataFrame, measure: str) -> DataFrame:
    """Aggregate one daily measure from staged readings, dropping days where it is null."""
    return (
        aggregate_staged_days(staged)
        .select(*DAY_KEY, measure)
        .filter(col(measure).isNotNull())
    )


def deduplicate_days(
    stored: DataFrame, order_by: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Return the last written summary row per meter and date, dropping rows with a null date."""
    return latest_per_key(
        stored.filter(col("usage_date").isNotNull()), DAY_KEY, *order_by
    )


def find_changed_days(days: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the days that are not already stored as exactly one row with matching measures."""
    stored_stats = stored.groupBy(*DAY_KEY).agg(
        count("*").alias("_rows"), *[F.max(name).alias(f"_{name}") for name in MEASURES]
    )
    is_unchanged = col("_rows") == 1
    for name in MEASURES:
        is_unchanged &= sums_are_close(col(name), col(f"_{name}"))
    return (
        days.join(stored_stats, DAY_KEY, "left")
        .filter(~is_unchanged.eqNullSafe(True))
        .select(*days.columns)
    )


def select_daily_totals(days: DataFrame) -> DataFrame:
    """Select the key columns and `total_kwh` for days with a non-null total."""
    return days.filter(col("total_kwh").isNotNull()).select(*DAY_KEY, "total_kwh")


def to_ymd_key(days: DataFrame) -> DataFrame:
    """Replace `usage_date` with the integer columns `year_no`, `month_no` and `day_no`."""
    return days.select(
        "meter_id",
        year("usage_date").alias("year_no"),
        month("usage_date").alias("month_no"),
        dayofmonth("usage_date").alias("day_no"),
        *[name for name in days.columns if name not in DAY_KEY],
    )
