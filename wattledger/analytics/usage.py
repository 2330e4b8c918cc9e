"""Usage aggregations by day, week, month, time range and account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    lpad,
    substring_index,
    trunc,
    weekday,
    when,
    year,
)

from wattledger.functions import times
from wattledger.functions.bands import STANDARD_BANDS, Bands
from wattledger.functions.numbers import share
from wattledger.operators.days import DAY_KEY, MEASURES
from wattledger.operators.readings import (
    Band,
    Clock,
    has_valid_times,
    with_bands,
    with_parsed_times,
    filter_by_band,
)


def describe_readings(
    raw_readings: DataFrame, bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Derive local and UTC timestamps, calendar fields and local-time band flags for each raw row.

    All columns except the two IDs are null unless both the start and end times are valid.
    """
    time_columns = ["start_wall", "end_wall", "start_utc", "end_utc"]
    validated_times = {
        name: when(has_valid_times(), col(name)) for name in time_columns
    }
    parsed = with_parsed_times(raw_readings).withColumns(validated_times)
    return with_bands(parsed, "wall", bands).select(
        "reading_id",
        "meter_id",
        *time_columns,
        "usage_date",
        times.second_of_day(col("start_wall")).alias("start_second"),
        year("usage_date").alias("year_no"),
        _padded(F.month("usage_date"), 2).alias("month_text"),
        _padded(dayofmonth("usage_date"), 2).alias("day_text"),
        times.month_label(col("usage_date")).alias("month_label"),
        "is_offpeak",
        "is_peak",
    )


def calendar_totals(
    readings: DataFrame,
    band: Band = "total",
    clock: Clock = "utc",
    bands: Bands = STANDARD_BANDS,
) -> DataFrame:
    """Sum the band's readings into `<band>_kwh` per meter and day, with zero-padded date parts."""
    return (
        filter_by_band(readings, band, clock, bands)
        .groupBy(*DAY_KEY)
        .agg(F.sum("consumption").alias("kwh"))
        .select(
            "meter_id",
            _padded(year("usage_date"), 4).alias("year_text"),
            _padded(F.month("usage_date"), 2).alias("month_text"),
            _padded(dayofmonth("usage_date"), 2).alias("day_text"),
            col("kwh").alias(f"{band}_kwh"),
        )
    )


def meter_totals(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum consumption for each meter in `meters`; the total is null if it has no readings."""
    totals = readings.groupBy("meter_id").agg(F.sum("consumption").alias("total_kwh"))
    return meters.select("meter_id").join(totals, "meter_id", "left")


def monthly_totals(days: DataFrame) -> DataFrame:
    """Sum the daily peak, off-peak and total measures by meter and month."""
    return (
        days.filter(col("usage_date").isNotNull())
        .groupBy("meter_id", times.month_label(col("usage_date")).alias("month_label"))
        .agg(*_summed_measures())
    )


def weekly_totals(days: DataFrame) -> DataFrame:
    """Sum the daily measures and count distinct dates by meter and week (starting Monday)."""
    # A weekday bitmask counts distinct dates without the extra shuffle of a distinct count.
    weekday_mask = bit_or(call_function("shiftleft", lit(1), weekday("usage_date")))
    return (
        days.filter(col("usage_date").isNotNull())
        .groupBy("meter_id", trunc("usage_date", "week").alias("week_start"))
        .agg(
            *_summed_measures(),
            bit_count(weekday_mask).cast("bigint").alias("day_count"),
        )
    )


def account_totals(days: DataFrame, meters: DataFrame) -> DataFrame:
    """Roll up account usage and off-peak share by month ('yyyy-MM'), year ('yyyy') and 'all'."""
    month = times.month_label(col("usage_date"))
    periods = explode(array(month, substring_index(month, "-", 1), lit("all")))
    accounts = meters.filter(col("account_id").isNotNull()).select(
        "meter_id", "account_id"
    )
    return (
        days.withColumn("period_label", periods)
        .groupBy("meter_id", "period_label")
        .agg(*_summed_measures())
        .join(accounts, "meter_id")
        .groupBy("account_id", "period_label")
        .agg(count("*").alias("meter_count"), *_summed_measures())
        .withColumn("offpeak_share", share(col("offpeak_kwh"), col("total_kwh")))
    )


def _summed_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def _padded(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
