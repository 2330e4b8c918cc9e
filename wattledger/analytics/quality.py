"""Data quality checks: invalid rows, incomplete days, stuck meters and summary reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    lead,
    max_by,
    unix_date,
    when,
)

from wattledger.functions import times
from wattledger.functions.bands import STANDARD_BANDS, Bands
from wattledger.functions.numbers import sum_where
from wattledger.operators.days import DAY_KEY, summarise_days
from wattledger.operators.readings import (
    has_valid_times,
    is_regular,
    filter_regular_readings,
    with_bands,
    with_parsed_times,
)
from wattledger.operators.sequences import find_consecutive_runs, expand_range


def fault_counts(raw_readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Count raw rows per meter by fault type. Meters with no rows get zero counts."""
    is_valid = has_valid_times()
    distinct_starts = count_distinct(when(is_valid, col("start_utc")))
    counts = (
        with_parsed_times(raw_readings)
        .groupBy("meter_id")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_valid).alias("bad_time_rows"),
            count_if(col("end_utc") <= col("start_utc")).alias("reversed_rows"),
            count_if(is_valid & ~is_regular()).alias("off_grid_rows"),
            count_if(is_valid & (col("consumption") < 0)).alias("negative_rows"),
            (count_if(is_valid) - distinct_starts).alias("repeated_rows"),
        )
    )
    return (
        meters.select("meter_id")
        .join(counts, "meter_id", "full")
        .fillna(0, counts.columns[1:])
    )


def day_completeness(readings: DataFrame, zone: str = times.LOCAL_ZONE) -> DataFrame:
    """Count present and expected half-hour slots for every local day in each meter's date range."""

    def day_start_utc(day: Column) -> Column:
        return times.local_to_utc(day.cast("timestamp_ntz"), zone)

    daily_counts = (
        filter_regular_readings(readings)
        .withColumn(
            "usage_date", times.utc_to_local(col("start_utc"), zone).cast("date")
        )
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("slots"))
    )
    # Expand each day with readings to cover the missing days after it. The data is already one row
    # per meter and day, so partitioning the window by meter alone is safe.
    epoch_day = unix_date("usage_date")
    next_epoch_day = lead(epoch_day).over(
        Window.partitionBy("meter_id").orderBy("usage_date")
    )
    day_ranges = daily_counts.withColumn(
        "last", coalesce(next_epoch_day - 1, epoch_day)
    )
    day = date_from_unix_date("day")
    day_seconds = times.seconds_between(
        day_start_utc(day), day_start_utc(date_add(day, 1))
    )
    present_slots = when(col("day") == epoch_day, col("slots")).otherwise(0)
    return (
        expand_range(day_ranges, "day", epoch_day, col("last"))
        .select(
            "meter_id",
            day.alias("usage_date"),
            (day_seconds / times.SLOT_SECONDS).cast("int").alias("expected_slots"),
            present_slots.cast("int").alias("present_slots"),
        )
        .withColumn("is_complete", col("present_slots") == col("expected_slots"))
    )


def stuck_runs(readings: DataFrame, min_readings: int = 12) -> DataFrame:
    """Find runs of consecutive half-hour slots in which a meter reported the same value."""
    runs = find_consecutive_runs(
        filter_regular_readings(readings),
        ["meter_id"],
        "slot",
        same=["consumption"],
        min_length=min_readings,
    )
    return runs.select(
        "meter_id",
        times.slot_start(col("first")).alias("run_start"),
        times.slot_start(col("last") + 1).alias("run_end"),
        col("length").alias("reading_count"),
        "consumption",
    )


def clock_and_band_audit(
    readings: DataFrame, bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Compare local-time and UTC results per meter, and sum usage in neither or both bands."""
    kwh = col("consumption")
    is_offpeak = col("is_offpeak")
    is_peak = col("is_peak")
    date_differs = col("start_utc").cast("date") != col("usage_date")
    is_offpeak_utc = bands.is_offpeak(times.time_of_day(col("start_utc")))
    return (
        with_bands(readings, "wall", bands)
        .groupBy("meter_id")
        .agg(
            sum_where(is_offpeak, kwh).alias("offpeak_wall_kwh"),
            sum_where(is_offpeak_utc, kwh).alias("offpeak_utc_kwh"),
            count_if(date_differs).alias("moved_readings"),
            sum_where(~is_offpeak & ~is_peak, kwh).alias("unbanded_kwh"),
            sum_where(is_offpeak & is_peak, kwh).alias("double_banded_kwh"),
        )
    )


def reconcile_summary(
    stored_days: DataFrame, readings: DataFrame, tolerance: float = 0.0005
) -> DataFrame:
    """Compare stored daily totals to the archive to find duplicate, missing or mismatched days."""
    stored_totals = (
        stored_days.filter(col("usage_date").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("stored_rows"),
            max_by("total_kwh", "row_id").alias("stored_kwh"),
        )
    )
    archive_totals = summarise_days(readings).select(
        *DAY_KEY, col("total_kwh").alias("archive_kwh")
    )
    status = (
        when(col("stored_rows") == 0, "not_stored")
        .when(col("archive_kwh").isNull(), "no_readings")
        .when(F.abs(col("stored_kwh") - col("archive_kwh")) < tolerance, "equal")
        .otherwise("differs")
    )
    joined = stored_totals.join(archive_totals, DAY_KEY, "full").fillna(
        0, ["stored_rows"]
    )
    return joined.withColumn("status", status)
