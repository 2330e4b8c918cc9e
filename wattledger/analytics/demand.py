"""Meter and account demand analytics: load profiles, peaks, high-load sessions and standby load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    min_by,
    sort_array,
    struct,
    when,
)

from wattledger.functions import times
from wattledger.functions.numbers import comparable, median_of_sorted, share
from wattledger.operators.days import DAY_KEY
from wattledger.operators.joins import join_meters
from wattledger.operators.readings import (
    filter_positive_duration,
    filter_regular_readings,
    with_bands,
)
from wattledger.operators.sequences import find_consecutive_runs


def load_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean and median consumption by meter, weekday/weekend and local half-hour slot.

    Each group has about one reading per calendar day, few enough to collect into an array for an
    exact median.
    """
    start = col("start_wall")
    group_keys = ["meter_id", "day_type", "slot_no"]
    return (
        filter_regular_readings(readings)
        .withColumn(
            "day_type", when(times.is_weekend(start), "weekend").otherwise("weekday")
        )
        .withColumn("slot_no", times.slot_of_day(start))
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("reading_count"),
            avg("consumption").alias("mean_kwh"),
            sort_array(collect_list("consumption")).alias("values"),
        )
        .withColumn("median_kwh", median_of_sorted(col("values")))
        .drop("values")
    )


def monthly_peaks(readings: DataFrame) -> DataFrame:
    """Compute peak power, its first occurrence and the load factor per meter and local month."""
    duration_hours = (col("end") - col("start")) / 3600
    power_kw = col("consumption") / duration_hours
    return (
        filter_positive_duration(readings)
        .groupBy("meter_id", times.month_start(col("start_wall")).alias("month"))
        .agg(
            F.max(power_kw).alias("max_kw"),
            F.min(struct(-comparable(power_kw), "start_utc"))["start_utc"].alias(
                "max_start_utc"
            ),
            (F.sum("consumption") / F.sum(duration_hours)).alias("mean_kw"),
        )
        .select(
            "meter_id",
            times.month_label(col("month")).alias("month_label"),
            "max_kw",
            "max_start_utc",
            "mean_kw",
            share(col("mean_kw"), col("max_kw")).alias("load_factor"),
        )
    )


def coincident_peaks(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Find the half-hour slot with the highest combined consumption per account and UTC month.

    `separate_peaks_kwh` is the non-coincident peak: the sum of each meter's individual peak.
    """
    keys = ["account_id", "month"]
    accounts_df = meters.filter(col("account_id").isNotNull()).select(
        "meter_id", "account_id"
    )
    # Grouping sets aggregate per slot and per meter in one pass. Neither grouping requires all of
    # an account's rows in a single partition.
    partial_agg_df = (
        join_meters(
            filter_regular_readings(readings), accounts_df, "inner", spread_by="slot"
        )
        .withColumn("month", times.month_start(col("start_utc")))
        .groupingSets(
            [[*keys, "start_utc"], [*keys, "meter_id"]], *keys, "start_utc", "meter_id"
        )
        .agg(
            F.sum("consumption").alias("kwh"),
            count("*").alias("meter_count"),
            F.max("consumption").alias("own_peak"),
        )
    )
    is_slot_total = col("meter_id").isNull()
    peak_candidate = struct(-comparable(col("kwh")), "start_utc", "kwh", "meter_count")
    return (
        partial_agg_df.groupBy(*keys)
        .agg(
            F.min(when(is_slot_total, peak_candidate)).alias("peak"),
            F.sum(when(~is_slot_total, col("own_peak"))).alias("separate_peaks_kwh"),
        )
        .select(
            "account_id",
            times.month_label(col("month")).alias("month_label"),
            col("peak.start_utc").alias("slot_start"),
            col("peak.kwh").alias("coincident_kwh"),
            "peak.meter_count",
            "separate_peaks_kwh",
        )
    )


def high_load_sessions(
    readings: DataFrame, min_kwh: float = 1.5, min_readings: int = 2
) -> DataFrame:
    """Sessionize consecutive high-load slots (e.g. EV charging) and sum total and off-peak kWh."""
    kwh = col("consumption")
    high_load_df = with_bands(
        filter_regular_readings(readings.filter(kwh >= min_kwh))
    ).withColumns(
        {"total_kwh": kwh, "offpeak_kwh": when(col("is_offpeak"), kwh).otherwise(0.0)}
    )
    sum_cols = ["total_kwh", "offpeak_kwh"]
    return find_consecutive_runs(
        high_load_df, ["meter_id"], "slot", sums=sum_cols, min_length=min_readings
    ).select(
        "meter_id",
        times.slot_start(col("first")).alias("session_start"),
        times.slot_start(col("last") + 1).alias("session_end"),
        *sum_cols,
    )


def standby_loads(readings: DataFrame) -> DataFrame:
    """Estimate standby power per meter and local month from the 10th percentile of positive usage.

    A month has about 1,500 half-hour slots, few enough to collect into an array for an exact
    percentile.
    """
    reading_count = col("reading_count")
    p10_kwh = element_at("values", ceil(reading_count / 10).cast("int"))
    return (
        filter_regular_readings(readings.filter(col("consumption") > 0))
        .withColumn("month", times.month_start(col("start_wall")))
        .repartition("meter_id", "month")
        .groupBy("meter_id", "month")
        .agg(
            count("*").alias("reading_count"),
            F.sum("consumption").alias("kwh"),
            sort_array(collect_list("consumption")).alias("values"),
        )
        .select(
            "meter_id",
            times.month_label(col("month")).alias("month_label"),
            reading_count,
            (p10_kwh * 2).alias("standby_kw"),
            (p10_kwh * reading_count / col("kwh")).alias("standby_share"),
        )
    )


def limit_crossings(readings: DataFrame, limit_kwh: float = 30.0) -> DataFrame:
    """Find the first reading per meter and local day whose running total reaches `limit_kwh`."""
    day_window = Window.partitionBy(*DAY_KEY).orderBy("start_utc")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Reuse an existing date column to preserve any partitioning by day.
    if "usage_date" not in readings.columns:
        readings = readings.withColumn("usage_date", col("start_wall").cast("date"))
    return (
        readings.withColumn("running_kwh", F.sum("consumption").over(cumulative_window))
        .filter(comparable(col("running_kwh")) >= limit_kwh)
        .groupBy(*DAY_KEY)
        .agg(
            F.min("start_utc").alias("crossed_start_utc"),
            min_by("running_kwh", "start_utc").alias("running_kwh"),
        )
    )
