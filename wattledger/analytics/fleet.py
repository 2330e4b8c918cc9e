"""Fleet-wide aggregates. Output size scales with the date range, not the number of meters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from wattledger.functions import times
from wattledger.operators.readings import filter_regular_readings, with_bands

WINDOW_HOURS = 4
LOAD_MEASURES = ["reading_count", "total_kwh"]


def load_curve(readings: DataFrame) -> DataFrame:
    """Compute fleet consumption and the top-consuming meter for each UTC half-hour slot."""
    top_meter = F.min(struct(-col("consumption"), "meter_id"))
    return (
        filter_regular_readings(readings)
        .groupBy(col("start_utc").alias("slot_start"))
        .agg(
            count("*").alias("meter_count"),
            F.sum("consumption").alias("total_kwh"),
            avg("consumption").alias("mean_kwh"),
            top_meter["meter_id"].alias("top_meter_id"),
        )
    )


def hourly_load(readings: DataFrame, counted: Column | None = None) -> DataFrame:
    """Aggregate fleet consumption and reading counts by UTC hour.

    The optional `counted` predicate restricts the count but does not affect total consumption.
    """
    epoch_hour = floor(times.epoch_seconds(col("start_utc")) / 3600)
    reading_count = count("*") if counted is None else count_if(counted)
    return (
        readings.groupBy(epoch_hour.alias("start_utc"))
        .agg(
            reading_count.alias("reading_count"),
            F.sum("consumption").alias("total_kwh"),
        )
        .withColumn("start_utc", times.from_epoch_seconds(col("start_utc") * 3600))
    )


def sliding_load(hourly_df: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Sum `hourly_load` output over sliding windows with a one-hour slide.

    Only hourly aggregates are exploded into their windows, never individual readings.
    """
    window_starts = [
        col("start_utc") - times.duration(hours=offset) for offset in range(hours)
    ]
    window_end = col("window_start") + times.duration(hours=hours)
    return (
        hourly_df.withColumn("window_start", explode(array(*window_starts)))
        .groupBy("window_start", window_end.alias("window_end"))
        .agg(*[F.sum(name).alias(name) for name in LOAD_MEASURES])
    )


def consumption_quantiles(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute approximate p50, p90 and p99 half-hourly consumption by local month and band.

    Each result is an observed value with a relative rank error of at most `1 / accuracy`.
    """
    month = times.month_start(col("usage_date")).alias("month")
    quantiles = percentile_approx("consumption", [0.5, 0.9, 0.99], accuracy)
    return (
        with_bands(filter_regular_readings(readings))
        .groupBy(month, "is_offpeak")
        .agg(count("*").alias("reading_count"), quantiles.alias("quantiles"))
        .select(
            times.month_label(col("month")).alias("month_label"),
            when(col("is_offpeak"), "offpeak").otherwise("peak").alias("band"),
            "reading_count",
            *[
                get("quantiles", i).alias(f"p{pct}_kwh")
                for i, pct in enumerate((50, 90, 99))
            ],
        )
    )


def reporting_meters(
    versions: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct reporting meters over trailing windows ending on each UTC date.

    Daily HyperLogLog sketches (standard error under 1%) are merged into every window containing
    that day, so the readings are scanned once and never shuffled.
    """
    daily_df = versions.groupBy(col("start_utc").cast("date").alias("day")).agg(
        count("*").alias("rows"), hll_sketch_agg("meter_id", 14).alias("sketch")
    )
    age = col("age")
    sketches = {
        days: hll_union_agg(when(age < days, col("sketch"))) for days in window_days
    }
    estimates = [
        hll_sketch_estimate(sketches[days]).alias(f"meters_{days}d")
        for days in window_days
    ]
    return (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("usage_date"))
        .agg(F.sum(when(age == 0, col("rows"))).alias("row_count"), *estimates)
        .filter(col("row_count").isNotNull())
    )


def heavy_meters(raw_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find heavy hitters: meters that account for more than `min_share` of all archive rows.

    Map-side partial aggregation makes exact counts as cheap as a sketch.
    """
    total_rows = raw_df.select(count("*")).scalar()
    counts_df = raw_df.groupBy("meter_id").agg(count("*").alias("estimated_rows"))
    return counts_df.filter(col("estimated_rows") > total_rows * min_share)
