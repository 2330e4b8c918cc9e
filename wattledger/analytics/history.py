"""Arrival latency and revision history of readings.

All functions expect every valid version of the readings, including `reading_id` and `loaded_at`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wattledger.functions import times
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.readings import READING_KEY
from wattledger.sources.folders import materialize


def reading_revisions(versions: DataFrame, skew_threshold: int = 256) -> DataFrame:
    """Return versions whose consumption differs from the previous version, numbered per reading.

    Versions are compared in one window partition per reading. Spark pushes the `skew_threshold`
    row limit below the shuffle, and keys that reach it are recomputed across multiple tasks using
    range partitioning.
    """
    versions = versions.select("reading_id", *READING_KEY, "loaded_at", "consumption")
    version_window = Window.partitionBy(*READING_KEY).orderBy("reading_id")
    is_skewed = col("version_no") == skew_threshold
    candidates_df = materialize(
        versions.withColumn("version_no", row_number().over(version_window))
        .filter(col("version_no") <= skew_threshold)
        .withColumn("old_kwh", lag("consumption").over(version_window))
        .filter((col("consumption") != col("old_kwh")) | is_skewed)
    )
    revisions_df = _select_revisions(candidates_df, row_number().over(version_window))
    skewed_keys_df = candidates_df.filter(is_skewed).select(*READING_KEY)
    if skewed_keys_df.isEmpty():
        return revisions_df
    skewed_keys_df = broadcast_if_small(skewed_keys_df)
    skewed_revisions_df = _revisions_by_range_partition(
        versions.join(skewed_keys_df, READING_KEY, "left_semi")
    )
    return skewed_revisions_df.unionByName(
        revisions_df.join(skewed_keys_df, READING_KEY, "left_anti")
    )


def _revisions_by_range_partition(versions: DataFrame) -> DataFrame:
    """Detect revisions within evenly sized range partitions.

    One summary row per reading and partition carries the previous value and revision count across
    partition boundaries.
    """
    num_partitions = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = materialize(versions).repartitionByRange(
        num_partitions, *READING_KEY, "reading_id"
    )
    tagged_df = materialize(repartitioned_df.withColumn("range", spark_partition_id()))

    range_window = Window.partitionBy(*READING_KEY, "range").orderBy("reading_id")
    lagged_df = tagged_df.withColumn("previous", lag("consumption").over(range_window))
    summaries_df = lagged_df.groupBy(*READING_KEY, "range").agg(
        min_by("consumption", "reading_id").alias("first"),
        max_by("consumption", "reading_id").alias("last"),
        count_if(col("consumption") != col("previous")).alias("inner_changes"),
    )

    cross_range_window = Window.partitionBy(*READING_KEY).orderBy("range")
    change_count = col("inner_changes") + when(
        col("first") != col("carried"), 1
    ).otherwise(0)
    boundaries_df = summaries_df.withColumn(
        "carried", lag("last").over(cross_range_window)
    ).select(
        *READING_KEY,
        "range",
        "carried",
        (F.sum(change_count).over(cross_range_window) - change_count).alias("earlier"),
    )

    joined_df = lagged_df.join(boundaries_df, [*READING_KEY, "range"])
    return _select_revisions(
        joined_df.withColumn("old_kwh", coalesce("previous", "carried")),
        col("earlier") + row_number().over(range_window),
    )


def _select_revisions(df: DataFrame, revision_no: Column) -> DataFrame:
    return df.filter(col("consumption") != col("old_kwh")).select(
        "reading_id",
        *READING_KEY,
        "loaded_at",
        "old_kwh",
        col("consumption").alias("new_kwh"),
        revision_no.cast("int").alias("revision_no"),
    )


def totals_as_of_close(versions: DataFrame, closing_day: int = 3) -> DataFrame:
    """Compare each meter's UTC monthly total as of month close with its latest total.

    A month closes at the start of `closing_day` in the following month.
    """
    month = times.month_start(col("start_utc"))
    cutoff = date_add(add_months(month, 1), closing_day - 1).cast("timestamp_ntz")
    id_before_cutoff = when(col("loaded_at") < cutoff, col("reading_id"))
    closed_kwh = col("closed")
    final_kwh = col("final")
    return (
        versions.withColumn("id_if_known", id_before_cutoff)
        .groupBy(*READING_KEY)
        .agg(
            max_by("consumption", "id_if_known").alias("closed"),
            max_by("consumption", "reading_id").alias("final"),
        )
        .groupBy("meter_id", month.alias("month_label"))
        .agg(
            coalesce(F.sum(closed_kwh), lit(0.0)).alias("closed_kwh"),
            F.sum(final_kwh).alias("final_kwh"),
            count_if(closed_kwh.isNull()).alias("late_readings"),
            count_if(closed_kwh != final_kwh).alias("revised_readings"),
        )
        .withColumn("month_label", times.month_label(col("month_label")))
    )


def arrival_delays(versions: DataFrame) -> DataFrame:
    """Count readings by whole days from interval end to first arrival, with a cumulative share."""
    first_arrival = F.min(struct("loaded_at", "reading_id", "end_utc"))
    delay_seconds = times.seconds_between(col("first.end_utc"), col("first.loaded_at"))
    delay_days = greatest(floor(delay_seconds / times.DAY_SECONDS), lit(0)).cast("int")
    delays_df = (
        versions.groupBy(*READING_KEY)
        .agg(first_arrival.alias("first"))
        .groupBy(delay_days.alias("delay_days"))
        .agg(
            count("*").alias("reading_count"),
            count_distinct("meter_id").alias("meter_count"),
        )
    )
    # An unpartitioned window is safe: there is one row per day of delay, regardless of fleet size.
    cumulative_window = Window.orderBy("delay_days")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_readings = F.sum("reading_count")
    return delays_df.withColumn(
        "cumulative_share",
        total_readings.over(cumulative_window) / total_readings.over(global_window),
    )
