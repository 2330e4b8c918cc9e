"""Trends in each meter's daily usage and comparisons across meters.

All functions expect one row per meter and date, with a non-null `total_kwh`.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    month,
    size,
    sort_array,
    unix_date,
    when,
    year,
)

from wattledger.functions.numbers import comparable, median_of_sorted, share
from wattledger.functions.times import month_label, month_start
from wattledger.operators.outliers import compute_sigma_clipped_means
from wattledger.operators.ranking import with_rank_counts
from wattledger.operators.sequences import BLOCK_COLUMN, with_trailing_window


def rolling_usage(totals: DataFrame) -> DataFrame:
    """Compute 7- and 28-day moving averages, ignoring missing days, and month-to-date usage."""

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        window_7d = window.rangeBetween(-6, 0)
        window_28d = window.rangeBetween(-27, 0)
        window_mtd = window.partitionBy(
            "meter_id", BLOCK_COLUMN, month_start(col("usage_date"))
        )
        return {
            "mean_7d": avg("total_kwh").over(window_7d),
            "mean_28d": avg("total_kwh").over(window_28d),
            "days_28d": count("*").over(window_28d),
            "month_to_date_kwh": F.sum("total_kwh").over(window_mtd),
        }

    return with_trailing_window(
        totals, ["meter_id"], unix_date("usage_date"), 30, build_metrics
    )


def month_over_month(totals: DataFrame) -> DataFrame:
    """Compare each month's mean daily usage with the previous calendar month's, if it has data."""

    def get_previous_mean(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_mean_kwh": F.max("mean_kwh").over(window.rangeBetween(-1, -1))
        }

    means = totals.groupBy(
        "meter_id", month_start(col("usage_date")).alias("month")
    ).agg(count("*").alias("day_count"), avg("total_kwh").alias("mean_kwh"))
    month_index = year("month") * 12 + month("month")
    return with_trailing_window(
        means, ["meter_id"], month_index, 1, get_previous_mean
    ).select(
        "meter_id",
        month_label(col("month")).alias("month_label"),
        "day_count",
        "mean_kwh",
        "previous_mean_kwh",
        share(col("mean_kwh"), col("previous_mean_kwh")).alias("usage_ratio"),
    )


def monthly_ranking(totals: DataFrame) -> DataFrame:
    """Rank meters by monthly usage (1 is highest), with the fraction of meters that used less."""
    monthly = totals.groupBy(
        month_label(col("usage_date")).alias("month_label"), "meter_id"
    ).agg(comparable(F.sum("total_kwh")).alias("total_kwh"))
    return with_rank_counts(monthly, ["month_label"], "total_kwh").select(
        "month_label",
        "meter_id",
        "total_kwh",
        (col("rows_above") + 1).alias("usage_rank"),
        (col("rows_below") / col("group_rows")).alias("share_below"),
    )


def unusual_days(
    totals: DataFrame, lookback_days: int = 28, min_days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Find days with usage over `factor` or under 1/`factor` times the meter's trailing median."""

    def collect_history(window: WindowSpec) -> dict[str, Column]:
        prior_totals = collect_list("total_kwh").over(
            window.rangeBetween(-lookback_days, -1)
        )
        return {"earlier": sort_array(prior_totals)}

    total = comparable(col("total_kwh"))
    baseline = col("usual_kwh")
    direction = when(total > comparable(baseline * factor), "high").when(
        total < comparable(baseline / factor), "low"
    )
    return (
        with_trailing_window(
            totals,
            ["meter_id"],
            unix_date("usage_date"),
            lookback_days,
            collect_history,
        )
        .filter(size("earlier") >= min_days)
        .withColumn("usual_kwh", median_of_sorted(col("earlier")))
        .withColumn("direction", direction)
        .filter((baseline > 0) & col("direction").isNotNull())
        .drop("earlier")
    )


def typical_usage(totals: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each meter's mean daily usage, removing outliers by iterative sigma clipping."""
    means = compute_sigma_clipped_means(totals, "meter_id", "total_kwh", num_stddevs)
    return means.toDF(
        "meter_id", "typical_kwh", "kept_days", "removed_days", "round_count"
    )
