"""Week-ahead forecasts of daily consumption per meter and of mean half-hourly fleet load.

Each forecast is a weighted median of all historical values. Weights decay with a three-week
half-life and are reduced for the other day type (weekday or weekend). The median is robust to
outliers such as spikes, zeroed days and occasional overnight car charging.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from wattledger.functions import times
from wattledger.operators.days import DAY_KEY
from wattledger.operators.joins import salted_join
from wattledger.sources.folders import materialize

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 21
OTHER_DAY_TYPE_WEIGHT = 0.2


def forecast_days(totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `forecast_kwh` to each `meter_id` and `usage_date`, from that meter's daily totals."""
    return _forecast(totals.withColumnRenamed("total_kwh", "kwh"), targets, "meter_id")


def forecast_slots(
    curve: DataFrame, targets: DataFrame, zone: str = times.LOCAL_ZONE
) -> DataFrame:
    """Add `forecast_kwh` to each UTC `slot_start`, from a load curve's means at that local time."""
    local_time = times.utc_to_local(col("slot_start"), zone)
    calendar_cols = {
        "usage_date": local_time.cast("date"),
        "slot_no": times.slot_of_day(local_time),
    }
    history = curve.withColumns({**calendar_cols, "kwh": col("mean_kwh")})
    return _forecast(history, targets.withColumns(calendar_cols), "slot_no").drop(
        *calendar_cols
    )


def forecast_next_days(totals: DataFrame) -> DataFrame:
    """Forecast the week after each meter's latest day."""
    forecast_dates = sequence(date_add("latest", 1), date_add("latest", HORIZON_DAYS))
    targets = _get_latest_dates(totals).select(
        "meter_id", explode(forecast_dates).alias("usage_date")
    )
    return forecast_days(totals, targets)


def backtest_days(totals: DataFrame, min_history_days: int = 28) -> DataFrame:
    """Hold out each meter's latest week and return its actual and forecast daily totals.

    Meters with fewer than `min_history_days` earlier days are excluded.
    """
    is_holdout = datediff("latest", "usage_date") < HORIZON_DAYS
    days = materialize(
        salted_join(
            totals, _get_latest_dates(totals), "meter_id", "inner", "usage_date"
        )
    )
    history = days.filter(~is_holdout).select(*DAY_KEY, "total_kwh")
    eligible_meters = (
        history.groupBy("meter_id").count().filter(col("count") >= min_history_days)
    )
    targets = days.filter(is_holdout).join(eligible_meters, "meter_id", "left_semi")
    return forecast_days(
        history, targets.select(*DAY_KEY, col("total_kwh").alias("actual_kwh"))
    )


def backtest_slots(curve: DataFrame) -> DataFrame:
    """Hold out a load curve's latest week and return its actual and forecast half-hourly means."""
    curve = materialize(curve.select("slot_start", "mean_kwh"))
    latest_start = curve.select(F.max("slot_start")).scalar()
    is_holdout = col("slot_start") > latest_start - times.duration(days=HORIZON_DAYS)
    targets = curve.filter(is_holdout).withColumnRenamed("mean_kwh", "actual_kwh")
    return forecast_slots(curve.filter(~is_holdout), targets)


def _get_latest_dates(totals: DataFrame) -> DataFrame:
    return totals.groupBy("meter_id").agg(F.max("usage_date").alias("latest"))


def _forecast(history: DataFrame, targets: DataFrame, series_key: str) -> DataFrame:
    """Forecast each series from its `kwh` by `usage_date`, defaulting to 0 if it has no history."""
    age_days = datediff("last_date", "usage_date")
    is_same_day_type = times.is_weekend(col("usage_date")) == col("is_weekend")
    day_type_weight = when(is_same_day_type, 1).otherwise(OTHER_DAY_TYPE_WEIGHT)
    weight = day_type_weight * F.pow(0.5, age_days / HALF_LIFE_DAYS)
    last_dates = history.groupBy(series_key).agg(F.max("usage_date").alias("last_date"))
    medians = (
        salted_join(history, last_dates, series_key, "inner", spread_by="usage_date")
        .withColumn("is_weekend", explode(lit([False, True])))
        .withColumn(
            "in_upper_half", _reaches_weighted_median(weight, series_key, "is_weekend")
        )
        .filter("in_upper_half")
        .groupBy(series_key, "is_weekend")
        .agg(F.min("kwh").alias("median_kwh"))
    )
    return (
        targets.withColumn("is_weekend", times.is_weekend(col("usage_date")))
        .join(medians, [series_key, "is_weekend"], "left")
        .select(
            *targets.columns, greatest("median_kwh", lit(0.0)).alias("forecast_kwh")
        )
    )


def _reaches_weighted_median(weight: Column, *keys: str) -> Column:
    """Return whether the cumulative weight, in `kwh` order, is at least half the group total."""
    running_window = Window.partitionBy(*keys).orderBy("kwh", "usage_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return 2 * F.sum(weight).over(running_window) >= F.sum(weight).over(full_window)
