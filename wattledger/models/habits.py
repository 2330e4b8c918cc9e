"""Impute missing half-hourly readings from each meter's usage profile.

The estimate is the meter's typical consumption for that local time and day type, with a monthly
seasonal adjustment. Means are computed in log space to dampen spikes. A mean based on few readings
is shrunk towards a broader one, falling back to the fleet mean for a meter with no readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    greatest,
    lit,
    log,
    struct,
    when,
)

from wattledger.analytics.intervals import missing_slots, with_gap_before
from wattledger.functions import times
from wattledger.sources.folders import materialize

# Added before the log transform so that a zero reading does not become an extreme value.
_FLOOR_KWH = 0.05
# Prior weight for the monthly effect: a month with this many readings has its effect halved.
_MONTH_PRIOR_READINGS = 96


def estimate_slots(
    observed: DataFrame, targets: DataFrame, zone: str = times.LOCAL_ZONE
) -> DataFrame:
    """Add `estimated_kwh` to each `meter_id` and UTC `slot` in `targets`.

    `observed` has `meter_id`, `slot` and `consumption`.
    """
    log_kwh = log(greatest("consumption", lit(0.0)) + _FLOOR_KWH)
    is_weekend = col("is_weekend")
    slot_stats = materialize(
        _with_calendar_features(observed, zone)
        .groupBy("meter_id", "month", "slot_no", "is_weekend")
        .agg(F.sum(log_kwh).alias("total"), count("*").alias("count"))
    )
    by_time = slot_stats.groupBy("meter_id", "slot_no").agg(
        _sum_and_count().alias("all_days"),
        _sum_and_count(is_weekend).alias("weekends"),
        _sum_and_count(~is_weekend).alias("weekdays"),
    )
    fleet_means = slot_stats.groupBy("slot_no").agg(
        (F.sum("total") / F.sum("count")).alias("fleet_level")
    )
    window = Window.partitionBy("meter_id")
    by_month = (
        slot_stats.groupBy("meter_id", "month")
        .agg(_sum_and_count().alias("own"))
        .withColumn(
            "meter_level",
            F.sum("own.total").over(window) / F.sum("own.count").over(window),
        )
    )

    prior_mean = coalesce("meter_level", "fleet_level")
    slot_mean = _smoothed_mean(col("all_days"), prior_mean, 0.1)
    day_type_stats = when(is_weekend, col("weekends")).otherwise(col("weekdays"))
    month_effect = (
        _smoothed_mean(col("own"), prior_mean, _MONTH_PRIOR_READINGS) - prior_mean
    )
    estimate = (
        exp(_smoothed_mean(day_type_stats, slot_mean, 1) + month_effect) - _FLOOR_KWH
    )
    return (
        _with_calendar_features(targets, zone)
        .join(by_time, ["meter_id", "slot_no"], "left")
        .join(by_month, ["meter_id", "month"], "left")
        # Safe to broadcast: one row for each of the 48 half hours of the day.
        .join(broadcast(fleet_means), "slot_no", "left")
        .select(*targets.columns, greatest(estimate, lit(0.0)).alias("estimated_kwh"))
    )


def fill_long_gaps(
    readings: DataFrame,
    min_gap_slots: int = 5,
    max_gap_slots: int = 336,
    holdout_day: int = 15,
) -> DataFrame:
    """Impute gaps of `min_gap_slots` to `max_gap_slots` half hours, plus a holdout for evaluation.

    Readings on `holdout_day` of each UTC month are excluded from training and estimated too. Only
    these rows have an `actual_kwh`.
    """
    # This copy is sorted by meter and time, so partial aggregation reduces the shuffle size.
    regular = materialize(with_gap_before(readings, max_gap_slots))
    start = times.slot_start(col("slot"))
    is_holdout = dayofmonth(start.cast("date")) == holdout_day
    missing = missing_slots(regular, min_gap_slots).select("meter_id", "slot")
    targets = regular.filter(is_holdout).unionByName(missing, allowMissingColumns=True)
    return estimate_slots(regular.filter(~is_holdout), targets).select(
        "meter_id",
        start.alias("slot_start"),
        col("consumption").alias("actual_kwh"),
        "estimated_kwh",
    )


def _with_calendar_features(slots: DataFrame, zone: str) -> DataFrame:
    local_time = col("local")
    return slots.withColumn(
        "local", times.utc_to_local(times.slot_start(col("slot")), zone)
    ).withColumns(
        {
            "slot_no": times.slot_of_day(local_time),
            "is_weekend": times.is_weekend(local_time),
            "month": times.month_start(local_time),
        }
    )


def _sum_and_count(condition: Column | None = None) -> Column:
    """Sum `total` (log consumption) and `count` into a struct, optionally under a `condition`."""
    weight = lit(1) if condition is None else condition.cast("int")
    return struct(
        *[F.sum(col(name) * weight).alias(name) for name in ("total", "count")]
    )


def _smoothed_mean(stats: Column, prior: Column, weight: float) -> Column:
    """Return the mean of `stats`, smoothed with `weight` pseudo-observations equal to `prior`."""
    return coalesce(
        (stats["total"] + weight * prior) / (stats["count"] + weight), prior
    )
