"""Disaggregate each meter's daily consumption into standby, heating, car charging and other use.

A meter measures only the total, so the components are estimates:

    standby   the 10th percentile of the month's half-hourly readings, as a constant base load
    charging  a charger-sized excess over the time-of-day baseline, sustained for an hour or more
    heating   the seasonal component of the remainder

No temperature data is available, so the day of year is a proxy for the weather, and winter lighting
counts as heating.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    cos,
    dayofyear,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    struct,
    when,
)

from wattledger.functions import times
from wattledger.functions.numbers import share, sum_where
from wattledger.models.chargers import SOCKET_KWH, STEADY_SHARE
from wattledger.operators.days import DAY_KEY
from wattledger.operators.joins import join_meters, salted_join
from wattledger.operators.readings import is_regular, with_bands
from wattledger.sources.folders import materialize

_COLDEST_DAY_OF_YEAR = 20
# Meters with at least this share of their variable use off-peak are assumed to use storage heaters.
_NIGHT_HEATED_SHARE = 0.3
# Prior weight of the pooled slope of similar meters, equivalent to the winter factor's sum of
# squared deviations over two spring months.
_SLOPE_PRIOR_SPREAD = 1.0


def disaggregate_end_uses(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Split `total_kwh` per meter and wall-clock day into four components that sum to it.

    `shiftable_kwh` is the charging and heating outside the off-peak band. Readings that are not
    regular half hours count as `other_kwh`, which is negative only if the total is.
    """
    days = materialize(_compute_daily_components(readings, meters))
    heating_share = 1 - exp(-col("slope") * _winter_factor())
    components = {
        "standby_kwh": col("standby"),
        "heating_kwh": col("variable") * heating_share,
        "charging_kwh": col("charging"),
    }
    explained_kwh = sum(components.values())
    # Negative readings can push the total below the component sum, so scale down proportionally.
    capped_kwh = least(explained_kwh, greatest("total_kwh", lit(0.0)))
    scale = coalesce(share(capped_kwh, explained_kwh), lit(0.0))
    shiftable_kwh = col("peak_charging") + col("peak_variable") * heating_share
    return salted_join(
        days, _fit_seasonal_slopes(days), "meter_id", "inner", "usage_date"
    ).select(
        *DAY_KEY,
        "total_kwh",
        *[(component * scale).alias(name) for name, component in components.items()],
        (col("total_kwh") - capped_kwh).alias("other_kwh"),
        (shiftable_kwh * scale).alias("shiftable_kwh"),
    )


def _compute_daily_components(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute daily total, standby, charging and residual `variable` use, with peak subtotals.

    Every window is partitioned by meter and month, so the windows and the daily aggregation share
    a single shuffle.
    """
    month_keys = ["meter_id", "month"]
    kwh = col("kwh")
    excess = col("excess")
    is_peak = ~col("is_offpeak")
    base_load = percentile_approx(kwh, 0.1).over(Window.partitionBy(*month_keys))
    slot_baseline = percentile_approx(kwh, 0.25).over(
        Window.partitionBy(*month_keys, "slot_no")
    )
    slots = (
        with_bands(readings)
        .select(
            *DAY_KEY,
            "consumption",
            "is_offpeak",
            times.month_start(col("usage_date")).alias("month"),
            times.epoch_slot(col("start_utc")).alias("slot"),
            times.slot_of_day(col("start_wall")).alias("slot_no"),
            when(is_regular() & (col("consumption") > 0), col("consumption")).alias(
                "kwh"
            ),
        )
        .withColumn("standby", when(kwh.isNotNull(), least(kwh, base_load)))
        .withColumn("excess", kwh - greatest(slot_baseline, "standby"))
        .withColumn("sustained", when(_is_sustained(month_keys), excess).otherwise(0.0))
    )
    # On a high baseline, such as storage heating, a sustained excess may just be normal variation.
    is_clear_excess = col("sustained") > kwh / 2
    above_standby = coalesce(kwh - col("standby"), lit(0.0))
    days = slots.groupBy(*month_keys, "usage_date").agg(
        F.sum("consumption").alias("total_kwh"),
        sum_where(kwh.isNotNull(), col("standby")).alias("standby"),
        _sum_day_and_peak(above_standby, is_peak).alias("above_standby"),
        _sum_day_and_peak(col("sustained"), is_peak).alias("sustained"),
        _sum_day_and_peak(
            when(is_clear_excess, col("sustained")).otherwise(0.0), is_peak
        ).alias("clear"),
    )

    charging = when(col("has_charger"), col("sustained")).otherwise(col("clear"))
    charger_labels = meters.select("meter_id", "has_charger")
    return join_meters(days, charger_labels, "left", spread_by="usage_date").select(
        *DAY_KEY,
        "total_kwh",
        "standby",
        charging["day"].alias("charging"),
        charging["peak"].alias("peak_charging"),
        (col("above_standby.day") - charging["day"]).alias("variable"),
        (col("above_standby.peak") - charging["peak"]).alias("peak_variable"),
    )


def _is_sustained(partition_keys: list[str]) -> Column:
    """Return whether a slot has a charger-sized excess that an adjacent slot closely matches."""
    window = Window.partitionBy(*partition_keys).orderBy("slot", "excess")
    excess = col("excess")

    def matches_neighbour(offset: int) -> Column:
        is_adjacent = lead("slot", offset).over(window) == col("slot") + offset
        change = F.abs(lead(excess, offset).over(window) - excess)
        return is_adjacent & (change <= STEADY_SHARE * excess)

    return (excess >= SOCKET_KWH) & (matches_neighbour(-1) | matches_neighbour(1))


def _sum_day_and_peak(kwh: Column, is_peak: Column) -> Column:
    return struct(F.sum(kwh).alias("day"), sum_where(is_peak, kwh).alias("peak"))


def _fit_seasonal_slopes(days: DataFrame) -> DataFrame:
    """Fit each meter's `slope`: the increase in its log variable use from summer to winter.

    A few weeks of history carry little seasonal signal, so each slope is shrunk towards the pooled
    slope of meters with the same `is_night_heated` flag.
    """
    log_kwh = log(when(col("variable") > 0, col("variable")))
    night_share = 1 - share(F.sum("peak_variable"), F.sum("variable"))
    regression_stats = days.groupBy("meter_id").agg(
        coalesce(regr_sxy(log_kwh, _winter_factor()), lit(0.0)).alias("rise"),
        coalesce(regr_sxx(log_kwh, _winter_factor()), lit(0.0)).alias("spread"),
        coalesce(night_share >= _NIGHT_HEATED_SHARE, lit(False)).alias(
            "is_night_heated"
        ),
    )
    pooled_slopes = regression_stats.groupBy("is_night_heated").agg(
        (F.sum("rise") / (F.sum("spread") + _SLOPE_PRIOR_SPREAD)).alias("pooled")
    )
    smoothed_sxy = col("rise") + _SLOPE_PRIOR_SPREAD * col("pooled")
    slope = greatest(smoothed_sxy / (col("spread") + _SLOPE_PRIOR_SPREAD), lit(0.0))
    # Safe to broadcast: there are at most two pooled slopes.
    with_prior = regression_stats.join(broadcast(pooled_slopes), "is_night_heated")
    return with_prior.select("meter_id", slope.alias("slope"))


def _winter_factor() -> Column:
    """Return a seasonal factor for `usage_date`, from 0 in July to 1 in January."""
    angle = (dayofyear("usage_date") - _COLDEST_DAY_OF_YEAR) * (2 * math.pi / 365.25)
    return (1 + cos(angle)) / 2
