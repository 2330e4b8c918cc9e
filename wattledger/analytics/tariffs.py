"""Usage costs under every tariff, a meter's current tariff and the cheapest tariff.

Readings are pre-aggregated to one row per meter and day, holding the usage inside and outside each
low-rate band. Only those rows are joined to meters and tariffs, which are broadcast when small.
"""

import math
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from wattledger.functions import times
from wattledger.functions.bands import STANDARD_BANDS, in_band, parse_clock_seconds
from wattledger.functions.numbers import array_sum, comparable, sum_where
from wattledger.operators.days import DAY_KEY
from wattledger.operators.joins import broadcast_if_small, join_meters
from wattledger.operators.latest import latest_per_key
from wattledger.operators.readings import FIRST_DAY, filter_starting_from

# Days are equi-joined to tariffs on a period bucket. Dates after the last period are clamped to
# it, which limits the number of buckets for an open-ended tariff.
_PERIOD_DAYS = 32
_LAST_PERIOD = date(2060, 1, 1)

# Maximum segments per day for half-hour-aligned bands. Above this, readings are collected unsummed.
MAX_STRETCHES = 48


def cost_under_every_tariff(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Price each meter-day under every tariff version valid on that date."""
    priced = _price_days(_daily_usage_segments(readings, tariffs), tariffs, "inner")
    return priced.select(*DAY_KEY, "tariff_id", "low_kwh", "high_kwh", "cost")


def cost_under_own_tariff(
    readings: DataFrame, meters: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Price each meter-day under its product's latest valid version; cost is null if none."""
    products = meters.select("meter_id", col("tariff_name").alias("product"))
    days = join_meters(
        _daily_usage_segments(readings, tariffs),
        products,
        "left",
        spread_by="usage_date",
    )
    priced = _price_days(days, tariffs, "left", col("product") == col("tariff_name"))
    costs = priced.select(*DAY_KEY, "total_kwh", "tariff_id", "cost")
    return latest_per_key(costs, DAY_KEY, zeroifnull("tariff_id"))


def monthly_bills(daily_costs: DataFrame) -> DataFrame:
    """Aggregate `cost_under_own_tariff` output by meter and month, counting unpriced days."""
    month = times.month_label(col("usage_date")).alias("month_label")
    return daily_costs.groupBy("meter_id", month).agg(
        count("tariff_id").alias("priced_days"),
        count_if(col("tariff_id").isNull()).alias("unpriced_days"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("cost").alias("cost"),
    )


def cheapest_products(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Find the cheapest product per meter among those that cover all of its days."""
    return (
        _product_costs(readings, tariffs)
        .groupBy("meter_id")
        .agg(_cheapest_product_agg().alias("best"))
        .select("meter_id", "best.tariff_name", "best.cost")
        .filter(col("tariff_name").isNotNull())
    )


def switch_savings(
    readings: DataFrame, meters: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compute savings on the cheapest product for meters whose current product covers every day."""
    products = meters.select("meter_id", col("tariff_name").alias("own_tariff"))
    own_totals = when(
        col("tariff_name") == col("own_tariff"), struct("day_count", "cost")
    )
    return (
        _product_costs(readings, tariffs)
        .join(products, "meter_id")
        .groupBy("meter_id", "own_tariff")
        .agg(_cheapest_product_agg().alias("best"), F.max(own_totals).alias("own"))
        .filter(col("own.day_count") == col("best.day_count"))
        .select(
            "meter_id",
            "own_tariff",
            col("own.cost").alias("own_cost"),
            col("best.tariff_name").alias("best_tariff"),
            greatest(col("own.cost") - col("best.cost"), lit(0.0)).alias("saving"),
            "own.day_count",
        )
    )


def best_offpeak_windows(readings: DataFrame) -> DataFrame:
    """Find each meter's highest-usage window with the same duration as the off-peak band.

    Windows start on local half-hour boundaries and may wrap midnight. Ties go to the earliest.
    """
    offpeak_start_slot = STANDARD_BANDS.offpeak_start.seconds // times.SLOT_SECONDS
    width = (
        STANDARD_BANDS.offpeak_end.seconds // times.SLOT_SECONDS - offpeak_start_slot
    )
    slots = sequence(lit(0), lit(times.SLOTS_PER_DAY - 1))
    slot_totals = transform(
        slots, lambda slot: zeroifnull(try_element_at("sums", slot))
    )
    two_day_totals = concat("by_slot", "by_slot")
    window_totals = transform(
        slots, lambda slot: array_sum(F.slice(two_day_totals, slot + 1, width))
    )
    scores = transform("windows", comparable)
    best_slot = col("best")
    window_start = format_string(
        "%02d:%02d", (best_slot / 2).cast("int"), best_slot % 2 * 30
    )
    return (
        readings.groupBy("meter_id", times.slot_of_day(col("start_wall")).alias("slot"))
        .agg(F.sum("consumption").alias("kwh"))
        .groupBy("meter_id")
        .agg(map_from_entries(collect_list(struct("slot", "kwh"))).alias("sums"))
        .withColumn("by_slot", slot_totals)
        .withColumn("windows", window_totals)
        .withColumn("best", (array_position(scores, array_max(scores)) - 1).cast("int"))
        .select(
            "meter_id",
            window_start.alias("window_start"),
            get("windows", best_slot).alias("window_kwh"),
            get("windows", offpeak_start_slot).alias("offpeak_kwh"),
            array_sum(col("by_slot")).alias("total_kwh"),
        )
    )


def _product_costs(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute the number of priced days and total cost per meter and product.

    A sentinel product with a null name covers every day at infinite cost, so it ranks first only
    when no real product covers all of a meter's days.
    """
    sentinel_product = tariffs.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("tariff_id"),
        lit(0.0).alias("high_rate"),
        lit(math.inf).alias("standing_charge"),
    )
    candidates = tariffs.unionByName(sentinel_product, allowMissingColumns=True)
    priced = _price_days(
        _daily_usage_segments(readings, candidates), candidates, "inner"
    )
    return (
        latest_per_key(priced, [*DAY_KEY, "tariff_name"], "tariff_id")
        .groupBy("meter_id", "tariff_name")
        .agg(count("*").alias("day_count"), F.sum("cost").alias("cost"))
    )


def _cheapest_product_agg() -> Column:
    """Build an aggregate that picks a product by most days covered, then lowest cost, then name."""
    sort_keys = [-col("day_count"), comparable(col("cost")), "tariff_name"]
    return F.min(struct(*sort_keys, "day_count", "cost"))


def _daily_usage_segments(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Aggregate each billed meter-day into `total_kwh` and a `parts` array of (`second`, `kwh`).

    The boundaries of all tariff bands split the day into segments. No boundary falls inside a
    segment, so its readings are summed and keyed by its start in seconds since midnight.
    """
    start = col("start_wall")
    second = col("second")
    kwh = col("kwh")
    billed_usage = filter_starting_from(readings).select(
        "meter_id",
        start.cast("date").alias("usage_date"),
        times.second_of_day(start).alias("second"),
        col("consumption").alias("kwh"),
    )
    band_bounds = array(
        lit(0), *[parse_clock_seconds(col(c)) for c in ("band_start", "band_end")]
    )
    bound_rows = (
        tariffs.select(explode(band_bounds)).dropna().distinct().take(MAX_STRETCHES + 1)
    )
    if len(bound_rows) > MAX_STRETCHES:
        segments = collect_list(struct(second, kwh))
    else:
        bounds = sorted({0, times.DAY_SECONDS, *(bound for (bound,) in bound_rows)})
        sums = {
            lo: sum_where((second >= lo) & (second < hi), kwh)
            for lo, hi in pairwise(bounds)
        }
        segments = array(
            *[struct(lit(lo).alias("second"), sums[lo].alias("kwh")) for lo in sums]
        )
    return billed_usage.groupBy(*DAY_KEY).agg(
        F.sum(kwh).alias("total_kwh"), segments.alias("parts")
    )


def _price_days(
    days: DataFrame, tariffs: DataFrame, how: str, *conditions: Column
) -> DataFrame:
    """Join days to applicable tariff versions and compute low- and high-rate usage and cost."""
    day = col("usage_date")
    is_effective = day.between(coalesce("valid_from", day), coalesce("valid_to", day))
    join_conditions = [_period_bucket(day) == col("period"), is_effective, *conditions]

    def sum_usage(low_rate: bool) -> Column:
        def add_segment(acc: Column, segment: Column) -> Column:
            is_low_rate = in_band(
                segment["second"], col("cheap_from"), col("cheap_until")
            )
            return when(is_low_rate == low_rate, acc + segment["kwh"]).otherwise(acc)

        return aggregate("parts", lit(0.0), add_segment)

    energy_cost = col("low_kwh") * col("low_rate") + col("high_kwh") * col("high_rate")
    return (
        days.join(broadcast_if_small(_rates_by_period(tariffs)), join_conditions, how)
        .withColumns(
            {"low_kwh": sum_usage(low_rate=True), "high_kwh": sum_usage(low_rate=False)}
        )
        .select(
            *(*DAY_KEY, "tariff_id", "tariff_name", "low_kwh", "high_kwh", "total_kwh"),
            (energy_cost + col("standing_charge")).alias("cost"),
        )
    )


def _rates_by_period(tariffs: DataFrame) -> DataFrame:
    """Fill in defaults for tariff versions with a high rate and explode them by period bucket."""
    start, end = (parse_clock_seconds(col(name)) for name in ("band_start", "band_end"))
    has_band = start.isNotNull() & end.isNotNull()
    first_period = _period_bucket(greatest("valid_from", lit(FIRST_DAY)))
    last_period = greatest(_period_bucket(col("valid_to")), first_period)
    return tariffs.filter(col("high_rate").isNotNull()).select(
        "tariff_id",
        "tariff_name",
        "valid_from",
        "valid_to",
        "high_rate",
        coalesce("low_rate", "high_rate").alias("low_rate"),
        coalesce("standing_charge", lit(0.0)).alias("standing_charge"),
        when(has_band, start).otherwise(0).alias("cheap_from"),
        when(has_band, end).otherwise(0).alias("cheap_until"),
        explode(sequence(first_period, last_period)).alias("period"),
    )


def _period_bucket(day: Column) -> Column:
    return floor(unix_date(least(day, lit(_LAST_PERIOD))) / _PERIOD_DAYS)
