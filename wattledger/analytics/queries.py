"""Report queries that run against a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics import (
    demand,
    fleet,
    history,
    intervals,
    meters,
    quality,
    tariffs,
    trends,
    usage,
)
from wattledger.operators.cursors import compute_cursors, build_next_requests
from wattledger.operators.days import (
    select_daily_totals,
    aggregate_staged_measure,
    summarise_days,
)
from wattledger.operators.readings import (
    FIRST_DAY,
    calendar_bounds,
    filter_starting_between,
    filter_starting_from,
    parse_valid_readings,
    convert_wall_clock_readings,
    filter_by_band,
    filter_by_time_range,
    prefilter_raw_by_time_range,
)
from wattledger.sources import walks
from wattledger.sources.dataset import Dataset

_STAGED_COLUMNS = ["staged_id", "meter_id", "consumption", "start_wall", "end_wall"]


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deduplicated readings into peak, off-peak and total usage per meter and local day."""
    return summarise_days(Dataset(spark, data_dir).readings(FIRST_DAY))


def daily_offpeak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum staged off-peak usage per day, omitting days with no off-peak readings."""
    return aggregate_staged_measure(
        Dataset(spark, data_dir)["staged_readings"], "offpeak_kwh"
    )


def daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum staged peak usage per day, omitting days with no peak readings."""
    return aggregate_staged_measure(
        Dataset(spark, data_dir)["staged_readings"], "peak_kwh"
    )


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all staged usage per day."""
    return aggregate_staged_measure(
        Dataset(spark, data_dir)["staged_readings"], "total_kwh"
    )


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored daily measures by meter and month."""
    return usage.monthly_totals(Dataset(spark, data_dir)["stored_days"])


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored daily measures by meter and week."""
    return usage.weekly_totals(Dataset(spark, data_dir)["stored_days"])


def range_total(
    spark: SparkSession,
    data_dir: str,
    low: datetime = datetime(2022, 1, 1),
    high: datetime = datetime(2022, 1, 2),
) -> DataFrame:
    """Sum usage per meter for readings with start >= `low` and end < `high` in local time."""
    readings = interval_filter(spark, data_dir, low, high)
    return usage.meter_totals(Dataset(spark, data_dir)["meters"], readings)


def month_daily_totals(
    spark: SparkSession, data_dir: str, year: int = 2022, month: int = 1
) -> DataFrame:
    """Sum archived readings by meter and UTC day for the given month."""
    readings = _readings_in_period(spark, data_dir, year, month)
    return usage.calendar_totals(readings).drop("year_text", "month_text")


def year_daily_totals(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Sum archived readings by meter and UTC day for the given year."""
    return usage.calendar_totals(_readings_in_period(spark, data_dir, year))


def year_daily_offpeak(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Sum archived off-peak readings by meter and UTC day for the given year."""
    return usage.calendar_totals(_readings_in_period(spark, data_dir, year), "offpeak")


def year_daily_peak(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Sum archived peak readings by meter and UTC day for the given year."""
    return usage.calendar_totals(_readings_in_period(spark, data_dir, year), "peak")


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each account's usage and off-peak share by month, by year and overall."""
    dataset = Dataset(spark, data_dir)
    return usage.account_totals(dataset.days(), dataset["meters"])


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive local and UTC timestamps, calendar fields and band flags for every raw reading."""
    return usage.describe_readings(Dataset(spark, data_dir)["raw_readings"])


def since_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged readings that start on or after the first day included in summaries."""
    return filter_starting_from(_staged(spark, data_dir)).select(*_STAGED_COLUMNS)


def offpeak_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged off-peak readings, for tracing a total back to its source rows."""
    return filter_by_band(_staged(spark, data_dir), "offpeak").select(*_STAGED_COLUMNS)


def peak_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged peak readings, for tracing a total back to its source rows."""
    return filter_by_band(_staged(spark, data_dir), "peak").select(*_STAGED_COLUMNS)


def calendar_period(
    spark: SparkSession, data_dir: str, year: int = 2021, month: int | None = None
) -> DataFrame:
    """Return archived readings that start in the given UTC year or month."""
    readings = _readings_in_period(spark, data_dir, year, month)
    return readings.select(
        "reading_id", "meter_id", "consumption", "start_utc", "end_utc"
    )


def interval_filter(
    spark: SparkSession,
    data_dir: str,
    low: datetime = datetime(2022, 1, 1),
    high: datetime = datetime(2022, 1, 2),
) -> DataFrame:
    """Return the archived readings that `range_total` aggregates."""
    candidates = prefilter_raw_by_time_range(
        Dataset(spark, data_dir)["raw_readings"], low, high, until="end_time"
    )
    readings = filter_by_time_range(
        parse_valid_readings(candidates), low, high, inclusive="left"
    )
    return readings.select(
        "reading_id", "meter_id", "consumption", "start_wall", "end_wall"
    )


def fetch_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's request path and UTC cursor for the next incremental fetch."""
    dataset = Dataset(spark, data_dir)
    return build_next_requests(
        dataset["meters"], compute_cursors(dataset.versions(), "end_utc")
    )


def fetch_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's pagination outcome, with its fetched and API-reported counts."""
    page_visits = walks.walk_fetches(Dataset(spark, data_dir)["api_pages"])
    return walks.summarise_walks(page_visits, walks.FETCH_KEY).drop("failed_url")


def linked_meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meter records that share supply points or devices."""
    return meters.linked_groups(Dataset(spark, data_dir)["meters"])


def tariff_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each meter-day under every tariff valid on that date."""
    dataset = Dataset(spark, data_dir)
    return tariffs.cost_under_every_tariff(
        dataset.readings(FIRST_DAY), dataset["tariffs"]
    )


def monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly bill under its current product, applying price changes."""
    dataset = Dataset(spark, data_dir)
    daily_costs = tariffs.cost_under_own_tariff(
        dataset.readings(FIRST_DAY), dataset["meters"], dataset["tariffs"]
    )
    return tariffs.monthly_bills(daily_costs)


def cheapest_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest product for each meter's usage history."""
    dataset = Dataset(spark, data_dir)
    return tariffs.cheapest_products(dataset.readings(FIRST_DAY), dataset["tariffs"])


def tariff_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what each meter would have saved by switching to the cheapest product."""
    dataset = Dataset(spark, data_dir)
    return tariffs.switch_savings(
        dataset.readings(FIRST_DAY), dataset["meters"], dataset["tariffs"]
    )


def best_offpeak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's highest-usage four-hour window with the current off-peak band."""
    return tariffs.best_offpeak_windows(Dataset(spark, data_dir).readings())


def rolling_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and month-to-date usage from each meter's stored daily totals."""
    return trends.rolling_usage(_stored_totals(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's mean daily usage per month with the previous month's."""
    return trends.month_over_month(_stored_totals(spark, data_dir))


def monthly_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters by usage within each month."""
    return trends.monthly_ranking(_stored_totals(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a meter's usage was over twice or under half its trailing median."""
    return trends.unusual_days(_stored_totals(spark, data_dir))


def typical_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean daily usage, excluding outliers."""
    return trends.typical_usage(_stored_totals(spark, data_dir))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's invalid and duplicate raw rows by fault type."""
    dataset = Dataset(spark, data_dir)
    return quality.fault_counts(dataset["raw_readings"], dataset["meters"])


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and expected half-hour slots per meter and local day."""
    return quality.day_completeness(Dataset(spark, data_dir).readings())


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a meter reported a constant value."""
    return quality.stuck_runs(Dataset(spark, data_dir).readings())


def clock_and_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local-time and UTC band and date assignments per meter, and check band coverage."""
    return quality.clock_and_band_audit(Dataset(spark, data_dir).readings())


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily totals against the archive."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_summary(dataset["stored_days"], dataset.readings())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's reading history."""
    return intervals.reading_gaps(Dataset(spark, data_dir).readings())


def gap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier API requests needed to backfill gaps."""
    dataset = Dataset(spark, data_dir)
    return intervals.gap_requests(dataset.readings(), dataset["meters"])


def overlapping_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of readings from the same meter whose intervals overlap."""
    return intervals.overlapping_pairs(Dataset(spark, data_dir).readings())


def resample_half_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings of any duration or alignment to half-hour slots."""
    return intervals.resample_half_hours(Dataset(spark, data_dir).readings())


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing half-hour slots in gaps of up to two hours."""
    return intervals.fill_short_gaps(Dataset(spark, data_dir).readings())


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value change for readings that were fetched more than once."""
    return history.reading_revisions(Dataset(spark, data_dir).versions())


def totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's monthly total as of month close with its current total."""
    return history.totals_as_of_close(Dataset(spark, data_dir).versions())


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first-arrival delay of readings, to help size the lookback window for updates."""
    return history.arrival_delays(Dataset(spark, data_dir).versions())


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's half-hourly load profile for weekdays and weekends."""
    return demand.load_profiles(Dataset(spark, data_dir).readings())


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's monthly peak demand, when it occurred, and the load factor."""
    return demand.monthly_peaks(Dataset(spark, data_dir).readings())


def account_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the half-hour slot with the highest combined meter usage per account and month."""
    dataset = Dataset(spark, data_dir)
    return demand.coincident_peaks(dataset.readings(), dataset["meters"])


def high_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained high-load sessions, such as EV charging, and their off-peak portion."""
    return demand.high_load_sessions(Dataset(spark, data_dir).readings())


def standby_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's monthly standby load from its lowest-usage half-hour slots."""
    return demand.standby_loads(Dataset(spark, data_dir).readings())


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage across all meters per half-hour slot."""
    return fleet.load_curve(Dataset(spark, data_dir).readings())


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of half-hourly usage by month and band."""
    return fleet.consumption_quantiles(Dataset(spark, data_dir).readings())


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting meters per day and over the trailing weeks."""
    return fleet.reporting_meters(Dataset(spark, data_dir).versions())


def approx_heavy_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter meters by archive row count, which can indicate repeated fetches."""
    return fleet.heavy_meters(Dataset(spark, data_dir)["raw_readings"])


def _readings_in_period(
    spark: SparkSession, data_dir: str, year: int, month: int | None = None
) -> DataFrame:
    start, end = calendar_bounds(year, month)
    candidates = prefilter_raw_by_time_range(
        Dataset(spark, data_dir)["raw_readings"], start, end
    )
    return filter_starting_between(parse_valid_readings(candidates), start, end, "utc")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_wall_clock_readings(Dataset(spark, data_dir)["staged_readings"])


def _stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_daily_totals(Dataset(spark, data_dir).days())
