"""Run the streaming jobs on a folder of input tables.

Each function replays one table as a stream into a scratch store, waits until all available input is
processed, and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.days import DAY_KEY, MEASURES
from wattledger.sources import layout
from wattledger.sources.dataset import Dataset
from wattledger.sources.store import Store
from wattledger.streaming import aggregates, repeats, views
from wattledger.streaming.runner import replay_table


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from a stream of pages, including late readings and corrections."""
    store = Store.scratch(spark)
    pages = replay_table(Dataset(spark, data_dir), "api_pages")
    views.start_page_stream(store, pages).awaitTermination()
    return store.daily.read().select(*DAY_KEY, *MEASURES)


def stream_staged_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily band totals over a stream of staged readings."""
    store = Store.scratch(spark)
    staged = replay_table(Dataset(spark, data_dir), "staged_readings")
    aggregates.start_running_summary_stream(store, staged).awaitTermination()
    return store.table(layout.RUNNING_SUMMARY).read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in a stream of archive rows."""
    store = Store.scratch(spark)
    raw = replay_table(Dataset(spark, data_dir), "raw_readings")
    repeats.start_deduplication_stream(store, raw).awaitTermination()
    return store.table(layout.DISTINCT_READINGS).read()


def stream_meter_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each meter's cursor from a stream of archive rows and flag stale meters."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    aggregates.start_cursor_stream(
        store, replay_table(data, "raw_readings")
    ).awaitTermination()
    return aggregates.flag_stale_meters(
        store.table(layout.LATEST_ARRIVALS).read(), data["meters"]
    )


def stream_fleet_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide consumption over four-hour sliding windows, applying corrections."""
    return _run_streaming_view(
        Dataset(spark, data_dir), views.build_fleet_load_view(), layout.SLIDING_LOAD
    )


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily cost under its own tariff, updating it as readings arrive."""
    data = Dataset(spark, data_dir)
    return _run_streaming_view(
        data, views.daily_costs(data["meters"], data["tariffs"]), layout.DAILY_COSTS
    )


def stream_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per meter-day that reaches 30 kWh, revised as corrections arrive."""
    return _run_streaming_view(
        Dataset(spark, data_dir), views.build_usage_alerts_view(), layout.ALERTS
    )


def _run_streaming_view(
    data: Dataset, view: views.View, output_spec: layout.TableSpec
) -> DataFrame:
    store = Store.scratch(data.spark)
    views.start_reading_stream(
        store, replay_table(data, "raw_readings"), [view]
    ).awaitTermination()
    return store.table(output_spec).read()
