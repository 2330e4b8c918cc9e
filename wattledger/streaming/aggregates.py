"""Running stream aggregates, where each micro-batch writes only the rows that it changes.

There is no watermark, because a reading can arrive months late and must still be counted. Streaming
state is therefore limited to aggregates bounded by the fleet size. Daily sums would grow the state
indefinitely, so they are merged into their output table instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.days import DAY_KEY, MEASURES, summarise_days
from wattledger.operators.readings import (
    parse_valid_readings,
    convert_wall_clock_readings,
)
from wattledger.session import cached
from wattledger.sources.layout import LATEST_ARRIVALS, RUNNING_SUMMARY
from wattledger.sources.store import Store
from wattledger.sources.table import Step
from wattledger.streaming.runner import start_stream


def start_running_summary_stream(
    store: Store, staged: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily band totals of all staged rows so far in `running_summary`."""
    summary = store.table(RUNNING_SUMMARY)
    totals = [F.sum(name).alias(name) for name in (*MEASURES, "reading_count")]

    def merge_batch(batch: DataFrame, step: Step) -> None:
        with cached(
            summarise_days(convert_wall_clock_readings(batch), with_count=True)
        ) as deltas:
            existing = summary.read_near(deltas).join(deltas, DAY_KEY, "left_semi")
            summary.put(
                existing.unionByName(deltas).groupBy(*DAY_KEY).agg(*totals), step
            )

    return start_stream(
        staged, store, RUNNING_SUMMARY.name, merge_batch, trigger_interval
    )


def start_cursor_stream(
    store: Store, raw: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each meter's latest reading end time and load time in `cursors`."""
    cursors = store.table(LATEST_ARRIVALS)
    latest = (
        parse_valid_readings(raw)
        .groupBy("meter_id")
        .agg(
            F.max("end_utc").alias("latest_end_utc"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    # A replayed micro-batch must be recomputed to rebuild the state.
    return start_stream(
        latest,
        store,
        cursors.spec.name,
        lambda df, _: cursors.put(df),
        trigger_interval,
    )


def flag_stale_meters(
    cursors: DataFrame, meters: DataFrame, max_lag: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Flag the meters that never reported, or lag the most recent meter by more than `max_lag`."""
    max_end_utc = cursors.select(F.max("latest_end_utc")).scalar()
    is_current = col("latest_end_utc") >= max_end_utc - lit(max_lag)
    all_meters = meters.select("meter_id").join(cursors, "meter_id", "full")
    return all_meters.withColumn("is_silent", ~coalesce(is_current, lit(False)))
