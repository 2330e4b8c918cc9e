"""Analysis of readings as UTC intervals: gaps, overlaps and half-hourly resampling."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from wattledger.functions.addresses import SERVICE_ROOT, request_path, request_url
from wattledger.functions.times import (
    DAY_SECONDS,
    SLOT_SECONDS,
    from_epoch_seconds,
    slot_start,
)
from wattledger.operators.readings import (
    filter_positive_duration,
    filter_regular_readings,
)
from wattledger.operators.sequences import (
    explode_to_blocks,
    expand_range,
    find_overlapping_intervals,
    find_interval_gaps,
    with_trailing_window,
)
from wattledger.sources.folders import materialize

_BLOCK_SECONDS = 32 * DAY_SECONDS


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find the intervals in each meter's history that no reading covers."""
    gaps_df = find_interval_gaps(
        filter_positive_duration(readings), ["meter_id"], _BLOCK_SECONDS
    )
    return gaps_df.select(
        "meter_id",
        from_epoch_seconds(col("gap_start")).alias("gap_start"),
        from_epoch_seconds(col("gap_end")).alias("gap_end"),
        (gaps_df["gap_end"] - gaps_df["gap_start"]).alias("gap_seconds"),
    )


def gap_requests(
    readings: DataFrame, meters: DataFrame, base_url: str = SERVICE_ROOT
) -> DataFrame:
    """Build requests to backfill gaps for meters with a known API path.

    Gaps that start on the same UTC day share a request, since a page holds more than a day of data.
    """
    period = {name: col(name) for name in ("period_from", "period_to")}
    paths_df = meters.select(
        "meter_id", request_path(col("meter_point"), col("meter_serial")).alias("path")
    )
    return (
        reading_gaps(readings)
        .groupBy("meter_id", col("gap_start").cast("date"))
        .agg(
            F.min("gap_start").alias("period_from"),
            F.max("gap_end").alias("period_to"),
            F.sum("gap_seconds").alias("missing_seconds"),
        )
        .join(paths_df.filter(col("path").isNotNull()), "meter_id")
        .withColumn("url", request_url(col("path"), base_url, **period))
        .select("meter_id", *period, "missing_seconds", "url")
    )


def overlapping_pairs(readings: DataFrame) -> DataFrame:
    """Find pairs of readings from the same meter that overlap and so double-count energy.

    One sorted pass finds the few readings with any overlap. Each is then joined only to readings
    that start in a half-hour slot it covers, so cost scales with the number of actual overlaps.
    Slots are exploded only for blocks in which a reading starts, however long an interval is.
    """
    intervals_df = filter_positive_duration(readings).select(
        "meter_id", "reading_id", "start", "end"
    )
    intervals_df = materialize(
        find_overlapping_intervals(intervals_df, ["meter_id"], _BLOCK_SECONDS)
    )
    later_df = intervals_df.select(
        "meter_id",
        floor(col("start") / SLOT_SECONDS).alias("slot"),
        col("reading_id").alias("later_id"),
        col("start").alias("later_start"),
        col("end").alias("later_end"),
    )
    start_blocks_df = intervals_df.select(
        "meter_id", floor(col("start") / _BLOCK_SECONDS).alias("block")
    )
    segments_df = explode_to_blocks(intervals_df, "block", _BLOCK_SECONDS)
    segments_df = segments_df.join(start_blocks_df, ["meter_id", "block"], "left_semi")
    block_start = col("block") * _BLOCK_SECONDS
    first_second = greatest("start", block_start)
    last_second = least("end", block_start + _BLOCK_SECONDS) - 1
    return (
        expand_range(
            segments_df,
            "slot",
            floor(first_second / SLOT_SECONDS),
            floor(last_second / SLOT_SECONDS),
        )
        .join(later_df, ["meter_id", "slot"])
        .filter((col("start") < col("later_start")) & (col("later_start") < col("end")))
        .select(
            col("reading_id").alias("earlier_id"),
            "later_id",
            "meter_id",
            (least("end", "later_end") - col("later_start")).alias("overlap_seconds"),
        )
    )


def resample_half_hours(readings: DataFrame) -> DataFrame:
    """Resample readings to UTC half-hour slots, prorating consumption by overlap duration."""
    slot_start_epoch = col("slot") * SLOT_SECONDS
    overlap_seconds = least("end", slot_start_epoch + SLOT_SECONDS) - greatest(
        "start", slot_start_epoch
    )
    prorated_kwh = col("consumption") * (overlap_seconds / (col("end") - col("start")))
    return (
        explode_to_blocks(filter_positive_duration(readings), "slot", SLOT_SECONDS)
        .groupBy("meter_id", "slot")
        .agg(
            F.sum(prorated_kwh).alias("kwh"),
            F.sum(overlap_seconds).alias("covered_seconds"),
        )
        .select(
            "meter_id",
            slot_start(col("slot")).alias("slot_start"),
            "kwh",
            "covered_seconds",
        )
    )


def with_gap_before(readings: DataFrame, max_gap_slots: int) -> DataFrame:
    """Return regular readings by `slot`, annotated with the gap preceding each one.

    `gap_slots` is the number of missing half-hour slots, and `kwh_before` is the consumption of the
    reading before the gap. Both are null unless the gap is 1 to `max_gap_slots` slots long.
    """

    def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
        gap_slots = (col("slot") - lag("slot").over(window) - 1).cast("int")
        is_gap = gap_slots.between(1, max_gap_slots)
        return {
            "gap_slots": when(is_gap, gap_slots),
            "kwh_before": when(is_gap, lag("consumption").over(window)),
        }

    regular_df = filter_regular_readings(readings).select(
        "meter_id", "slot", "consumption"
    )
    return with_trailing_window(
        regular_df, ["meter_id"], col("slot"), max_gap_slots + 1, build_gap_columns
    )


def missing_slots(annotated_df: DataFrame, min_gap_slots: int = 1) -> DataFrame:
    """Explode `with_gap_before` gaps of at least `min_gap_slots` into one row per missing slot.

    Each row has its `slot`, the gap length (`gap_slots`), its 1-based position in the gap (`place`)
    and the consumption on either side (`kwh_before` and `kwh_after`).
    """
    gaps_df = annotated_df.filter(col("gap_slots") >= min_gap_slots)
    return gaps_df.withColumn("place", explode(sequence(lit(1), "gap_slots"))).select(
        "meter_id",
        (col("slot") - col("gap_slots") - 1 + col("place")).alias("slot"),
        "gap_slots",
        "place",
        "kwh_before",
        col("consumption").alias("kwh_after"),
    )


def fill_short_gaps(readings: DataFrame, max_gap_slots: int = 4) -> DataFrame:
    """Estimate missing slots in short gaps by linear interpolation between adjacent readings."""
    delta_kwh = col("kwh_after") - col("kwh_before")
    interpolated_kwh = col("kwh_before") + delta_kwh * col("place") / (
        col("gap_slots") + 1
    )
    return missing_slots(with_gap_before(readings, max_gap_slots)).select(
        "meter_id",
        slot_start(col("slot")).alias("slot_start"),
        "gap_slots",
        F.round(interpolated_kwh, 9).alias("estimated_kwh"),
    )
