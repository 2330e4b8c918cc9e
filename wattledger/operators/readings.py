"""Parse raw archive rows into typed readings and filter them.

A typed reading has `meter_id`, `consumption` and its interval in wall-clock time and UTC:
`start_wall` and `end_wall` drop the supplier's UTC offset, while `start_utc` and `end_utc` apply it.
Readings are keyed by meter and UTC start, which disambiguates the repeated hour when DST ends.
"""

from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from wattledger.functions import times
from wattledger.functions.bands import STANDARD_BANDS, Bands
from wattledger.operators.latest import latest_per_key

Clock = Literal["wall", "utc"]
Band = Literal["total", "offpeak", "peak"]

READING_KEY = ["meter_id", "start_utc"]
READING_COLUMNS = [*READING_KEY, "end_utc", "start_wall", "end_wall", "consumption"]

# Start date for summaries and for a meter's initial fetch.
FIRST_DAY = date(2021, 1, 1)

# Maps each timestamp column that can be delta-encoded to its base column.
_OFFSET_BASE_COLUMNS = {
    "end_utc": "start_utc",
    "start_wall": "start_utc",
    "end_wall": "end_utc",
    "cursor_utc": "start_utc",
}


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Parse the `start_time` and `end_time` strings into timestamps, using null if invalid."""
    start = col("start_time")
    end = col("end_time")
    parsed = _with_pushdown_barrier(
        df,
        start_wall=times.parse_wall_clock(start),
        end_wall=times.parse_wall_clock(end),
    )
    return _with_pushdown_barrier(
        parsed,
        start_utc=times.apply_offset(start, col("start_wall")),
        end_utc=times.apply_offset(end, col("end_wall")),
    )


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator to block predicate pushdown on them.

    With a plain projection, each downstream filter would be pushed down with its own copy of the
    parsing expression.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def has_valid_times() -> Column:
    """Check whether `with_parsed_times` parsed both the start and end time."""
    return col("start_wall").isNotNull() & col("end_wall").isNotNull()


def parse_valid_readings(df: DataFrame) -> DataFrame:
    """Return typed readings for rows with valid start and end times, without deduplicating."""
    return with_parsed_times(df).filter(has_valid_times())


def filter_invalid_readings(df: DataFrame) -> DataFrame:
    """Return the rows that `parse_valid_readings` rejects, unchanged."""
    return with_parsed_times(df).filter(~has_valid_times()).select(*df.columns)


def deduplicate_readings(raw: DataFrame) -> DataFrame:
    """Return the valid typed reading with the highest `reading_id` per meter and UTC start."""
    versions = parse_valid_readings(raw).select(*READING_COLUMNS, "reading_id")
    return latest_per_key(versions, READING_KEY, "reading_id")


def with_relative_times(readings: DataFrame) -> DataFrame:
    """Delta-encode all timestamps except `start_utc` ahead of a shuffle.

    Nearly all readings have the same deltas, so they compress very well.
    """
    base_cols = {
        name: base
        for name, base in _OFFSET_BASE_COLUMNS.items()
        if name in readings.columns
    }
    return readings.withColumns(
        {name: expr(f"{name} - {base}") for name, base in base_cols.items()}
    )


def with_absolute_times(readings: DataFrame) -> DataFrame:
    """Restore the timestamps delta-encoded by `with_relative_times`."""
    for name in [name for name in _OFFSET_BASE_COLUMNS if name in readings.columns]:
        readings = readings.withColumn(
            name, expr(f"{_OFFSET_BASE_COLUMNS[name]} + {name}")
        )
    return readings


def convert_wall_clock_readings(staged: DataFrame) -> DataFrame:
    """Rename wall-clock `start_time` and `end_time` timestamps to match typed readings."""
    return staged.withColumnsRenamed(
        {"start_time": "start_wall", "end_time": "end_wall"}
    )


def filter_positive_duration(readings: DataFrame) -> DataFrame:
    """Keep readings with a positive duration, adding `start` and `end` as UTC epoch seconds."""
    return readings.filter(col("end_utc") > col("start_utc")).withColumns(
        {bound: times.epoch_seconds(col(f"{bound}_utc")) for bound in ("start", "end")}
    )


def is_regular() -> Column:
    """Check whether a reading starts on a UTC half hour and lasts exactly 30 minutes."""
    start, end = col("start_utc"), col("end_utc")
    is_aligned = times.epoch_seconds(start) % times.SLOT_SECONDS == 0
    return is_aligned & (times.seconds_between(start, end) == times.SLOT_SECONDS)


def filter_regular_readings(readings: DataFrame) -> DataFrame:
    """Keep regular readings and add `slot`, the index of their UTC half hour."""
    return readings.filter(is_regular()).withColumn(
        "slot", times.epoch_slot(col("start_utc"))
    )


def with_bands(
    readings: DataFrame, clock: Clock = "wall", bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Add `usage_date`, `is_offpeak` and `is_peak`, attributing each reading to its start date."""
    start = col(f"start_{clock}")
    end = col(f"end_{clock}")
    return (
        readings.withColumns(
            {"_from": times.time_of_day(start), "_to": times.time_of_day(end)}
        )
        .withColumns(
            {
                "usage_date": start.cast("date"),
                "is_offpeak": bands.is_offpeak(col("_from")),
                "is_peak": bands.is_peak(col("_from"), col("_to")),
            }
        )
        .drop("_from", "_to")
    )


def filter_by_band(
    readings: DataFrame,
    band: Band,
    clock: Clock = "wall",
    bands: Bands = STANDARD_BANDS,
) -> DataFrame:
    """Keep readings in `band` and add the `with_bands` columns; 'total' keeps all readings."""
    banded = with_bands(readings, clock, bands)
    return banded if band == "total" else banded.filter(col(f"is_{band}"))


def filter_starting_from(
    readings: DataFrame, start_date: date = FIRST_DAY, clock: Clock = "wall"
) -> DataFrame:
    """Keep readings that start on or after `start_date`."""
    return readings.filter(col(f"start_{clock}") >= times.timestamp(start_date))


def calendar_bounds(year: int, month: int | None = None) -> tuple[date, date]:
    """Return the inclusive start date and exclusive end date of a year or month."""
    end_date = (
        date(year, month + 1, 1) if month and month < 12 else date(year + 1, 1, 1)
    )
    return date(year, month or 1, 1), end_date


def filter_starting_between(
    readings: DataFrame, start_date: date, end_date: date, clock: Clock
) -> DataFrame:
    """Keep readings that start in [`start_date`, `end_date`)."""
    is_before_end = col(f"start_{clock}") < times.timestamp(end_date)
    return filter_starting_from(readings, start_date, clock).filter(is_before_end)


def filter_by_time_range(
    readings: DataFrame,
    range_start: datetime,
    range_end: datetime,
    inclusive: Literal["both", "left", "right", "neither"] = "both",
    clock: Clock = "wall",
) -> DataFrame:
    """Keep readings that start no earlier than `range_start` and end no later than `range_end`.

    `inclusive` controls which bounds of the range are included.
    """
    if inclusive not in ("both", "left", "right", "neither"):
        raise ValueError(f"unknown value for inclusive: {inclusive!r}")
    start = col(f"start_{clock}")
    end = col(f"end_{clock}")
    lower = times.timestamp(range_start)
    upper = times.timestamp(range_end)
    starts_within = start >= lower if inclusive in ("both", "left") else start > lower
    ends_within = end <= upper if inclusive in ("both", "right") else end < upper
    return readings.filter(starts_within & ends_within)


def prefilter_raw_by_time_range(
    raw: DataFrame, range_start: date, range_end: date, until: str = "start_time"
) -> DataFrame:
    """Keep raw rows that may satisfy `start_time` >= `range_start` and `until` <= `range_end`.

    Valid timestamp strings sort by wall-clock time, which is within a day of UTC. These coarse string
    filters are pushed down to the Parquet scan, so rows far out of range are skipped without parsing.
    """
    lower = (range_start - timedelta(days=1)).isoformat()[:10]
    upper = (range_end + timedelta(days=2)).isoformat()[:10]
    return raw.filter((col("start_time") >= lower) & (col(until) < upper))
