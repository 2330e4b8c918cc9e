"""Date and time column expressions.

Every timestamp is a `timestamp_ntz` that holds either UTC or local wall-clock time, so results
do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    convert_timezone,
    date_format,
    floor,
    from_utc_timestamp,
    lit,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    when,
)

LOCAL_ZONE = "Europe/London"
DAY_SECONDS = 86400
SLOT_SECONDS = 1800
SLOTS_PER_DAY = 48

# The supplier's timestamp format: date, time and a mandatory UTC offset.
TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)\z"
)


def timestamp(value: date | datetime) -> Column:
    """Create a timestamp literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def duration(**parts: float) -> Column:
    """Create an interval literal from `timedelta` keyword arguments."""
    return lit(timedelta(**parts))


def parse_wall_clock(text: Column) -> Column:
    """Parse the date and time without applying the offset. Invalid input yields null."""
    return when(
        text.rlike(TIME_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def apply_offset(text: Column, wall_clock: Column) -> Column:
    """Convert `wall_clock` to UTC using the offset in the `text` it was parsed from."""
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    hours = substring(text, 21, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    utc = wall_clock - duration(minutes=1) * (sign * (hours * 60 + minutes))
    return when(text.endswith("Z"), wall_clock).otherwise(utc)


def format_utc(utc: Column) -> Column:
    """Format a UTC timestamp as `yyyy-MM-ddTHH:mm:ssZ`."""
    text = utc.cast("string")
    return concat(substring(text, 1, 10), lit("T"), substring(text, 12, 8), lit("Z"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00, without time zone conversion."""
    return seconds_between(timestamp(date(1970, 1, 1)), ts)


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    seconds = (ts - timestamp(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 10**6).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return timestamp(date(1970, 1, 1)) + duration(seconds=1) * seconds


def epoch_slot(ts: Column) -> Column:
    """Return the index of the half-hour slot containing `ts`, counted from the epoch."""
    return floor(epoch_seconds(ts) / SLOT_SECONDS)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a half-hour epoch slot."""
    return from_epoch_seconds(slot * SLOT_SECONDS)


def time_of_day(ts: Column) -> Column:
    """Return the interval since midnight, including fractional seconds."""
    return ts - ts.cast("date").cast("timestamp_ntz")


def second_of_day(ts: Column) -> Column:
    """Return whole wall-clock seconds since midnight."""
    return time_of_day(ts).cast("int")


def slot_of_day(ts: Column) -> Column:
    """Return the half-hour slot of the day, from 0 to 47."""
    return (second_of_day(ts) / SLOT_SECONDS).cast("int")


def is_weekend(ts: Column) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(ts.cast("date")) >= 5


def month_start(ts: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return date_format(ts.cast("date"), "yyyy-MM")


def utc_to_local(utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    # Unlike `convert_timezone`, this resolves the time zone once rather than per row.
    instant = timestamp_seconds(epoch_seconds(utc))
    offset = unix_seconds(from_utc_timestamp(instant, zone)) - unix_seconds(instant)
    return utc + duration(seconds=1) * offset


def local_to_utc(wall_clock: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time in `zone` to UTC, using the earlier instant if DST makes it ambiguous."""
    return convert_timezone(lit(zone), lit("UTC"), wall_clock)


def local_to_utc_candidates(wall_clock: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return all UTC times for a local time in `zone`: none in a DST gap, two in an overlap."""
    day_before = wall_clock - duration(days=1)
    day_after = wall_clock + duration(days=1)
    offsets = [utc_to_local(ts, zone) - ts for ts in (day_before, day_after)]
    candidates = [wall_clock - offset for offset in offsets]
    return F.filter(
        array_distinct(array(*candidates)),
        lambda utc: utc_to_local(utc, zone) == wall_clock,
    )
