"""Peak and off-peak time-of-use bands."""

from dataclasses import dataclass
from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, when

CLOCK_PATTERN = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def in_band(time_of_day: Column, start: Column, end: Column) -> Column:
    """Whether a time of day is in [start, end). The band wraps midnight if it ends first."""
    return when(start <= end, (time_of_day >= start) & (time_of_day < end)).otherwise(
        (time_of_day >= start) | (time_of_day < end)
    )


def parse_clock_seconds(text: Column) -> Column:
    """Parse an `HH:MM:SS` string into seconds since midnight; null for invalid input."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return when(text.rlike(CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)


@dataclass(frozen=True)
class Bands:
    """Rules for classifying readings as peak or off-peak by time of day.

    A reading is off-peak if it starts in [offpeak_start, offpeak_end). It is peak if it ends by
    `offpeak_start`, or lies between `offpeak_end` and `peak_end`. A midnight end time is treated as
    00:00, so aligned half-hour readings fall into exactly one band; other readings can be in both
    or neither. With `peak_end=None`, peak is everything that is not off-peak, and the off-peak
    band may wrap midnight.
    """

    offpeak_start: timedelta = timedelta(minutes=30)
    offpeak_end: timedelta = timedelta(hours=4, minutes=30)
    peak_end: timedelta | None = timedelta(hours=23, minutes=30)

    def __post_init__(self) -> None:
        if self.offpeak_start > self.offpeak_end and self.peak_end is not None:
            raise ValueError("an off-peak band that wraps midnight needs peak_end=None")

    @classmethod
    def offpeak(cls, time_range: str) -> "Bands":
        """Create bands from an off-peak range such as '23:30-05:30'; all other times are peak."""
        start, end = map(time.fromisoformat, time_range.split("-"))
        bounds = [
            timedelta(hours=t.hour, minutes=t.minute, seconds=t.second)
            for t in (start, end)
        ]
        return cls(*bounds, peak_end=None)

    def is_offpeak(self, start: Column) -> Column:
        """Check whether a reading that starts at this time of day is off-peak."""
        return in_band(start, lit(self.offpeak_start), lit(self.offpeak_end))

    def is_peak(self, start: Column, end: Column) -> Column:
        """Check whether a reading with these start and end times of day is peak."""
        if self.peak_end is None:
            return ~self.is_offpeak(start)
        is_daytime_peak = (start >= lit(self.offpeak_end)) & (end <= lit(self.peak_end))
        return (end <= lit(self.offpeak_start)) | is_daytime_peak


STANDARD_BANDS = Bands()
