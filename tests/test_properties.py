"""Property-based tests that check invariants on generated inputs."""

import re
from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import create_dataframe, raw_rows, reading, rows_of
from wattledger.analytics.intervals import resample_half_hours
from wattledger.functions.times import utc_to_local
from wattledger.operators.days import summarise_days
from wattledger.operators.readings import deduplicate_readings, with_parsed_times

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

OFFSETS = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
TIMES = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=OFFSETS).map(
    lambda timestamp: timestamp.isoformat(timespec="seconds")
)
# Valid timestamps with one character intentionally replaced or removed.
CORRUPTED_TIMES = st.builds(
    lambda text, index, replacement: text[:index] + replacement + text[index + 1 :],
    TIMES,
    st.integers(0, 25),
    st.sampled_from(["", *"0369 TZ:+-."]),
)


def starts(step: timedelta) -> st.SearchStrategy[str]:
    base_time = datetime(2021, 10, 30, tzinfo=UTC)
    return st.integers(0, 200).map(lambda n: (base_time + n * step).isoformat())


def parse_utc(text: str) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?[0-5]\d)", text):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


@few_examples
@given(texts=st.lists(TIMES | CORRUPTED_TIMES, min_size=40))
def test_timestamp_parsing_matches_python(spark, texts):
    raw_df = create_dataframe(
        spark, "raw_readings", raw_rows((1.0, text, text) for text in texts)
    )
    parsed = rows_of(with_parsed_times(raw_df), "reading_id", "start_utc")
    assert [utc for _, utc in parsed] == [parse_utc(text) for text in texts]


@few_examples
@given(
    moments=st.lists(
        st.datetimes(datetime(1980, 1, 1), datetime(2024, 1, 1)), min_size=40
    ),
    zone=st.sampled_from(["Europe/London", "Australia/Lord_Howe"]),
)
def test_utc_to_local_matches_zoneinfo(spark, moments, zone):
    utc_df = create_dataframe(
        spark, "utc timestamp_ntz", [(utc_time,) for utc_time in moments]
    )
    for utc_time, local_time in rows_of(
        utc_df.select("utc", utc_to_local(col("utc"), zone))
    ):
        assert local_time == utc_time.replace(tzinfo=UTC).astimezone(
            ZoneInfo(zone)
        ).replace(tzinfo=None)


@few_examples
@given(
    values=st.lists(
        st.tuples(st.integers(-9, 99), starts(timedelta(minutes=30))), min_size=40
    )
)
def test_each_half_hour_counts_once_in_exactly_one_band(spark, values):
    raw_df = create_dataframe(
        spark, "raw_readings", raw_rows(reading(*value) for value in values)
    )
    days = rows_of(
        summarise_days(deduplicate_readings(raw_df)),
        "peak_kwh",
        "offpeak_kwh",
        "total_kwh",
    )
    assert all(peak + offpeak == total for peak, offpeak, total in days)
    assert sum(total for *_, total in days) == sum(
        {start: kwh for kwh, start in values}.values()
    )


@few_examples
@given(
    lengths=st.dictionaries(
        starts(timedelta(seconds=433)), st.integers(1, 3000), min_size=20
    )
)
def test_resampling_preserves_total_energy_and_duration(spark, lengths):
    readings = [reading(2.0, start, minutes) for start, minutes in lengths.items()]
    slots_df = resample_half_hours(
        deduplicate_readings(
            create_dataframe(spark, "raw_readings", raw_rows(readings))
        )
    )
    assert rows_of(slots_df.agg(F.sum("kwh"), F.sum("covered_seconds"))) == [
        (pytest.approx(2 * len(lengths)), 60 * sum(lengths.values()))
    ]
