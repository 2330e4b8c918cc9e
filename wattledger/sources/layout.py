"""Schemas, partitioning and keys of the store's tables."""

from dataclasses import dataclass

from wattledger.sources import dataset


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage layout of a table.

    A table is either partitioned by the month of the `dated_by` column and sorted by date and
    meter, or partitioned by the values of `split_by`. Tables without dates support range reads on
    the ID column `ranged_by`. Upserts match rows on `key`. A column named `revision` is populated
    with the revision number of the write that first stored the row.
    """

    name: str
    schema: str
    dated_by: str | None = None
    split_by: str | None = None
    ranged_by: str | None = None
    key: tuple[str, ...] = ()


def _meter_day_table_spec(name: str, schema: str) -> TableSpec:
    return TableSpec(
        name, schema, dated_by="usage_date", key=("meter_id", "usage_date")
    )


def _cursor_table_spec(name: str) -> TableSpec:
    return TableSpec(name, "meter_id bigint not null, cursor timestamp_ntz")


# The source of a reading: an imported archive row, or a position in a fetched page.
_LINEAGE_SCHEMA = "reading_id bigint, page_id bigint, item_no int"
_RAW_READING_SCHEMA = f"""meter_id bigint not null, consumption double not null,
    start_time string not null, end_time string not null, loaded_at timestamp_ntz, {_LINEAGE_SCHEMA}"""
_TIMESTAMPS_SCHEMA = """start_utc timestamp_ntz, end_utc timestamp_ntz, start_wall timestamp_ntz,
    end_wall timestamp_ntz"""
_DAY_KEY_SCHEMA = "meter_id bigint not null, usage_date date not null"
_LOAD_MEASURES_SCHEMA = "reading_count bigint not null, total_kwh double not null"

# Daily pipeline tables.

# Typed readings. Corrections are appended as new versions. Each row also contains:
#   copy_count                   number of copies of this reading in its batch
#   cursor_utc                   latest end time among them; null if it must not advance the cursor
#   replaced_kwh, replaced_date  value and wall-clock date of the previous version, if any
ARCHIVE = TableSpec(
    "archive",
    f"""meter_id bigint not null, start_utc timestamp_ntz not null, end_utc timestamp_ntz not null,
    start_wall timestamp_ntz not null, end_wall timestamp_ntz not null, consumption double not null,
    {_LINEAGE_SCHEMA}, copy_count bigint not null, cursor_utc timestamp_ntz, replaced_kwh double,
    replaced_date date, changed_by string not null, revision int not null""",
    dated_by="start_utc",
)
# New, deduplicated readings waiting to be archived and aggregated.
STAGING = TableSpec(
    "staging",
    f"{_RAW_READING_SCHEMA}, {_TIMESTAMPS_SCHEMA}, copy_count bigint, cursor_utc timestamp_ntz",
)
DAILY = _meter_day_table_spec(
    "daily",
    f"""row_id bigint, meter_id bigint not null, usage_date date, {dataset.MEASURES_SCHEMA},
    origin string, revision int not null""",
)
TARIFF = TableSpec("tariff", dataset.SCHEMAS["tariffs"])

# Ingestion and validation tables.

METERS = TableSpec("meters", dataset.SCHEMAS["meters"])
ARCHIVE_CURSORS = _cursor_table_spec("archive_cursors")
# Raw API responses.
RESPONSES = TableSpec("responses", dataset.SCHEMAS["api_pages"], ranged_by="page_id")
# Every page and result with its validation status. Invalid records form the quarantine.
INBOX = TableSpec(
    "inbox",
    f"""page_id bigint not null, item_no int not null, meter_id bigint not null, consumption double,
    start_time string, end_time string, {_TIMESTAMPS_SCHEMA}, loaded_at timestamp_ntz, status string not null,
    text string, revision int not null""",
    split_by="status",
    ranged_by="page_id",
)
# Paginated fetches from the latest load that did not reach their final page.
FAILED_WALKS = TableSpec(
    "failed_walks",
    """meter_id bigint not null, fetch_id bigint, outcome string not null,
    page_count bigint not null, failed_url string""",
)
# Archive rows with invalid timestamps.
REJECTED_READINGS = TableSpec("rejected_readings", _RAW_READING_SCHEMA)

# Legacy tables.

# Readings with unparsed timestamps, including duplicates.
RAW_ARCHIVE = TableSpec("raw_archive", _RAW_READING_SCHEMA, dated_by="start_time")
RAW_CURSORS = _cursor_table_spec("raw_cursors")
# Daily rollups of readings that have expired from the raw archive.
EXPIRED_DAYS = TableSpec(
    "expired_days",
    f"""{_DAY_KEY_SCHEMA}, total_kwh double not null, removed_rows bigint not null,
    cursor_utc timestamp_ntz not null, revision int not null""",
)
# Staged readings with their UTC offsets dropped.
WALL_STAGING = TableSpec(
    "wall_staging",
    """staged_id bigint, meter_id bigint not null, consumption double not null,
    start_time timestamp_ntz not null, end_time timestamp_ntz not null""",
)
# Readings with a wall-clock end time and no start time.
END_ARCHIVE = TableSpec(
    "end_archive",
    """archive_id bigint, meter_id bigint not null, consumption double not null,
    end_time timestamp_ntz not null""",
    dated_by="end_time",
)
END_CURSORS = _cursor_table_spec("end_cursors")
DAILY_YMD = TableSpec(
    "daily_ymd",
    f"""row_id bigint, meter_id bigint not null, year_no int not null, month_no int not null,
    day_no int not null, {dataset.MEASURES_SCHEMA}""",
)

# Tables for migrating legacy data.

REJECTED_DAYS = TableSpec(
    "rejected_days",
    f"""origin string not null, row_id bigint, meter_id bigint not null, year_no int, month_no int,
    day_no int, {dataset.MEASURES_SCHEMA}""",
)
# The 'ok' partition holds end-only archive rows with both interval bounds recovered. Rows in the
# other two partitions need to be refetched.
RECOVERED_ARCHIVE = TableSpec(
    "recovered_archive",
    f"""archive_id bigint, meter_id bigint not null, consumption double not null, {_TIMESTAMPS_SCHEMA},
    status string not null""",
    split_by="status",
)
MERGED_ARCHIVE = TableSpec(
    "merged_archive",
    f"""meter_id bigint not null, {_TIMESTAMPS_SCHEMA}, consumption double not null, reading_id bigint,
    origin string not null, disputed_kwh double""",
    dated_by="start_utc",
)

# Streaming output tables.

RUNNING_SUMMARY = _meter_day_table_spec(
    "running_summary",
    f"{_DAY_KEY_SCHEMA}, {dataset.MEASURES_SCHEMA}, reading_count bigint not null",
)
LATEST_ARRIVALS = TableSpec(
    "cursors",
    """meter_id bigint not null, latest_end_utc timestamp_ntz not null,
    last_loaded_at timestamp_ntz not null""",
    key=("meter_id",),
)
DISTINCT_READINGS = TableSpec(
    "distinct_readings",
    """meter_id bigint not null, start_utc timestamp_ntz not null, end_utc timestamp_ntz not null,
    consumption double not null""",
    dated_by="start_utc",
)
DAILY_COSTS = _meter_day_table_spec(
    "daily_costs",
    f"{_DAY_KEY_SCHEMA}, total_kwh double not null, tariff_id bigint, cost double",
)
ALERTS = _meter_day_table_spec(
    "alerts",
    f"{_DAY_KEY_SCHEMA}, crossed_start_utc timestamp_ntz not null, running_kwh double not null",
)
# These tables have one row per hour regardless of fleet size, so they are not partitioned.
HOURLY_LOAD = TableSpec(
    "hourly_load", f"start_utc timestamp_ntz not null, {_LOAD_MEASURES_SCHEMA}"
)
SLIDING_LOAD = TableSpec(
    "sliding_load",
    f"window_start timestamp_ntz not null, window_end timestamp_ntz not null, {_LOAD_MEASURES_SCHEMA}",
)

TABLES = (
    *(ARCHIVE, STAGING, DAILY, TARIFF),
    *(METERS, ARCHIVE_CURSORS, RESPONSES, INBOX, FAILED_WALKS, REJECTED_READINGS),
    *(
        RAW_ARCHIVE,
        RAW_CURSORS,
        EXPIRED_DAYS,
        WALL_STAGING,
        END_ARCHIVE,
        END_CURSORS,
        DAILY_YMD,
    ),
    *(REJECTED_DAYS, RECOVERED_ARCHIVE, MERGED_ARCHIVE),
    *(RUNNING_SUMMARY, LATEST_ARRIVALS, DISTINCT_READINGS, DAILY_COSTS, ALERTS),
    *(HOURLY_LOAD, SLIDING_LOAD),
)
