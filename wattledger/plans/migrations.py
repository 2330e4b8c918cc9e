"""One-off migrations from the legacy layouts to the current ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    nullif,
    size,
    when,
    zeroifnull,
)

from wattledger.functions import times
from wattledger.operators.days import DAY_KEY, MEASURES, deduplicate_days
from wattledger.operators.joins import split_readings_by_bloom_filter
from wattledger.operators.latest import latest_per_key
from wattledger.operators.readings import (
    READING_COLUMNS,
    READING_KEY,
    parse_valid_readings,
)
from wattledger.operators.sequences import exclude_overlapping_rows
from wattledger.plans.archive import (
    compact_archive,
    deduplicate_versions,
    quarantine_invalid_readings,
    upsert_readings,
)
from wattledger.session import run_concurrently
from wattledger.sources.folders import materialize
from wattledger.sources.layout import MERGED_ARCHIVE, RECOVERED_ARCHIVE, REJECTED_DAYS
from wattledger.sources.store import IMPORT, Store

RECOVERED = "ok"
AMBIGUOUS = "ambiguous"
NONEXISTENT = "nonexistent"


def migrate_store(store: Store) -> None:
    """Migrate all of a store's legacy-layout data into its archive and daily summary."""
    if not store.raw_archive.is_blank():
        compact_archive(store, store.raw_archive.read())
    if not store.end_archive.is_blank():
        merge_archives(store, store.raw_archive.read(), store.end_archive.read())
        gap_fills = (
            store.table(MERGED_ARCHIVE).read().filter(col("origin") == "end_readings")
        )
        upsert_readings(store, gap_fills, IMPORT)
    if not store.daily_ymd.is_blank():
        migrate_ymd_summary(store, store.daily_ymd.read(), store.daily.read())


def with_repaired_date(stored_ymd: DataFrame) -> DataFrame:
    """Add `usage_date`, correcting swapped year and day values. Invalid dates become null."""
    year, day = col("year_no"), col("day_no")
    is_swapped = year.between(1, 31) & day.between(1000, 9999)
    year, day = when(is_swapped, day).otherwise(year), when(is_swapped, year).otherwise(
        day
    )
    parsed = concat_ws("-", year, "month_no", day).try_cast("date")
    return stored_ymd.withColumn("usage_date", when(year.between(1000, 9999), parsed))


def migrate_ymd_summary(
    store: Store, stored_ymd: DataFrame, stored_days: DataFrame
) -> None:
    """Overwrite the summary with both legacy summaries, deduplicated by meter and date.

    Date-keyed rows take precedence over rows keyed by year, month and day, and later rows over
    earlier ones. Rows without a valid date are written to `rejected_days`.
    """
    combined = stored_days.withColumn("origin", lit("stored_days")).unionByName(
        with_repaired_date(stored_ymd).withColumn("origin", lit("stored_ymd")),
        allowMissingColumns=True,
    )
    order_columns = [
        name for name in ("revision", "row_id") if name in combined.columns
    ]
    precedence = [col("origin") == "stored_days", *order_columns]
    merged = deduplicate_days(
        combined.select(*DAY_KEY, *MEASURES, "origin", *order_columns), precedence
    )
    rejected = store.table(REJECTED_DAYS)
    invalid_rows = combined.filter(col("usage_date").isNull()).select(
        *rejected.schema.names
    )
    # Write rejected rows first, because `stored_days` may read from the summary being replaced.
    rejected.append(invalid_rows.subtract(rejected.read()))
    store.daily.replace(merged)


def recover_bounds(end_readings: DataFrame, zone: str = times.LOCAL_ZONE) -> DataFrame:
    """Derive UTC and wall-clock bounds for half-hour readings that have only a wall-clock end.

    If a clock change makes the end time ambiguous or nonexistent, `status` flags it and the UTC
    bounds are left null.
    """
    num_matches = size("instants")
    status = (
        when(num_matches == 1, RECOVERED)
        .when(num_matches == 0, NONEXISTENT)
        .otherwise(AMBIGUOUS)
    )
    return (
        end_readings.withColumnRenamed("end_time", "end_wall")
        .withColumn("instants", times.local_to_utc_candidates(col("end_wall"), zone))
        .withColumns(
            {"status": status, "end_utc": when(num_matches == 1, get("instants", 0))}
        )
        .withColumn(
            "start_utc", col("end_utc") - times.duration(seconds=times.SLOT_SECONDS)
        )
        .withColumn("start_wall", times.utc_to_local(col("start_utc"), zone))
        .drop("instants")
    )


def migrate_end_only_archive(
    store: Store, end_readings: DataFrame, zone: str = times.LOCAL_ZONE
) -> None:
    """Write `recovered_archive`, using status to separate the rows that must be refetched."""
    store.table(RECOVERED_ARCHIVE).replace(recover_bounds(end_readings, zone))


def merge_archives(
    store: Store, raw: DataFrame, end_readings: DataFrame, zone: str = times.LOCAL_ZONE
) -> None:
    """Write `merged_archive`: all raw readings, plus the end-only readings that fill their gaps.

    If the sources conflict on a half hour, the raw value is kept and the other is recorded as
    `disputed_kwh`. Rows with invalid or ambiguous times go to `rejected_readings` or remain in
    `recovered_archive`. Neither source is modified.
    """
    raw_latest, *_ = run_concurrently(
        store.spark,
        [
            lambda: materialize(
                deduplicate_versions(parse_valid_readings(raw)).select(*READING_COLUMNS)
            ),
            lambda: quarantine_invalid_readings(store, raw),
            lambda: migrate_end_only_archive(store, end_readings, zone),
        ],
    )
    recovered = store.table(RECOVERED_ARCHIVE).read([RECOVERED])
    versions = recovered.select(
        *READING_COLUMNS, zeroifnull("archive_id").alias("reading_id")
    )
    recovered_latest = materialize(latest_per_key(versions, READING_KEY, "reading_id"))

    join_keys = [*READING_KEY, "end_utc"]
    recovered_values = recovered_latest.select(
        *join_keys, col("consumption").alias("rival_kwh")
    )
    possible_matches, unmatched = split_readings_by_bloom_filter(
        raw_latest, recovered_latest
    )
    joined = possible_matches.join(recovered_values, join_keys, "left")
    reconciled = joined.unionByName(unmatched, allowMissingColumns=True).withColumns(
        {
            "origin": lit("raw_readings"),
            "disputed_kwh": nullif("rival_kwh", "consumption"),
        }
    )

    bounds = {
        bound: times.epoch_micros(col(f"{bound}_utc")) for bound in ("start", "end")
    }
    candidates = materialize(
        recovered_latest.join(possible_matches, READING_KEY, "left_anti")
    ).withColumns(bounds)
    raw_intervals = raw_latest.filter(col("end_utc") > col("start_utc")).withColumns(
        bounds
    )
    gap_fills = exclude_overlapping_rows(
        candidates, raw_intervals, ["meter_id"], times.SLOT_SECONDS * 10**6
    )
    gap_fills = gap_fills.withColumn("origin", lit("end_readings"))
    store.table(MERGED_ARCHIVE).replace(
        reconciled.unionByName(gap_fills, allowMissingColumns=True)
    )
