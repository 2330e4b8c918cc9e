"""Upserts and compaction for the typed archive.

An upsert appends only versions newer than those stored, so write volume scales with the batch rather
than the months it touches. Readers select the latest version of each reading (merge-on-read), and
`compact_store` periodically removes superseded versions.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from wattledger.operators.joins import split_readings_by_bloom_filter
from wattledger.operators.latest import latest_per_key
from wattledger.operators.readings import (
    READING_COLUMNS,
    READING_KEY,
    filter_invalid_readings,
    parse_valid_readings,
    with_absolute_times,
    with_relative_times,
)
from wattledger.plans.refresh import refresh_summary
from wattledger.session import cached, run_concurrently
from wattledger.sources.store import IMPORT, Store
from wattledger.sources.table import Step, Table

# Version columns are compared in order, nulls first, so fetched results supersede imported rows.
_VERSION_COLUMN_TYPES = {"page_id": "bigint", "item_no": "int", "reading_id": "bigint"}


def deduplicate_versions(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each reading's latest version, with `copy_count` and the maximum end as `cursor_utc`.

    `versions` are typed readings with a `reading_id`, or with `page_id` and `item_no`.
    """
    version_cols = [name for name in _VERSION_COLUMN_TYPES if name in versions.columns]
    latest = latest_per_key(
        with_relative_times(
            versions.select(*READING_COLUMNS, *version_cols, *extra_cols)
        ),
        READING_KEY,
        *version_cols,
        copy_count=count("*"),
        cursor_utc=F.max("end_utc"),
    )
    return with_absolute_times(latest)


def build_change_records(archive: Table, incoming: DataFrame, job: str) -> DataFrame:
    """Convert `deduplicate_versions` output to archive rows with replaced values and `is_newer`."""
    missing_cols = {
        c: lit(None).cast(dtype)
        for c, dtype in _VERSION_COLUMN_TYPES.items()
        if c not in incoming.columns
    }
    candidates, _ = split_readings_by_bloom_filter(
        archive.read_near(incoming), incoming
    )
    existing = latest_per_key(candidates, READING_KEY, "revision").select(
        *READING_KEY,
        struct(*_VERSION_COLUMN_TYPES).alias("held_version"),
        col("consumption").alias("replaced_kwh"),
        col("start_wall").cast("date").alias("replaced_date"),
    )
    is_newer = col("held_version").isNull() | (
        struct(*_VERSION_COLUMN_TYPES) > col("held_version")
    )
    changes = incoming.withColumns({**missing_cols, "changed_by": lit(job)})
    return changes.join(existing, READING_KEY, "left").withColumn("is_newer", is_newer)


def upsert_readings(
    store: Store, versions: DataFrame, job: str, step: Step | None = None
) -> None:
    """Append new readings and newer versions to the archive. The operation is idempotent."""
    archive = store.archive
    if not archive.has_taken(step):
        with (nullcontext if archive.is_blank() else cached)(
            deduplicate_versions(versions)
        ) as incoming:
            archive.append(
                build_change_records(archive, incoming, job).filter("is_newer"), step
            )


def quarantine_invalid_readings(store: Store, raw: DataFrame) -> None:
    """Append raw rows with invalid timestamps to `rejected_readings`, skipping existing rows."""
    rejected = store.rejected_readings
    rejected.append(
        filter_invalid_readings(raw).subtract(rejected.read().select(*raw.columns))
    )


def compact_archive(store: Store, raw: DataFrame) -> None:
    """Parse and deduplicate a raw archive, then upsert it into the typed archive.

    Rows with invalid timestamps go to `rejected_readings`. `raw` is not modified, and the summary
    is not recomputed.
    """
    run_concurrently(
        store.spark,
        [
            lambda: upsert_readings(store, parse_valid_readings(raw), IMPORT),
            lambda: quarantine_invalid_readings(store, raw),
        ],
    )


def compact_store(store: Store) -> None:
    """Rewrite the archive and each keyed table as a single batch, dropping superseded rows."""
    refresh_summary(store)
    versions = store.archive.read()
    latest = latest_per_key(
        versions, READING_KEY, "revision", reach=F.max("cursor_utc")
    )
    compacted = latest.drop("replaced_kwh", "replaced_date")
    store.archive.replace(compacted.withColumn("cursor_utc", col("reach")))
    for table in store.tables.values():
        if table.spec.key and not table.is_blank():
            table.replace(table.read())
