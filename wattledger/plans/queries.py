"""Entry points that run the batch jobs on a directory of input tables.

Each function copies the tables that its job modifies into a scratch store, runs the job there and
returns the result read back from that store. The input directory is never modified.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wattledger.analytics.usage import monthly_totals
from wattledger.functions.bands import Bands
from wattledger.functions.times import timestamp
from wattledger.operators.days import DAY_KEY, MEASURES, YMD_KEY
from wattledger.operators.readings import READING_KEY
from wattledger.plans import (
    archive,
    backups,
    ingest,
    migrations,
    rebuild,
    retention,
    update,
)
from wattledger.session import run_concurrently
from wattledger.sources.database import Database
from wattledger.sources.dataset import Dataset
from wattledger.sources.folders import scratch_folder
from wattledger.sources.layout import MERGED_ARCHIVE, RECOVERED_ARCHIVE
from wattledger.sources.pages import OK, QUARANTINE_STATUSES
from wattledger.sources.store import Store

_READING_COLUMNS = ["meter_id", "consumption", "start_time", "end_time"]


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a store, load the tariffs, reinitialise it and return core table row counts."""
    location = scratch_folder(spark, "store").path
    Store.init(spark, location).tariff.replace(Dataset(spark, data_dir)["tariffs"])
    counts = [
        table.read().select(
            lit(table.spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in Store.init(spark, location).core_tables
    ]
    return reduce(DataFrame.union, counts)


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed pages into one row per result or invalid page, with its status."""
    store = Store.scratch(spark)
    ingest.ingest_to_inbox(store, Dataset(spark, data_dir)["api_pages"])
    return (
        store.inbox.read([OK, *QUARANTINE_STATUSES])
        .select("page_id", "item_no", *_READING_COLUMNS, "status")
        .withColumnsRenamed(
            {"start_time": "interval_start", "end_time": "interval_end"}
        )
    )


def full_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each meter's full history from the recorded responses and return the raw archive."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    ingest.load_history(store, data["meters"], data["api_pages"])
    return store.raw_archive.read().select(*_READING_COLUMNS)


def incremental_fetch_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each fetch's readings since its meter's cursor and return the `wall_staging` rows."""
    data = Dataset(spark, data_dir)
    store = _create_scratch_store(data, end_archive="end_readings")
    ingest.stage_fetches(store, data["api_pages"])
    return store.wall_staging.read().select(*_READING_COLUMNS)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily update on the pages and return the full daily summary."""
    data = Dataset(spark, data_dir)
    store = _create_typed_store(data, daily="stored_days")
    update.update(store, data["api_pages"])
    return store.days()


def daily_update_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy daily update, which sums the new batch by UTC day, and return the summary."""
    data = Dataset(spark, data_dir)
    store = _create_scratch_store(data, raw_archive="raw_readings", daily="stored_days")
    update.update_utc(store, data["api_pages"])
    return _read_daily_summary(store)


def apply_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pages' late readings and corrections to the archive and return the changes."""
    data = Dataset(spark, data_dir)
    return update.apply_late_corrections(_create_typed_store(data), data["api_pages"])


def backfill_from_date(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2021, 7, 1),
    offpeak: Bands = Bands.offpeak("23:30-05:30"),
) -> DataFrame:
    """Backfill from `since` with another off-peak band. Return all days, flagging restated ones."""
    data = Dataset(spark, data_dir)
    store = _create_typed_store(data, daily="stored_days")
    restated = update.reload_from(store, data["api_pages"], since, offpeak)
    restated_flags = restated.select(*DAY_KEY, lit(True).alias("is_restated"))
    return (
        store.days()
        .join(restated_flags, DAY_KEY, "left")
        .fillna(False, ["is_restated"])
    )


def recover_store(
    spark: SparkSession, data_dir: str, taken_at: datetime = datetime(2022, 2, 1)
) -> DataFrame:
    """Run a recovery drill: update, back up, update, roll back and replay the later pages.

    Returns each day's final total and its total immediately after the rollback.
    """
    data = Dataset(spark, data_dir)
    store = _create_typed_store(data)
    pages = data["api_pages"]
    is_before_backup = col("fetched_at") < timestamp(taken_at)
    update.update(store, pages.filter(is_before_backup))
    backups.create_backup(store, taken_at=taken_at)
    update.update(store, pages.filter(~is_before_backup))
    backups.roll_back(store)
    restored = store.days().select(*DAY_KEY, col("total_kwh").alias("restored_kwh"))
    update.update(store, pages.filter(~is_before_backup))
    return store.days().select(*DAY_KEY, "total_kwh").join(restored, DAY_KEY, "left")


def expire_old_readings(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 10, 1)
) -> DataFrame:
    """Expire readings before `cutoff` and return each meter's retained and expired totals."""
    store = _create_scratch_store(Dataset(spark, data_dir), raw_archive="raw_readings")
    retention.expire_readings(store, cutoff)
    return retention.summarise_retention(store)


def merge_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw and end-only archives into one history per meter, showing any conflicts."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    migrations.merge_archives(store, data["raw_readings"], data["end_readings"])
    merged = store.table(MERGED_ARCHIVE).read()
    return merged.select(
        *READING_KEY, "end_utc", "consumption", "origin", "disputed_kwh"
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive compacted to one typed row per reading, with its source row count."""
    store = Store.scratch(spark)
    archive.compact_archive(store, Dataset(spark, data_dir)["raw_readings"])
    return store.archive.read().select(
        *READING_KEY,
        "reading_id",
        "consumption",
        "end_utc",
        "start_wall",
        "end_wall",
        "copy_count"
    )


def rebuild_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary by UTC day from the full archive and return monthly totals."""
    store = Store.scratch(spark)
    rebuild.rebuild_daily(store, Dataset(spark, data_dir)["raw_readings"])
    return monthly_totals(store.daily.read())


def rebuild_daily_ymd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the year/month/day summary from the full archive and return it."""
    store = Store.scratch(spark)
    rebuild.rebuild_daily_ymd(store, Dataset(spark, data_dir)["raw_readings"])
    return store.daily_ymd.read().select(*YMD_KEY, *MEASURES)


def update_by_ymd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year/month/day summary with peak and total usage refreshed from the archive."""
    data = Dataset(spark, data_dir)
    store = _create_scratch_store(data, daily_ymd="stored_ymd")
    rebuild.update_by_ymd(store, data["raw_readings"])
    return store.daily_ymd.read()


def migrate_ymd_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both legacy summaries into one row per meter and date, with each row's origin."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    migrations.migrate_ymd_summary(store, data["stored_ymd"], data["stored_days"])
    return store.daily.read().select(*DAY_KEY, *MEASURES, "origin")


def migrate_end_only_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-only archive with UTC bounds where the local end time maps to one instant."""
    store = Store.scratch(spark)
    migrations.migrate_end_only_archive(store, Dataset(spark, data_dir)["end_readings"])
    recovered = store.table(RECOVERED_ARCHIVE).read()
    return recovered.drop("start_wall", "end_wall")


def backup_snapshot(
    spark: SparkSession, data_dir: str, taken_at: datetime = datetime(2022, 2, 4, 3, 15)
) -> DataFrame:
    """Back up archive, staging, summary and tariffs, and return control totals for each copy."""
    data = Dataset(spark, data_dir)
    sum_columns = {
        "raw_readings": "consumption",
        "staged_readings": "consumption",
        "stored_days": "total_kwh",
        "tariffs": "high_rate",
    }
    tables = {name: data[name] for name in sum_columns}
    backup = backups.write_backup(tables, scratch_folder(spark, "backups"), taken_at)
    totals = [
        backup.read(name).select(
            lit(name).alias("table_name"),
            lit(backup.folder.name).alias("backup_name"),
            count("*").alias("row_count"),
            F.max(tables[name].columns[0]).alias("max_id"),
            F.sum(column).alias("value_sum"),
        )
        for name, column in sum_columns.items()
    ]
    return reduce(DataFrame.union, totals)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged readings to the configured (or in-process) database and read them back."""
    database = Database.from_settings(spark) or Database.in_process(spark)
    table = scratch_folder(spark, "staged").name.replace("-", "_")
    readings = Dataset(spark, data_dir)["staged_readings"]
    database.create_table(table, readings, required=readings.columns)
    return database.read_table(table, readings.schema, key="staged_id")


def _create_scratch_store(data: Dataset, **sources: str) -> Store:
    """Create a scratch store, seeding the named tables with copies of input tables."""
    store = Store.scratch(data.spark)
    run_concurrently(data.spark, _build_copy_actions(data, store, sources))
    return store


def _create_typed_store(data: Dataset, **sources: str) -> Store:
    """Like `_create_scratch_store`, but also import the raw readings into the typed archive."""
    store = Store.scratch(data.spark)
    import_readings = partial(
        archive.upsert_readings, store, data.versions(), archive.IMPORT
    )
    run_concurrently(
        data.spark, [import_readings, *_build_copy_actions(data, store, sources)]
    )
    return store


def _build_copy_actions(
    data: Dataset, store: Store, sources: dict[str, str]
) -> list[partial]:
    return [
        partial(store.tables[table].replace, data[source])
        for table, source in sources.items()
    ]


def _create_staged_store(spark: SparkSession, data_dir: str) -> Store:
    data = Dataset(spark, data_dir)
    return _create_scratch_store(
        data, daily="stored_days", wall_staging="staged_readings"
    )


def _read_daily_summary(store: Store) -> DataFrame:
    return store.daily.read().select(*DAY_KEY, *MEASURES)
