"""The store: all tables maintained by the jobs, under one root folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count

from wattledger.operators import joins
from wattledger.operators.days import DAY_KEY, MEASURES, deduplicate_days
from wattledger.operators.readings import READING_KEY
from wattledger.session import run_concurrently
from wattledger.sources import layout, pages
from wattledger.sources.folders import Folder, materialize_with_metrics, scratch_folder
from wattledger.sources.table import Table

# Names of the jobs that modify the archive (as recorded in `changed_by`) and of legacy-layout jobs.
IMPORT = "import"
UPDATE = "update"
CORRECT = "correct"
RELOAD = "reload"
STREAM = "stream"
LOAD = "load"
STAGE = "stage"
UPDATE_UTC = "update_utc"

FINISHED_MARKER = "_FINISHED"
STREAM_PROGRESS = "stream_progress"
RESTORED_PREFIX = "restored-"


class Store:
    """The tables of `layout` under one location. A table that was never written reads as empty.

    Tables are stored in `folder`: the location itself, or its latest completed `restored-<n>`.
    """

    def __init__(self, spark: SparkSession, location: str):
        if set(str(location)) & set("*?[]{}"):
            raise ValueError(f"Spark would read the location {location} as a pattern")
        self.spark = spark
        self.location = Folder(spark, location)
        self.find_tables()

    def find_tables(self) -> None:
        """Resolve the table locations, which change when the store is rolled back."""
        restored = self.location.glob(f"{RESTORED_PREFIX}*/{FINISHED_MARKER}")
        self.folder = self.location / restored[-1][0] if restored else self.location
        self.tables = {spec.name: Table(self.folder, spec) for spec in layout.TABLES}
        self.archive = self.table(layout.ARCHIVE)
        self.staging = self.table(layout.STAGING)
        self.daily = self.table(layout.DAILY)
        self.tariff = self.table(layout.TARIFF)
        self.meters = self.table(layout.METERS)
        self.responses = self.table(layout.RESPONSES)
        self.inbox = self.table(layout.INBOX)
        self.failed_walks = self.table(layout.FAILED_WALKS)
        self.rejected_readings = self.table(layout.REJECTED_READINGS)
        self.raw_archive = self.table(layout.RAW_ARCHIVE)
        self.wall_staging = self.table(layout.WALL_STAGING)
        self.end_archive = self.table(layout.END_ARCHIVE)
        self.daily_ymd = self.table(layout.DAILY_YMD)
        self.core_tables = [self.archive, self.staging, self.daily, self.tariff]

    @classmethod
    def init(cls, spark: SparkSession, location: str) -> "Store":
        """Create the four core tables. Existing tables keep their rows."""
        store = cls(spark, location)
        run_concurrently(spark, [table.create for table in store.core_tables])
        return store

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Store":
        """Open the store at a location, which must have been set up with `init`."""
        store = cls(spark, location)
        if not all(table.version() for table in store.core_tables):
            raise FileNotFoundError(f"no store at {location}; run 'init' first")
        return store

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Return an empty store in shared scratch space, isolated from the live tables."""
        return cls(spark, scratch_folder(spark, "store").path)

    def table(self, spec: layout.TableSpec) -> Table:
        """Return the table for `spec`."""
        return self.tables[spec.name]

    def readings(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each reading, optionally only for the dates in `near`."""
        versions = self.archive.read() if near is None else self.archive.read_near(near)
        return drop_superseded_versions(versions)

    def days(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each meter-day, optionally only for the dates in `near`."""
        daily_df = self.daily.read() if near is None else self.daily.read_near(near)
        return deduplicate_days(daily_df, ["revision", "row_id"]).select(
            *DAY_KEY, *MEASURES
        )

    def quarantine(self) -> DataFrame:
        """Return the pages and results that failed validation, with their raw text."""
        return self.inbox.read(pages.QUARANTINE_STATUSES)

    def superseded(self) -> list[str]:
        """List obsolete folders that a retention job can delete while no other job is running."""
        # Folders that predate the store's most recent rollback.
        old_names = [name for (name,) in self.location.glob(f"{RESTORED_PREFIX}*")]
        if self.folder is not self.location:
            old_names += [
                name for name in self.tables if (self.location / name).exists()
            ]
        paths = [
            (self.location / name).path
            for name in old_names
            if name != self.folder.name
        ]
        for table in self.tables.values():
            retained = {
                f"batch={batch.number}"
                for batch in [*table.live(), *table.batches()[-1:]]
            }
            folders = [table.folder / name for (name,) in table.folder.glob("batch=*")]
            paths += [folder.path for folder in folders if folder.name not in retained]
        return paths


def drop_superseded_versions(versions: DataFrame) -> DataFrame:
    """Return the archive rows that have not been superseded by a correction.

    Only corrected readings have multiple versions. When there are few enough to broadcast, the
    archive is not shuffled and keeps its order, so partial aggregation by meter and day stays
    effective downstream. Otherwise, this still holds for meter-days without a correction.
    """
    latest_revisions, metrics = materialize_with_metrics(
        versions.filter(col("replaced_kwh").isNotNull())
        .groupBy(*READING_KEY)
        .agg(F.max("revision").alias("latest")),
        keys=count("*"),
    )

    def keep_latest(df: DataFrame, revisions: DataFrame) -> DataFrame:
        joined = df.join(revisions, READING_KEY, "left")
        return joined.filter(col("revision") == coalesce("latest", "revision")).drop(
            "latest"
        )

    if metrics["keys"] <= joins.MAX_BROADCAST_ROWS:
        return keep_latest(versions, broadcast(latest_revisions))
    maybe_corrected, uncorrected = joins.split_readings_by_bloom_filter(
        versions, latest_revisions
    )
    return keep_latest(maybe_corrected, latest_revisions).unionByName(uncorrected)
