"""Read input tables from a folder with one `<table>.parquet` file or directory per table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.days import deduplicate_days
from wattledger.operators.readings import deduplicate_readings, parse_valid_readings
from wattledger.session import bound_scan_partitions
from wattledger.sources.folders import Folder

# Approximate size of a `raw_readings` row in well-compressed Parquet.
_BYTES_PER_READING = 4

MEASURES_SCHEMA = "peak_kwh double, offpeak_kwh double, total_kwh double"

SCHEMAS = {
    "meters": """meter_id bigint not null, account_id bigint, meter_point string,
        meter_serial string, tariff_name string, has_charger boolean""",
    "api_pages": """page_id bigint not null, fetch_id bigint not null, meter_id bigint not null,
        fetched_at timestamp_ntz not null, url string not null, body string""",
    "raw_readings": """reading_id bigint not null, meter_id bigint not null,
        consumption double not null, start_time string not null, end_time string not null,
        loaded_at timestamp_ntz not null""",
    "staged_readings": """staged_id bigint not null, meter_id bigint not null,
        consumption double not null, start_time timestamp_ntz not null,
        end_time timestamp_ntz not null""",
    "end_readings": """archive_id bigint not null, meter_id bigint not null,
        consumption double not null, end_time timestamp_ntz not null""",
    "stored_days": f"row_id bigint not null, meter_id bigint not null, usage_date date, {MEASURES_SCHEMA}",
    "stored_ymd": f"""row_id bigint not null, meter_id bigint not null, year_no int not null,
        month_no int not null, day_no int not null, {MEASURES_SCHEMA}""",
    "tariffs": """tariff_id bigint not null, tariff_name string not null, high_rate double,
        low_rate double, band_start string, band_end string, valid_from date, valid_to date,
        standing_charge double""",
}


def read_input(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet file or directory using the input table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


class Dataset:
    """Reads input tables with their declared schemas: `Dataset(spark, folder)["meters"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        df = read_input(self.spark, table, self.path(table))
        if table == "raw_readings":
            return bound_scan_partitions(
                df, Folder(self.spark, self.path(table)).size() // _BYTES_PER_READING
            )
        return df

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self.folder}/{table}.parquet"

    def versions(self) -> DataFrame:
        """Return raw readings with valid times in UTC and wall-clock time, including duplicates."""
        return parse_valid_readings(self["raw_readings"])

    def readings(self, since: date | None = None) -> DataFrame:
        """Return each reading's latest version, skipping rows over two days before `since`."""
        raw_df = self["raw_readings"]
        if since:
            # Strings for the same instant with different UTC offsets are less than two days apart.
            raw_df = raw_df.filter(
                raw_df["start_time"] >= (since - timedelta(days=2)).isoformat()
            )
        return deduplicate_readings(raw_df)

    def days(self) -> DataFrame:
        """Return the latest stored daily summary for each meter and date."""
        return deduplicate_days(self["stored_days"])
