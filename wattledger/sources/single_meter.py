"""Read a single-meter logger's database as a source of historical data for a store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from wattledger.sources.database import Database
from wattledger.sources.table import Table

# Map each store table to its logger table and source-to-target column names, ID column first.
_READING_COLUMN_MAP = {
    "consumption": "consumption",
    "startTime": "start_time",
    "endTime": "end_time",
}
_MEASURE_COLUMN_MAP = {
    "PeakConsumption": "peak_kwh",
    "OffPeakConsumption": "offpeak_kwh",
    "TotalConsumption": "total_kwh",
}
TABLE_MAPPINGS = {
    "raw_archive": ("rawData", {"ID": "reading_id", **_READING_COLUMN_MAP}),
    "end_archive": (
        "rawData",
        {"ID": "archive_id", "consumption": "consumption", "endTime": "end_time"},
    ),
    "wall_staging": ("buffer", {"ID": "staged_id", **_READING_COLUMN_MAP}),
    "daily": ("sData", {"rowID": "row_id", "Day": "usage_date", **_MEASURE_COLUMN_MAP}),
    "daily_ymd": (
        "structuredData",
        {
            "rowID": "row_id",
            "Year": "year_no",
            "Month": "month_no",
            "Day": "day_no",
            **_MEASURE_COLUMN_MAP,
        },
    ),
    "tariff": (
        "tariff",
        {
            "ID": "tariff_id",
            "Name": "tariff_name",
            "HighTariff": "high_rate",
            "LowTariff": "low_rate",
            "startTime": "band_start",
            "endTime": "band_end",
            "StartDate": "valid_from",
            "endDate": "valid_to",
            "standingCharge": "standing_charge",
        },
    ),
}


def read_logger_table(database: Database, table: Table, meter_id: int) -> DataFrame:
    """Read the logger's rows for a store table, rename the columns to match and add `meter_id`."""
    source_table, column_map = TABLE_MAPPINGS[table.spec.name]
    fields = [
        StructField(source, table.schema[target].dataType)
        for source, target in column_map.items()
    ]
    df = database.read_table(source_table, StructType(fields), key=fields[0].name)
    return df.toDF(*column_map.values()).withColumn(
        "meter_id", lit(meter_id).cast("bigint")
    )
