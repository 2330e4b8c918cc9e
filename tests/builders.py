"""Builders for small test input tables. All meters, URLs and readings are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.addresses import SERVICE_ROOT
from wattledger.sources.dataset import SCHEMAS

HALF_HOUR = timedelta(minutes=30)
LOADED_AT = datetime(2022, 3, 1, 6)

# A raw reading from the supplier API: (consumption, interval_start, interval_end).
Reading = tuple[object, object, object]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is either an input table name or a DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype, *_ in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via `arrow_table`, with all columns nullable."""
    table = arrow_table(schema, rows)
    return spark.createDataFrame(
        table, SCHEMAS.get(schema, schema).replace(" not null", "")
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def reading(kwh: float, start: str, minutes: float = 30) -> Reading:
    """Build a reading whose end timestamp has the same UTC offset as its start."""
    return (
        kwh,
        start,
        (datetime.fromisoformat(start) + timedelta(minutes=minutes)).isoformat(),
    )


def half_hourly_readings(start: str, kwh_values: Iterable[float]) -> list[Reading]:
    """Build consecutive half-hourly readings from the given consumption values."""
    start_time = datetime.fromisoformat(start)
    return [
        reading(kwh, (start_time + n * HALF_HOUR).isoformat())
        for n, kwh in enumerate(kwh_values)
    ]


def ramp_day(day: str = "2022-01-01") -> list[Reading]:
    """Build a full UTC day of readings of 1, 2, ... 48 kWh: 1132 peak, 44 off-peak, 1176 total."""
    return half_hourly_readings(f"{day}T00:00:00Z", range(1, 49))


def raw_rows(
    readings: Iterable[Reading], meter_id: int = 1, first_id: int = 1
) -> list[tuple]:
    """Build `raw_readings` rows with sequential ids."""
    return [
        (n, meter_id, *values, LOADED_AT) for n, values in enumerate(readings, first_id)
    ]


def staged_rows(
    readings: Iterable[Reading], meter_id: int = 1, first_id: int = 1
) -> list[tuple]:
    """Build `staged_readings` rows, stripping UTC offsets from the timestamps."""
    return [
        (
            n,
            meter_id,
            kwh,
            datetime.fromisoformat(start[:19]),
            datetime.fromisoformat(end[:19]),
        )
        for n, (kwh, start, end) in enumerate(readings, first_id)
    ]


def meter_row(
    meter_id: int, tariff_name: str | None = None, has_charger: bool | None = None
):
    """Build a `meters` row whose first API page is at `history_url`."""
    return meter_id, 1, f"P{meter_id}", f"S{meter_id}", tariff_name, has_charger


def history_url(meter_id: int, query: str = "") -> str:
    """Return the consumption endpoint URL for a meter built by `meter_row`."""
    path = f"/v1/electricity-meter-points/P{meter_id}/meters/S{meter_id}/consumption/"
    return SERVICE_ROOT + path + query


def body(readings: Iterable[Reading], next_url: str | None = None) -> str:
    """Serialize readings as the JSON response body of an API page."""
    field_names = ("consumption", "interval_start", "interval_end")
    results = [dict(zip(field_names, values)) for values in readings]
    return json.dumps({"count": len(results), "next": next_url, "results": results})


def page_row(
    page_id: int, response_body: str | None, meter_id: int = 1, query: str = ""
) -> tuple:
    """Build an `api_pages` row, using the meter id as the fetch id (one fetch per meter)."""
    return (
        page_id,
        meter_id,
        meter_id,
        LOADED_AT,
        history_url(meter_id, query),
        response_body,
    )
