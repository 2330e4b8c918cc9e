"""Helpers for comparing Spark results with DuckDB queries over the same input tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.sources.dataset import SCHEMAS


def run_statement(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point summation error."""
    actual_table = actual.toArrow()
    assert _schema_signature(actual_table) == _schema_signature(expected)
    assert actual_table.num_rows == expected.num_rows
    actual_pdf = _to_sorted_pandas(actual_table)
    expected_pdf = _to_sorted_pandas(expected)
    for name in actual_pdf.columns:
        is_double = pa.types.is_floating(actual_table.schema.field(name).type)
        tolerance = {"rtol": 1e-9, "atol": 1e-8} if is_double else {"check_exact": True}
        pd.testing.assert_series_equal(
            actual_pdf[name], expected_pdf[name], **tolerance
        )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True)
    sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
    return pdf.sort_values(
        sort_columns,
        key=lambda values: values.round(7) if values.dtype.kind == "f" else values,
        ignore_index=True,
    )
