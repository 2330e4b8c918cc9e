"""Per-meter cursors (high-water marks) for fetching readings incrementally."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wattledger.functions.addresses import request_path
from wattledger.functions.times import timestamp
from wattledger.operators.joins import join_meters
from wattledger.operators.readings import FIRST_DAY, Clock


class Cursors(NamedTuple):
    """A DataFrame of `meter_id` and `cursor`, with an upper bound on its row count."""

    rows: DataFrame
    size: int


def compute_cursors(archive: DataFrame, end_col: str) -> DataFrame:
    """Compute each meter's `cursor` as the maximum value of `end_col`."""
    return archive.groupBy("meter_id").agg(F.max(end_col).alias("cursor"))


def build_next_requests(meters: DataFrame, cursors: DataFrame) -> DataFrame:
    """Build the request path and start time for each meter's next fetch."""
    return meters.join(cursors, "meter_id", "left").select(
        "meter_id",
        coalesce("cursor", timestamp(FIRST_DAY)).alias("period_from"),
        col("cursor").isNull().alias("is_first_fetch"),
        request_path(col("meter_point"), col("meter_serial")).alias("request_path"),
    )


def filter_from_cursor(
    readings: DataFrame, cursors: Cursors, clock: Clock = "utc"
) -> DataFrame:
    """Return readings starting at or after their meter's cursor, which defaults to `FIRST_DAY`."""
    start_col = f"start_{clock}"
    joined = join_meters(readings, cursors.rows, "left", start_col, cursors.size)
    return joined.filter(
        col(start_col) >= coalesce("cursor", timestamp(FIRST_DAY))
    ).drop("cursor")


def filter_before_cursor(readings: DataFrame, cursors: Cursors) -> DataFrame:
    """Return readings starting before their meter's UTC cursor, which incremental updates skip."""
    joined = join_meters(readings, cursors.rows, "inner", "start_utc", cursors.size)
    return joined.filter(col("start_utc") < col("cursor")).drop("cursor")
