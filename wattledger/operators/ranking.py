"""Exact ranks within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, pmod, signum

from wattledger.sources.folders import materialize

_NUM_SALTS = 256


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, resolution: int = 1024
) -> DataFrame:
    """Add `rows_below`, `rows_above` and `group_rows`, ranking by `value_col` within each group.

    Rows are pre-aggregated by value and salt so that large ties do not cause skew. Values are then
    assigned to ordered log-scale buckets, `resolution` per factor of e. Each bucket is sorted
    independently, and only bucket sizes are accumulated per group. Keys and values must not be
    null.
    """
    # Materialize because the value is a join key, and recomputing a sum may change its result.
    salted = materialize(df).withColumn(
        "_salt", pmod(F.hash(*df.columns), lit(_NUM_SALTS))
    )
    partial_counts = (
        salted.groupBy(*keys, value_col, "_salt")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_bucket", floor(signum(value_col) * log1p(F.abs(value_col)) * resolution)
        )
    )

    row_count = F.sum("_rows")
    group_window = Window.partitionBy(*keys)
    buckets = (
        partial_counts.groupBy(*keys, "_bucket")
        .agg(row_count.alias("_rows"))
        .select(
            *keys,
            "_bucket",
            (row_count.over(group_window.orderBy("_bucket")) - col("_rows")).alias(
                "_before"
            ),
            row_count.over(group_window).alias("group_rows"),
        )
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    cumulative_count = col("_before") + row_count.over(bucket_window)
    tie_count = row_count.over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    rank_counts = partial_counts.join(buckets, [*keys, "_bucket"]).select(
        *keys,
        value_col,
        "_salt",
        (cumulative_count - tie_count).alias("rows_below"),
        (col("group_rows") - cumulative_count).alias("rows_above"),
        "group_rows",
    )
    return salted.join(rank_counts, [*keys, value_col, "_salt"]).drop("_salt")
