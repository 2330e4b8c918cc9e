"""Distributed prefix sums that avoid moving the whole table into a single partition.

The caller splits the sort order into a bounded number of contiguous blocks, numbered in a `block`
column. Each block is summed independently, and only the block totals are combined in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

MAX_BLOCKS = 65_536


def block_count(df: DataFrame) -> int:
    """Return a block count that fills the shuffle partitions evenly, capped at `MAX_BLOCKS`."""
    return min(
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_BLOCKS
    )


def block_offsets(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Return each `block` with `offsets`, the sum of each value over all preceding blocks."""
    totals = df.groupBy("block").agg(
        *[F.sum(x).alias(name) for name, x in values.items()]
    )
    sums = [
        _exclusive_prefix_sum(col(name), Window.orderBy("block")).alias(name)
        for name in values
    ]
    return totals.select("block", struct(*sums).alias("offsets"))


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `values`, named after its key.

    Rows are ordered by `block` and then by `order_by`. Pass `offsets` to reuse `block_offsets`
    computed from a cheaper table.
    """
    offsets = block_offsets(df, values) if offsets is None else offsets
    window = Window.partitionBy("block").orderBy(*order_by)
    sums = {
        name: col("offsets")[name] + _exclusive_prefix_sum(x, window)
        for name, x in values.items()
    }
    return (
        df.join(broadcast(offsets), "block").withColumns(sums).drop("block", "offsets")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
