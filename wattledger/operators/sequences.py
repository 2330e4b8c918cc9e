"""Window and interval operations that avoid sorting all of a key's rows in one task.

Positions are integers: seconds, half hours or days. Each key's timeline is partitioned into
fixed-width blocks that are processed independently, and only results at block boundaries are merged
per key. Results never depend on the block width.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from wattledger.operators.joins import split_by_bloom_filter

# Temporary column holding each row's block index.
BLOCK_COLUMN = "_block"


def expand_range(
    df: DataFrame, output_col: str, first: Column, last: Column, chunk: int = 1024
) -> DataFrame:
    """Explode each row into one row per integer in [`first`, `last`], stored in `output_col`.

    The range is generated in chunks, so a very long range is never held in memory at once.
    """
    chunks = df.withColumn("_chunk", explode(sequence(first, last, lit(chunk))))
    chunk_values = sequence("_chunk", least(col("_chunk") + (chunk - 1), last))
    return chunks.withColumn(output_col, explode(chunk_values)).drop("_chunk")


def explode_to_blocks(intervals: DataFrame, output_col: str, width: int) -> DataFrame:
    """Explode each interval [`start`, `end`) into the blocks it spans, indexed in `output_col`."""
    first = floor(col("start") / width)
    last = floor((col("end") - 1) / width)
    return expand_range(intervals, output_col, first, last)


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_width: int | None = None,
) -> DataFrame:
    """Add window columns that look back at most `lookback` positions.

    `build_columns` receives the window ordered by position. Rows near the end of a block are
    replicated into the next block to provide history, and the replicas are dropped afterwards.
    """
    width = block_width or max(1024, 16 * lookback)
    row_block = floor(position / width)
    last_block = floor((position + lookback) / width)
    replicated = df.withColumn(BLOCK_COLUMN, explode(sequence(row_block, last_block)))
    window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(position)
    return (
        replicated.withColumns(dict(build_columns(window)))
        .filter(col(BLOCK_COLUMN) == row_block)
        .drop(BLOCK_COLUMN)
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *,
    min_length: int,
    same: Sequence[str] = (),
    sums: Sequence[str] = (),
    block_width: int = 1024,
) -> DataFrame:
    """Find maximal runs of consecutive positions with equal `same` columns (gaps and islands).

    Expects at most one row per key and position. For each run of at least `min_length` rows, returns
    the keys, `same`, `first`, `last`, `length` and the sum of each column in `sums`.
    """
    totals = [F.sum(name).alias(name) for name in sums]
    length = col("last") - col("first") + 1

    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*same, position_col)
    block_runs = (
        df.withColumn(BLOCK_COLUMN, floor(col(position_col) / block_width))
        .withColumn("_run", col(position_col) - row_number().over(block_window))
        .groupBy(*keys, BLOCK_COLUMN, *same, "_run")
        .agg(
            F.min(position_col).alias("first"),
            F.max(position_col).alias("last"),
            *totals,
        )
    )

    # Interior runs are complete and stay per block; at most two boundary runs per block are merged.
    at_boundary = (col("first") % block_width == 0) | (
        (col("last") + 1) % block_width == 0
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(*same, "first")
    return (
        block_runs.filter(at_boundary | (length >= min_length))
        .withColumn("_lane", when(~at_boundary, col(BLOCK_COLUMN)))
        .withColumn("_run", col("last") - F.sum(length).over(merge_window))
        .groupBy(*keys, "_lane", *same, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals)
        .select(*keys, *same, "first", "last", length.alias("length"), *sums)
        .filter(col("length") >= min_length)
    )


def find_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], block_width: int
) -> DataFrame:
    """Given distinct intervals [`start`, `end`), return those overlapping another of the same key."""
    start, end = col("start"), col("end")
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(start)
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (F.max(end).over(preceding) > start) | (
        lead(start).over(block_window) < end
    )
    exploded = explode_to_blocks(intervals, BLOCK_COLUMN, block_width).withColumn(
        "_shares", overlaps
    )
    return exploded.filter("_shares").select(*intervals.columns).distinct()


def exclude_overlapping_rows(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    length: int,
    rows_per_block: int = 2048,
) -> DataFrame:
    """Drop rows whose span [`start`, `start` + `length`) overlaps an interval with the same key.

    Extending each interval [`start`, `end`) back by one row length means only a row's start needs
    checking. A Bloom filter drops most intervals in blocks with no rows before the shuffle.
    """
    width = length * rows_per_block
    row_struct = struct(*df.columns).alias("_row")
    extended = intervals.select(
        *keys, (col("start") - length + 1).alias("start"), "end"
    )
    points = df.select(
        *keys, "start", row_struct, floor(col("start") / width).alias(BLOCK_COLUMN)
    )
    block_key = [
        col(name).try_cast(points.schema[name].dataType)
        for name in (*keys, BLOCK_COLUMN)
    ]
    candidates, _ = split_by_bloom_filter(
        explode_to_blocks(extended, BLOCK_COLUMN, width), points, *block_key
    )
    timeline = candidates.unionByName(points, allowMissingColumns=True)
    max_end = F.max("end").over(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy("start")
    )
    is_disjoint = coalesce(max_end <= col("start"), lit(True)) & col("_row").isNotNull()
    return timeline.withColumn("_clear", is_disjoint).filter("_clear").select("_row.*")


def find_interval_gaps(
    intervals: DataFrame, keys: Sequence[str], block_width: int
) -> DataFrame:
    """Find the maximal uncovered gaps between each key's intervals [`start`, `end`).

    Intervals may overlap or contain one another. Returns the keys, `gap_start` and `gap_end`.
    """
    start, end = col("start"), col("end")
    exploded = explode_to_blocks(
        intervals.select(*keys, start, end), BLOCK_COLUMN, block_width
    )
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(start)
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_block = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_max_end = col("_reached")
    gap_candidates = exploded.withColumns(
        {
            "_reached": F.max(end).over(preceding),
            "_block_end": F.max(end).over(full_block),
        }
    ).filter(previous_max_end.isNull() | (previous_max_end < start))

    # Only the first interval in each block needs comparing with the key's other blocks.
    subpartition = when(previous_max_end.isNotNull(), col(BLOCK_COLUMN))
    previous_block_end = lag("_block_end").over(
        Window.partitionBy(*keys, subpartition).orderBy(BLOCK_COLUMN)
    )
    return gap_candidates.select(
        *keys,
        coalesce(previous_max_end, previous_block_end).alias("gap_start"),
        start.alias("gap_end"),
    ).filter(col("gap_start") < col("gap_end"))
