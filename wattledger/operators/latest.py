"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *version_cols: Column | str,
    **extra_aggs: Column
) -> DataFrame:
    """Return the highest-version row per key, plus `extra_aggs` computed over all the key's rows.

    Version columns are compared in order, nulls first. Rows with the same key and version must be
    exact duplicates. Using an aggregation lets each task deduplicate map-side before the shuffle,
    so even a key written a billion times shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    extra_cols = [expr.alias(name) for name, expr in extra_aggs.items()]
    if len(version_cols) == 1:
        # Aggregate each column separately so Spark can prune unused ones and use a hash aggregate.
        latest = {name: max_by(name, *version_cols) for name in value_cols}
        if isinstance(version_cols[0], str) and version_cols[0] in latest:
            latest[version_cols[0]] = F.max(*version_cols)
        return grouped.agg(
            *[expr.alias(name) for name, expr in latest.items()], *extra_cols
        )
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("latest")
    return grouped.agg(latest, *extra_cols).select(*keys, "latest.*", *extra_aggs)
