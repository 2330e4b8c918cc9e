"""Sigma-clipped means, computed by iteratively removing values too far from the mean."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wattledger.functions.numbers import array_sum
from wattledger.operators.joins import broadcast_if_small, find_skewed_keys
from wattledger.sources.folders import materialize, materialize_with_metrics

# Added to the clipping threshold so that floating-point error alone never removes a value.
_TOLERANCE = 1e-6


def compute_sigma_clipped_means(
    df: DataFrame,
    key: str,
    value_col: str,
    num_stddevs: float,
    max_array_size: int = 4096,
) -> DataFrame:
    """Return each key's `mean` after iteratively clipping at `num_stddevs` population stddevs.

    `kept` and `removed` count the key's values, and `passes` counts the passes that removed any.
    Keys with up to `max_array_size` values are collected into an array, so all passes run within
    one row. Larger keys stay distributed, at the cost of one join per pass.
    """
    values = materialize(df.select(key, col(value_col).alias("value")))
    skewed_keys = find_skewed_keys(values, [key], max_array_size)
    if skewed_keys is None:
        return _clip_in_row(values, key, num_stddevs)
    unskewed_means = _clip_in_row(
        values.join(skewed_keys, key, "left_anti"), key, num_stddevs
    )
    skewed_means = _clip_by_joins(
        values.join(skewed_keys, key, "left_semi"), key, num_stddevs
    )
    return unskewed_means.unionByName(skewed_means)


def _clip_by_joins(values: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    inlier = when(col("removed_in").isNull(), col("value"))
    is_outlier = (
        F.abs(col("value") - col("mean")) > num_stddevs * col("spread") + _TOLERANCE
    )
    flagged = values.withColumn("removed_in", lit(None).cast("int"))
    passes = 0
    last_removal = 0
    while last_removal == passes:
        passes += 1
        stats = flagged.groupBy(key).agg(
            avg(inlier).alias("mean"), stddev_pop(inlier).alias("spread")
        )
        updated = flagged.join(broadcast_if_small(stats), key).select(
            key,
            "value",
            coalesce("removed_in", when(is_outlier, passes)).alias("removed_in"),
        )
        flagged, metrics = materialize_with_metrics(
            updated, last_removal=F.max("removed_in")
        )
        last_removal = metrics["last_removal"]
    return flagged.groupBy(key).agg(
        avg(inlier).alias("mean"),
        count(inlier).alias("kept"),
        count("removed_in").alias("removed"),
        zeroifnull(F.max("removed_in")).alias("passes"),
    )


def _clip_in_row(values: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    """Clip each key's values as an array. Inliers form a range, so passes only narrow its bounds."""

    def build_state(inliers: Column, passes: Column, has_converged: Column) -> Column:
        low = array_min(inliers).alias("low")
        high = array_max(inliers).alias("high")
        return struct(
            low, high, passes.alias("passes"), has_converged.alias("is_settled")
        )

    def get_inliers(state: Column) -> Column:
        return F.filter(
            "values", lambda value: value.between(state["low"], state["high"])
        )

    def clip_once(state: Column, _value: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            has_converged = size(inliers) == size(get_inliers(state))
            return build_state(
                inliers, state["passes"] + (~has_converged).cast("int"), has_converged
            )

        next_state = _let(
            _let(get_inliers(state), lambda arr: _filter_near_mean(arr, num_stddevs)),
            update_state,
        )
        return when(state["is_settled"], state).otherwise(next_state)

    initial_state = build_state(col("values"), lit(0), lit(False))
    return (
        values.groupBy(key)
        .agg(sort_array(collect_list("value")).alias("values"))
        .withColumn("final", aggregate("values", initial_state, clip_once))
        .withColumn("rest", get_inliers(col("final")))
        .select(
            key,
            _mean(col("rest")).alias("mean"),
            size("rest").cast("bigint").alias("kept"),
            (size("values") - size("rest")).cast("bigint").alias("removed"),
            "final.passes",
        )
    )


def _filter_near_mean(values: Column, num_stddevs: float) -> Column:
    def remove_outliers(mean: Column) -> Column:
        variance = _mean(
            transform(values, lambda value: (value - mean) * (value - mean))
        )
        return _let(
            num_stddevs * sqrt(variance) + _TOLERANCE,
            lambda threshold: F.filter(
                values, lambda value: F.abs(value - mean) <= threshold
            ),
        )

    return _let(_mean(values), remove_outliers)


def _mean(values: Column) -> Column:
    return try_divide(array_sum(values), size(values))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` once so that array functions in `body` do not re-evaluate it per element."""
    return transform(array(value), body)[0]
