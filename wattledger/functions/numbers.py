"""Numeric column expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def comparable(value: Column) -> Column:
    """Round to six decimal places so that floating-point summation order cannot break ties."""
    return F.round(value, 6)


def sums_are_close(left: Column, right: Column) -> Column:
    """Check whether two sums are equal within a tolerance for floating-point summation order."""
    return F.abs(left - right) <= 1e-12 * greatest(F.abs(left), lit(1e3))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0.0))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    lower, upper = (get(values, (index / 2).cast("int")) for index in (size - 1, size))
    return (lower + upper) / 2


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
