"""Helpers for building column expressions that are expensive to evaluate per row."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    inline_outer,
    lit,
    struct,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def let_each(*steps: Callable[..., Column]) -> Column:
    """Evaluate each step once, passing it all earlier results, and return the last result."""

    def run(*values: Column) -> Column:
        value = steps[len(values)](*values)
        return (
            value
            if len(values) + 1 == len(steps)
            else let(value, lambda x: run(*values, x))
        )

    return run()


def nested_literal(value: object, schema: str) -> Column:
    """Create a literal of any nested type from Python lists and dictionaries."""
    return from_json(lit(json.dumps(value)), schema)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bucket_index(value: Column, edges: Sequence[float], element_type: str) -> Column:
    """Count the ascending `edges` that are <= `value` using binary search. Null yields 0."""
    edge_array = nested_literal(list(edges), f"array<{element_type}>")
    steps = [1 << bit for bit in reversed(range(len(edges).bit_length()))]
    return aggregate(
        nested_literal(steps, "array<int>"),
        lit(0),
        lambda i, step: when(
            get(edge_array, i + step - 1) <= value, i + step
        ).otherwise(i),
    )


def columns_except(df: DataFrame, exclude: Iterable[str] = ()) -> list[Column]:
    """Return the columns of `df` whose names are not in `exclude` (case-insensitive)."""
    excluded = {name.lower() for name in exclude}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [col(f"`{name}`") for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns with the same names.

    Uses a generator so the struct is evaluated once per row. With a projection, Spark would inline
    the whole expression into each field and every downstream filter.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline_outer(array(struct_col)))


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Filter by `condition` on the columns `annotate` derives from `text`; rows are unchanged."""
    wrapped_df = docs.select(struct(*columns_except(docs)).alias("document"), "text")
    return annotate(wrapped_df).filter(condition).select("document.*")
