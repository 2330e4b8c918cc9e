"""Insert, update, replace and merge as transformations that return the resulting table.

The source has at most one row per key and may have only a subset of the target's columns. In
inserted rows, missing columns are filled from `defaults` or left null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

Defaults = Mapping[str, float] | None


def insert_rows(
    target: DataFrame, source: DataFrame, defaults: Defaults = None
) -> DataFrame:
    """Append every source row, even if its key already exists in the target."""
    return target.unionByName(fill_defaults(source, defaults), allowMissingColumns=True)


def replace_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], defaults: Defaults = None
) -> DataFrame:
    """Delete target rows whose key is in the source, then insert every source row."""
    return insert_rows(
        target.join(source.select(*keys), list(keys), "left_anti"), source, defaults
    )


def update_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update all matching target rows with the source's non-null values, without inserting."""
    joined, updates = _join_values(target, source, keys, "left")
    return joined.withColumns(updates).select(*target.columns)


def merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], defaults: Defaults = None
) -> DataFrame:
    """Upsert the source into the target: update matching rows and insert the rest.

    The `merge_action` column records whether a row was 'updated', 'inserted' or 'kept'.
    """
    joined, updates = _join_values(
        target.withColumn("_old", lit(True)), source, keys, "full"
    )
    is_inserted = col("_old").isNull()
    action = (
        when(is_inserted, "inserted").when(col("_new"), "updated").otherwise("kept")
    )
    insert_defaults = {
        name: coalesce(name, when(is_inserted, value))
        for name, value in (defaults or {}).items()
    }
    merged = joined.withColumns(updates).withColumns(insert_defaults)
    return merged.select(*target.columns, action.alias("merge_action"))


def fill_defaults(df: DataFrame, defaults: Defaults) -> DataFrame:
    """Fill missing columns and null values from `defaults`."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value)) if name in df.columns else lit(value)
            for name, value in (defaults or {}).items()
        }
    )


def _join_values(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> tuple[DataFrame, dict[str, Column]]:
    aliases = {name: f"_new_{name}" for name in source.columns if name not in keys}
    renamed_source = source.withColumnsRenamed(aliases).withColumn("_new", lit(True))
    updates = {name: coalesce(alias, name) for name, alias in aliases.items()}
    return target.join(renamed_source, list(keys), how), updates
