"""Entity resolution for meter records."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    translate,
    trim,
    zeroifnull,
)

from wattledger.operators.components import find_connected_components
from wattledger.operators.joins import adaptive_salted_join
from wattledger.sources.folders import materialize


def linked_groups(meters: DataFrame) -> DataFrame:
    """Group meters into connected components by shared supply point or serial number.

    Each meter is linked only to the lowest meter ID with the same identifier, so the edge count
    grows linearly rather than quadratically. Joins on skewed identifiers and groups are salted.
    """
    identifier_structs = [
        struct(lit(col_name).alias("kind"), _normalise_setting(col_name).alias("value"))
        for col_name in ("meter_point", "meter_serial")
    ]
    identifiers_df = meters.select(
        "meter_id", explode(array(*identifier_structs)).alias("identity")
    ).filter(col("identity.value") != "")
    shared_identifiers_df = materialize(
        identifiers_df.groupBy("identity")
        .agg(F.min("meter_id").alias("lowest"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = adaptive_salted_join(
        identifiers_df,
        shared_identifiers_df,
        "identity",
        "inner",
        size="holders",
        spread_by="meter_id",
    )
    components_df = find_connected_components(
        edges_df, "meter_id", "lowest"
    ).withColumnRenamed("node", "meter_id")
    group_sizes_df = materialize(
        components_df.groupBy(col("root").alias("group_id")).count()
    )
    members_df = meters.join(components_df, "meter_id", "left").select(
        "meter_id", coalesce("root", "meter_id").alias("group_id")
    )
    joined_df = adaptive_salted_join(
        members_df,
        group_sizes_df,
        "group_id",
        "left",
        size="count",
        spread_by="meter_id",
    )
    return joined_df.select(
        "meter_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )


def _normalise_setting(col_name: str) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    return translate(trim(col_name), string.ascii_lowercase, string.ascii_uppercase)
