"""Traverse chains of links, such as `next` pagination links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from wattledger.operators.joins import find_skewed_keys
from wattledger.sources.folders import materialize, materialize_with_metrics


def traverse_chains(
    start_nodes: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    in_row_limit: int = 512,
) -> DataFrame:
    """Return the distinct nodes reachable from each chain's start, stopping at its end or a cycle.

    `start_nodes` has the keys and `node`, one row per chain. `links` has the keys, `node` and
    `next`, at most one row per node, and is read several times. Chains of up to `in_row_limit`
    links are collected into a single row and traversed there. Longer chains stay distributed and
    use pointer doubling, which takes a number of joins logarithmic in their length.
    """
    keys = list(keys)
    start_nodes = start_nodes.select(*keys, "node")
    links = links.filter(col("next").isNotNull()).select(*keys, "node", "next")
    long_chains = find_skewed_keys(links, keys, in_row_limit)
    if long_chains is None:
        return _traverse_in_row(start_nodes, links, keys)

    short_dfs = [df.join(long_chains, keys, "left_anti") for df in (start_nodes, links)]
    long_dfs = [df.join(long_chains, keys, "left_semi") for df in (start_nodes, links)]
    return _traverse_in_row(*short_dfs, keys).unionByName(
        _traverse_by_pointer_doubling(*long_dfs, keys)
    )


def _traverse_in_row(
    start_nodes: DataFrame, links: DataFrame, keys: list[str]
) -> DataFrame:
    def extend_path(path: Column, _link: Column) -> Column:
        next_node = try_element_at("links", element_at(path, -1))
        is_unvisited = ~array_contains(path, next_node)
        return when(is_unvisited, array_append(path, next_node)).otherwise(path)

    link_maps = links.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("node", "next"))).alias("links")
    )
    path = coalesce(
        aggregate(map_keys("links"), array("node"), extend_path), array("node")
    )
    return start_nodes.join(link_maps, keys, "left").select(
        *keys, explode(path).alias("node")
    )


def _traverse_by_pointer_doubling(
    start_nodes: DataFrame, links: DataFrame, keys: list[str]
) -> DataFrame:
    """Traverse chains by pointer doubling until no new nodes are found.

    After k iterations, `visited` contains the first 2**k nodes and each jump spans 2**k links.
    """
    visited, metrics = materialize_with_metrics(start_nodes, nodes=count("*"))
    jumps = links
    while True:
        next_nodes = visited.join(jumps, [*keys, "node"]).select(
            *keys, col("next").alias("node")
        )
        previous_metrics = metrics
        expanded = visited.union(next_nodes).distinct()
        visited, metrics = materialize_with_metrics(expanded, nodes=count("*"))
        if metrics == previous_metrics:
            return visited
        first_hop = jumps.withColumnRenamed("next", "middle")
        second_hop = jumps.withColumnRenamed("node", "middle")
        jumps = materialize(
            first_hop.join(second_hop, [*keys, "middle"]).drop("middle")
        )
