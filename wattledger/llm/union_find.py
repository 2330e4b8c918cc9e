"""In-memory union-find, and distributed connected components over an edge table of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from wattledger.operators.joins import adaptive_salted_join
from wattledger.session import make_importable
from wattledger.sources.folders import (
    coalesce_for_write,
    materialize,
    materialize_with_metrics,
)


class DisjointSets:
    """Union-find over the integers below `size`. `roots` maps each to its set's smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray | int, right: np.ndarray) -> None:
        """Merge the sets of each pair, with full path compression."""
        while ((a := self.roots[left]) != (b := self.roots[right])).any():
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component, given (`node`, `root`) edges.

    Component roots get no row of their own. Each iteration unions all parents of a node within its
    partition, then repoints children to their grandparents. Edges are partitioned by child, so a
    root with many children does not cause skew.
    """
    make_importable(edges.sparkSession)
    edges = edges.select("node", "root").filter(col("node") != col("root"))
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        forest = materialize(
            edges_by_node.mapInArrow(_union_find_batches, "node long, root long")
        )
        non_star_nodes = coalesce_for_write(_non_star_nodes(forest))
        non_star_nodes, metrics = materialize_with_metrics(
            non_star_nodes, nodes=count("*")
        )
        if not metrics["nodes"]:
            return forest
        joined = adaptive_salted_join(
            forest, non_star_nodes, "root", "left", size="children", spread_by="node"
        )
        edges = joined.select("node", coalesce("above", "root").alias("root"))


def _non_star_nodes(forest: DataFrame) -> DataFrame:
    """Find nodes that break the star structure: those with multiple parents, or a parent and child."""
    as_parent = forest.select("root", lit(None).cast("long").alias("above"))
    as_child = forest.select(col("node").alias("root"), col("root").alias("above"))
    return (
        as_parent.unionByName(as_child)
        .groupBy("root")
        .agg(
            F.min("above").alias("above"),
            count("*").alias("links"),
            count_if(col("above").isNull()).alias("children"),
        )
        .filter(col("above").isNotNull() & (col("links") > 1))
    )


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each edge batch to star graphs. Carry over the last node, as it may span batches."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [carryover, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        ids, endpoints = np.unique(edges, return_inverse=True)
        sets = DisjointSets(len(ids))
        sets.union(*endpoints.reshape(2, -1))
        star_edges = np.stack([ids, ids[sets.roots]])[:, ids != ids[sets.roots]]
        is_last_node = np.isin(star_edges[0], edges[0, -1:])
        carryover = star_edges[:, is_last_node]
        yield pa.record_batch(list(star_edges[:, ~is_last_node]), ["node", "root"])
    yield pa.record_batch(list(carryover), ["node", "root"])
