"""Approximate nearest neighbour search using a forest of random projection trees.

See Dasgupta and Freund, "Random projection trees and low dimensional manifolds" (2008). Each tree
splits the points until every leaf is small, and a point's neighbours are the nearest points that
share a leaf with it in any tree. Dense regions are split further rather than downsampled, and
identical points are split by hash, so no task holds more than one leaf and the cost is O(n log n).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.functions.numbers import dot_product
from wattledger.sources.folders import materialize, materialize_with_metrics

# Maximum bisections of a cell per pass, and the number of its points sampled to choose the splits.
_CUTS_PER_PASS = 6
_SAMPLE_SIZE = 48


def find_nearest_neighbours(
    points: DataFrame, k: int, num_trees: int = 6, leaf_size: int = 512
) -> DataFrame:
    """Find `k` approximate nearest neighbours per point (`id`, `vector`), or all if fewer exist.

    Returns `id`, a 1-based `neighbour_no`, `neighbour_id` and the exact Euclidean `distance`.
    """
    if leaf_size < (k + 1) * 2**_CUTS_PER_PASS:
        raise ValueError(
            f"leaves of {leaf_size} points are too small for {k} neighbours"
        )
    candidates = _nearest_within_cells(
        _assign_leaves(points, num_trees, k + 1, leaf_size), k
    )
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (
        candidates.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("neighbour_no", row_number().over(distance_window))
        .where(col("neighbour_no") <= k)
        .select("id", "neighbour_no", "neighbour_id", "distance")
    )


def _assign_leaves(
    points: DataFrame, num_trees: int, min_size: int, max_size: int
) -> DataFrame:
    """Return one row per point and tree, with the point's leaf ID in `cell`."""
    points, metrics = materialize_with_metrics(
        points.select("id", "vector"), size=count("*")
    )
    cells = points.withColumns(
        {
            "cell": explode(sequence(lit(1), lit(num_trees))),
            "size": lit(metrics["size"]),
        }
    )
    leaves = cells.limit(0)
    is_oversized = col("size") > max_size
    while metrics["size"] > max_size:
        leaves = leaves.unionByName(cells.where(~is_oversized))
        children = _merge_small_cells(
            materialize(_split_cells(cells.where(is_oversized), max_size)), min_size
        )
        cells, metrics = materialize_with_metrics(children, size=F.max("size"))
    return leaves.unionByName(cells)


def _split_cells(points: DataFrame, max_size: int) -> DataFrame:
    """Add `part`, a child cell ID based on which side of each splitting hyperplane a point lies.

    Each hyperplane is normal to the line between two of the cell's points, at the sample median.
    """

    def project(point: Column, direction: Column, index: Column) -> Column:
        tie_break = xxhash64(point["id"], "cell", index)
        return struct(
            dot_product(point["vector"], direction).alias("at"), tie_break.alias("tie")
        )

    def pick_direction(index: Column) -> Column:
        endpoints = [
            get("sample", (2 * index + i) % size("sample"))["vector"] for i in (0, 1)
        ]
        return zip_with(*endpoints, lambda a, b: a - b)

    def get_median(direction: Column, index: Column) -> Column:
        projections = transform(
            "sample", lambda member: project(member, direction, index)
        )
        return get(sort_array(projections), (size("sample") / 2).cast("int"))

    point = struct("id", "vector")
    sample_hash = xxhash64("id", "cell")
    # Splits are uneven, so aim well below the limit so that most child cells need no further pass.
    num_splits = least(ceil(log2(1.5 * col("size") / max_size)), lit(_CUTS_PER_PASS))
    split_indices = sequence(lit(1), num_splits.cast("int"))
    splits = (
        points.where(pmod(sample_hash, "size") < _SAMPLE_SIZE)
        .groupBy("cell", "size")
        .agg(
            sort_array(collect_list(struct(sample_hash, "id", "vector"))).alias(
                "sample"
            )
        )
        .withColumn("directions", transform(split_indices, pick_direction))
        .select(
            "cell", "directions", transform("directions", get_median).alias("medians")
        )
    )
    sides = transform(
        "directions",
        lambda direction, index: project(point, direction, index)
        < get("medians", index),
    )
    return points.join(splits, "cell", "left").select(
        "id", "vector", "cell", xxhash64("cell", sides).alias("part")
    )


def _merge_small_cells(points: DataFrame, min_size: int) -> DataFrame:
    """Turn each `part` into a cell, merging any below `min_size` into its largest sibling."""
    largest_sibling = F.max(struct("count", "part")).over(Window.partitionBy("cell"))[
        "part"
    ]
    target = when(col("count") >= min_size, col("part")).otherwise(largest_sibling)
    cell_mapping = (
        points.groupBy("cell", "part")
        .count()
        .withColumn("target", target)
        .withColumn("size", F.sum("count").over(Window.partitionBy("cell", "target")))
    )
    return points.join(cell_mapping, ["cell", "part"]).select(
        "id", "vector", col("target").alias("cell"), "size"
    )


def _nearest_within_cells(points: DataFrame, k: int) -> DataFrame:
    def search_leaf(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("id")
        ids = leaf["id"].to_numpy()
        vectors = np.stack(leaf["vector"])
        centred = vectors - vectors.mean(axis=0)
        # Squared distances, omitting a term that is constant within each row.
        scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(scores, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        neighbour_idx = np.argpartition(scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        query_idx = np.arange(len(ids)).repeat(num_neighbours)
        distances = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
        return pd.DataFrame(
            {
                "id": ids[query_idx],
                "neighbour_id": ids[neighbour_idx],
                "distance": distances,
            }
        )

    return (
        points.select("cell", "id", "vector")
        .groupBy("cell")
        .applyInPandas(search_leaf, "id bigint, neighbour_id bigint, distance double")
    )
