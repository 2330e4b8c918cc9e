"""Connected components.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, long chains shrink geometrically, and
a node's neighbours are only aggregated to their minimum, never collected into a list. Joins on a
node are salted according to its degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from wattledger.operators.joins import adaptive_salted_join
from wattledger.sources.folders import materialize, materialize_with_metrics


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to its `root`, the lowest node in its component. Roots have no row."""
    edges, metrics = _materialize_edges(
        edges.filter(col(src_col) != col(dst_col)).select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
    )
    previous_metrics = None
    while metrics["edges"] and metrics != previous_metrics:
        previous_metrics = metrics
        edges, metrics = _materialize_edges(
            _small_star(materialize(_large_star(edges)))
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate and materialize the edges, returning them with convergence metrics.

    A step can only merge edges or lower their endpoints, so an unchanged edge count and endpoint
    sum imply unchanged edges.
    """
    endpoint_sum = col("high").cast("decimal(20,0)") + col("low").cast("decimal(20,0)")
    return materialize_with_metrics(
        edges.distinct(), edges=count("*"), ends=F.sum(endpoint_sum)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.select("low", col("low").alias("other")).union(
        edges.select("high", "low")
    )
    min_neighbour = F.min("other").alias("lowest")
    degree = count("*").alias("edges")
    nodes = neighbours.groupBy("low").agg(min_neighbour, degree)
    joined = adaptive_salted_join(
        edges, materialize(nodes), "low", "inner", size="edges", spread_by="high"
    )
    return joined.select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    nodes = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("edges")
    )
    joined = adaptive_salted_join(
        edges, materialize(nodes), "high", "inner", size="edges", spread_by="low"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))
