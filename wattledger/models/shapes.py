"""Daily load shapes per meter, with clustering and nearest-neighbour search."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
)

from wattledger.functions import times
from wattledger.functions.numbers import euclidean_distance
from wattledger.operators.neighbours import find_nearest_neighbours
from wattledger.operators.readings import filter_regular_readings
from wattledger.sources.folders import materialize_with_metrics


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's `shape`: its 48 wall-clock half-hourly means, normalised to sum to 1.

    Meters that are missing a half hour, or whose means sum to 0 or less, are excluded.
    """
    means = sort_array(collect_list(struct("slot_no", "kwh")))["kwh"]
    return (
        filter_regular_readings(readings)
        .groupBy("meter_id", times.slot_of_day(col("start_wall")).alias("slot_no"))
        .agg(avg("consumption").alias("kwh"))
        .groupBy("meter_id")
        .agg(means.alias("means"), F.sum("kwh").alias("day_kwh"))
        .filter((size("means") == times.SLOTS_PER_DAY) & (col("day_kwh") > 0))
        .select(
            "meter_id",
            transform("means", lambda kwh: kwh / col("day_kwh")).alias("shape"),
        )
    )


def cluster_load_shapes(
    shapes: DataFrame,
    k: int = 6,
    seed: int = 1,
    settled: float = 0.95,
    steps: int = 100,
) -> DataFrame:
    """Return each meter's k-means `cluster_no` and its `distance` from that cluster's centroid.

    `settled` is the minimum fraction of meters that must be assigned to their nearest centroid.
    Until it is met, the model is refitted with the iteration limit `steps` doubled. Raises
    `ArithmeticError` if a fit converges without meeting it.
    """
    shapes, input_metrics = materialize_with_metrics(shapes, meters=count("*"))
    if not input_metrics["meters"]:
        return shapes.select(
            "meter_id", lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )
    vectors = shapes.withColumn("features", array_to_vector(col("shape")))
    while True:
        # The default solver fails when there are fewer distinct shapes than clusters.
        k_means = KMeans(k=k, seed=seed, maxIter=steps, tol=1e-5, solver="row")
        model = k_means.setPredictionCol("cluster_no").fit(vectors)
        assignments, fit_metrics = materialize_with_metrics(
            _with_centroid_distances(model.transform(vectors)),
            settled=count_if("is_settled"),
        )
        if fit_metrics["settled"] >= settled * input_metrics["meters"]:
            return assignments.drop("is_settled")
        if model.summary.numIter < steps:
            raise ArithmeticError(
                f"only {fit_metrics['settled']} meters are nearest their own mean"
            )
        steps *= 2


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each meter's distance to its assigned centroid and whether that is the nearest."""
    centroid = vector_to_array(Summarizer.mean(col("features")))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    centroid_map = centroids.agg(
        map_from_entries(collect_list(struct("cluster_no", "centre")))
    )
    distances = transform_values(
        "centres", lambda _, x: euclidean_distance(col("shape"), x)
    )
    distance = col("distances")[col("cluster_no")]
    min_distance = array_min(map_values("distances"))
    return (
        assignments.withColumn("centres", centroid_map.scalar())
        .withColumn("distances", distances)
        .withColumns(
            {"distance": distance, "is_settled": distance <= min_distance + 1e-12}
        )
        .select("meter_id", "cluster_no", "distance", "is_settled")
    )


def find_similar_meters(shapes: DataFrame, k: int = 5) -> DataFrame:
    """Find each meter's `k` approximate nearest neighbours by load shape, nearest first."""
    points = shapes.withColumnsRenamed({"meter_id": "id", "shape": "vector"})
    return find_nearest_neighbours(points, k).withColumnRenamed("id", "meter_id")
