"""Spark session creation, partition tuning and execution helpers."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

Result = TypeVar("Result")

DEFAULTS = {
    "spark.ui.enabled": "false",
    # One compressed MB holds about 100,000 readings, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries never drop late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Roughly the number of readings that can be aggregated or sorted in a few hundred MB of memory.
ROWS_PER_TASK = 1 << 20


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on this configuration."""
    builder = SparkSession.builder.appName("wattledger").config(
        map=DEFAULTS | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_partition_sizes(spark: SparkSession, rows: int) -> None:
    """Tune partitioning for an estimated row count so that task size stays bounded as data grows.

    Spark sizes tasks by compressed bytes, but a reading is about 40 times larger in memory. These
    settings are session-wide, so they are left unchanged for small tables and are never adjusted
    to produce larger tasks.
    """
    if _min_task_count(rows) <= 1:
        return
    bytes_per_row = {
        "spark.sql.files.maxPartitionBytes": 8,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
    }
    for key, row_bytes in bytes_per_row.items():
        spark.conf.set(
            key, min(_parse_byte_size(spark.conf.get(key)), row_bytes * ROWS_PER_TASK)
        )
    shuffle_key = _shuffle_partitions_key(spark)
    partitions = spark.conf.get(shuffle_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if rows // ROWS_PER_TASK > int(partitions):
        spark.conf.set(shuffle_key, rows // ROWS_PER_TASK)


def bound_scan_partitions(df: DataFrame, expected_rows: int) -> DataFrame:
    """Limit the rows per task in a Parquet scan, regardless of how the files were written.

    Spark cannot split a row group, and a 128 MB row group holds over 30 million readings. This
    counts the rows per task without reading any data columns. If a task is oversized, several tasks
    read the same split and divide its rows round-robin. A shuffle would not help, because it also
    buffers a task's rows.
    """
    if _min_task_count(expected_rows) <= 1:
        return df
    tune_partition_sizes(df.sparkSession, expected_rows)
    file_size = col("_metadata.file_size")
    task_stats = (
        df.select(spark_partition_id().alias("task"), file_size)
        .groupBy("task")
        .agg(count("*").alias("rows"), F.min("file_size").alias("file_size"))
        .collect()
    )
    tune_partition_sizes(df.sparkSession, sum(task.rows for task in task_stats))
    oversized_tasks = [task for task in task_stats if _min_task_count(task.rows) > 1]
    if not oversized_tasks:
        return df
    num_slices = _min_task_count(max(task.rows for task in oversized_tasks))
    needs_split = file_size >= min(task.file_size for task in oversized_tasks)
    slice_id = col("_metadata.row_index") % num_slices
    slice_dfs = [df.filter(needs_split & (slice_id == n)) for n in range(num_slices)]
    return reduce(lambda a, b: a.union(b), slice_dfs, df.filter(~needs_split))


def _shuffle_partitions_key(spark: SparkSession) -> str:
    """Return the shuffle partition config key. `initialPartitionNum` requires AQE coalescing."""
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(key).strip().lower() == "true" for key in aqe_keys):
        return "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return "spark.sql.shuffle.partitions"


def _min_task_count(rows: int) -> int:
    """Return the minimum number of tasks needed, allowing up to 4 * ROWS_PER_TASK rows each."""
    return math.ceil(rows / (4 * ROWS_PER_TASK))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def make_importable(spark: SparkSession) -> None:
    """Add the library to the Python workers' PYTHONPATH in local mode.

    On a cluster the library is installed on the executors or shipped with `--py-files`.
    """
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[1])
        paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
