"""Helpers for Hadoop-compatible file systems and scratch space shared by all executors."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattledger.session import is_local_mode

# Codec for store tables and their backups, which are retained long term and copied in full.
COMPRESSION = "zstd"


class Folder:
    """A folder accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def touch(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def glob(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the sorted glob matches as tuples of path components relative to this folder."""
        file_system, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = self._hadoop("fs.FileUtil").stat2Paths(file_system.globStatus(path))
        if not matches:
            return []
        # Fetch all names in one call to avoid a JVM round trip per match.
        names = self.spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0")
        return sorted(tuple(name.split("/")[-depth:]) for name in names.split("\0"))

    def copy_to(self, target: "Folder") -> None:
        """Copy this folder, if it exists, to a new `target` path. Intended for small files."""
        if self.exists():
            conf = self.spark._jsc.hadoopConfiguration()
            self._hadoop("fs.FileUtil").copy(
                *self._resolve(), *target._resolve(), False, conf
            )

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _resolve(self):
        path = self._hadoop("fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new path under `spark.checkpoint.dir`.

    A single-process session without that setting gets a temporary folder. On a cluster the setting
    is required, because a folder on one machine would be lost with it.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
        root = spark.sparkContext.getCheckpointDir()
    app_folder = f"wattledger-{spark.sparkContext.applicationId}"
    return Folder(spark, root) / app_folder / f"{prefix}-{uuid.uuid4().hex}"


def coalesce_for_write(df: DataFrame, partitions_per_file: int = 16) -> DataFrame:
    """Coalesce a narrow aggregate into fewer output files while keeping all cores busy."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_files = max(
        partitions // partitions_per_file, 2 * spark.sparkContext.defaultParallelism
    )
    return df.coalesce(num_files)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared scratch space and read it back, using `spark` if provided.

    The copy survives executor loss, truncates the lineage, and gives the optimizer accurate size
    statistics for choosing a join strategy.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get
