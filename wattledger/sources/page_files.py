"""Read and write API pages as text files in a landing folder.

Two layouts are supported. Bundles are JSON Lines files in which each record has `page_id`,
`meter_id`, `fetched_at` and the raw page text as `body`. Use bundles at fleet scale, where one file
per page would create billions of small files. Single-page files, as produced by a simple download
script, each contain one response body and are named `meter_id=<meter>/<page_id>.json`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, unix_seconds

from wattledger.functions.times import from_epoch_seconds
from wattledger.sources.folders import materialize

BUNDLE_SCHEMA = "page_id bigint, meter_id bigint, fetched_at timestamp_ntz, body string"


def write_bundles(pages_df: DataFrame, folder: str) -> None:
    """Deduplicate pages by ID and append them as bundles. Null bodies become empty strings."""
    bundle_df = pages_df.select("page_id", "meter_id", "fetched_at", "body").fillna(
        "", ["body"]
    )
    bundle_df.dropDuplicates(["page_id"]).write.mode("append").json(folder)


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read bundled pages. A malformed line fails the read; a malformed body is only a bad page."""
    return spark.read.schema(BUNDLE_SCHEMA).json(folder, mode="FAILFAST")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one file per page. Zero-byte files produce an empty body."""
    files_df = spark.read.schema("value string").text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    pages_df = files_df.select(
        *_extract_ids_from_path(col("_metadata.file_path")),
        from_epoch_seconds(unix_seconds("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        col("value").alias("body"),
    )
    # Spark lists empty files but schedules no tasks for them, so they produce no rows.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    missing_df = paths_df.select(*_extract_ids_from_path(col("path"))).subtract(
        pages_df.select("page_id", "meter_id")
    )
    empty_pages_df = materialize(missing_df).withColumn("body", lit(""))
    return pages_df.unionByName(empty_pages_df, allowMissingColumns=True)


def _extract_ids_from_path(path: Column) -> list[Column]:
    groups = {"page_id": 2, "meter_id": 1}
    pattern = r"meter_id=([^/]+)/([^/.]+)\.json$"
    return [
        regexp_extract(path, pattern, i).cast("bigint").alias(c)
        for c, i in groups.items()
    ]
