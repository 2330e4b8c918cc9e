"""Corpus tables, each stored as a Parquet file or folder named `<table>.parquet` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Text processing is CPU-intensive, so even one megabyte justifies its own task.
_BYTES_PER_TASK = 1 << 20
_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns.

    A small documents table is repartitioned if it has too few files to use all cores.
    """
    location = Folder(spark, folder) / f"{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(location.path)
    if table == "documents" and (size_bytes := location.size()) <= _SMALL_TABLE_BYTES:
        num_partitions = min(
            spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
        )
        if len(df.inputFiles()) < num_partitions:
            return df.repartition(num_partitions, "doc_id")
    return df
