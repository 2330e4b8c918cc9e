"""Range partitioning of a corpus into contiguous shards of nearly equal byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
)

from wattledger.llm.columns import bucket_index, columns_except
from wattledger.llm.prefix_sums import block_count, block_offsets, with_prefix_sums
from wattledger.sources.folders import materialize, materialize_with_metrics

MAX_SHARDS = 1_000_000


def assign_shards(docs: DataFrame, n_shards: int, row_overhead: int = 8) -> DataFrame:
    """Add each document's `size`, zero-based `shard` and zero-based `slot` within that shard.

    `size` is the text's UTF-8 byte length (0 for null) plus `row_overhead`. Documents are ordered
    by `doc_id`, the cumulative bytes are split into equal ranges, and each document is assigned to
    the range containing its midpoint. A shard's size therefore differs from the mean by at most
    the size of the largest document, and a document larger than a range may leave a shard empty.

    Null ids sort first. Duplicate rows each get their own slot. Empty input returns no rows. All
    offsets are computed from a narrow table of sizes, so the texts are shuffled only once.
    """
    if not 1 <= n_shards <= MAX_SHARDS or row_overhead < 1:
        raise ValueError(f"needs 1 to {MAX_SHARDS} shards and a positive row overhead")
    size = (coalesce(octet_length("text"), lit(0)).cast("long") + row_overhead).alias(
        "size"
    )
    sizes, metrics = materialize_with_metrics(
        docs.select("doc_id", size), bytes=F.sum("size")
    )

    n_blocks = block_count(docs)
    bounds = sizes.approxQuantile(
        "doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    block = bucket_index(col("doc_id").cast("double"), bounds, "double")
    increments = {"bytes_before": col("size"), "rows_before": lit(1)}
    offsets = materialize(block_offsets(sizes.withColumn("block", block), increments))

    twice_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * n_shards, lit(2 * (metrics["bytes"] or 1))
    )

    def with_shard(df: DataFrame) -> DataFrame:
        df = df.withColumn("block", block)
        df = with_prefix_sums(df, ["doc_id", "size"], increments, offsets)
        return df.withColumn("shard", shard.cast("int"))

    shard_starts = (
        with_shard(sizes).groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    document = struct(*columns_except(docs, ["size", "shard", "slot"])).alias(
        "document"
    )
    slot = col("rows_before") - col("first_row")
    return (
        with_shard(docs.select(document, "doc_id", size))
        .join(broadcast(shard_starts), "shard")
        .select("document.*", "size", "shard", slot.alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> DataFrame:
    """Write a new Parquet dataset partitioned as `shard=<n>`, and return its manifest.

    A shard may consist of several files, each sorted by slot. The manifest is computed from the
    written data and lists each shard's document count, byte size and id range.
    """
    assigned = assign_shards(docs, n_shards)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        docs.sparkSession.read.schema(assigned.schema)
        .parquet(path)
        .groupBy("shard")
        .agg(
            count("*").alias("documents"),
            F.sum("size").alias("bytes"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
