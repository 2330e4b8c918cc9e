"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute each document's shingle set fingerprint and SuperMinHash band keys in a single scan.
2. Deduplicate identical shingle sets, keeping the lowest id, so exact duplicates add no more work.
3. Group the LSH buckets (documents with equal band keys) into candidate pools.
4. Recompute shingles for the candidates only, and verify links against the full sets.
5. Merge the links into connected components with union-find.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    struct,
    when,
)

from wattledger.llm.arrays import to_list_array, to_struct_array, make_text_udf
from wattledger.llm.columns import columns_except, with_struct_fields
from wattledger.llm.shingles import shingle_sets
from wattledger.llm.superminhash import Banding
from wattledger.llm.union_find import find_component_roots
from wattledger.llm.verification import required_block_count, verify_candidate_links
from wattledger.operators.joins import adaptive_salted_join
from wattledger.sources.folders import coalesce_for_write, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents: shingle width (`words`) and Jaccard threshold (`percent`).

    There are no false positives. A pair exactly at the threshold is missed with probability at
    most `miss_rate`, and more similar pairs are missed far less often.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"not a usable similarity: {self}")


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the lowest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
    width yields one shingle. A null, empty or blank text yields none and is never linked. Rows
    that share an id count as one document; a row with a null id is kept, with a null component.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config))
    representatives = _materialize_aggregate(
        sketches.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    members = _with_shingles(
        _assign_candidate_pools(_find_bucket_leaders(representatives)),
        texts,
        config.words,
    )
    roots = find_component_roots(verify_candidate_links(members, config.percent))

    groups = materialize(
        representatives.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .filter((col("copies") > 1) | col("root").isNotNull())
        .select("fingerprint", "copies", coalesce("root", "doc_id").alias("root"))
    )
    fingerprints = sketches.drop("buckets")
    component_id = coalesce("root", "doc_id")
    return adaptive_salted_join(
        fingerprints, groups, "fingerprint", "left", size="copies", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the lowest-id document of each group unchanged, deduplicating non-null ids."""
    duplicate_ids = (
        group_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    has_id = col("doc_id").isNotNull()
    return (
        docs.filter(has_id)
        .select(
            col("doc_id").cast("long"), struct(*columns_except(docs)).alias("document")
        )
        .join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
        .select("document.*")
        .union(docs.filter(~has_id))
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles`, `buckets` and a `fingerprint` that is null for unlinkable rows."""
    banding = Banding.for_threshold(config.percent / 100, config.miss_rate)

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, config.words)
        band_keys = banding.buckets(sets).view(np.int64)
        return to_struct_array(
            n_shingles=sets.sizes,
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets.each()), pa.binary()),
            buckets=to_list_array(
                band_keys.reshape(-1), np.full(len(batch), banding.bands)
            ),
        )

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    can_link = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    return (
        with_struct_fields(
            texts, make_text_udf(texts.sparkSession, sketch_batch, schema)("text")
        )
        .withColumn("fingerprint", when(can_link, col("fingerprint")))
        .drop("text")
    )


def _find_bucket_leaders(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with each shared bucket's lowest id in `leaders`."""
    entries = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = _materialize_aggregate(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("documents"))
        .filter(col("documents") > 1)
    )
    return _materialize_aggregate(
        adaptive_salted_join(
            entries,
            shared_buckets,
            "bucket",
            "inner",
            size="documents",
            spread_by="doc_id",
        )
        .groupBy("doc_id", "n_shingles")
        .agg(collect_set("leader").alias("leaders"))
    )


def _assign_candidate_pools(candidates: DataFrame) -> DataFrame:
    """Assign each whole bucket to a `pool`, keyed by the lowest id in its leader's `leaders`.

    Near-duplicates share many buckets, and most of those map to the same pool. A document's
    shingle set is therefore shuffled about once, rather than once per band or candidate pair.
    """
    exploded = candidates.withColumn("leader", explode("leaders"))
    leader_pool = when(col("doc_id") == col("leader"), array_min("leaders"))
    leaders = _materialize_aggregate(
        exploded.groupBy("leader").agg(
            F.min(leader_pool).alias("pool"), count("*").alias("documents")
        )
    )
    members = _materialize_aggregate(
        adaptive_salted_join(
            exploded, leaders, "leader", "inner", size="documents", spread_by="doc_id"
        )
        .select("pool", "doc_id", "n_shingles")
        .distinct()
    )
    pool_stats = _materialize_aggregate(
        members.groupBy("pool").agg(
            count("*").alias("documents"),
            F.min("n_shingles").alias("smallest"),
            required_block_count(col("n_shingles")).alias("blocks"),
        )
    )
    return adaptive_salted_join(
        members, pool_stats, "pool", "inner", size="documents", spread_by="doc_id"
    )


def _with_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        return to_list_array(sets.values.view(np.int64), sets.sizes)

    shingles = make_text_udf(texts.sparkSession, shingle_batch, "array<long>")("text")
    pools = collect_set(struct("pool", "blocks", "smallest")).alias("pools")
    return (
        texts.join(members.groupBy("doc_id").agg(pools), "doc_id")
        .distinct()
        .select("doc_id", "pools", shingles.alias("shingles"))
        .select("doc_id", "shingles", inline("pools"))
    )


def _materialize_aggregate(df: DataFrame) -> DataFrame:
    return materialize(coalesce_for_write(df))
