"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from wattledger.llm.decontamination import find_leaks
from wattledger.llm.languages import identify_languages, learn_profiles
from wattledger.llm.license_templates import DEFAULT_TEMPLATES, NAMES
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from wattledger.llm.packing import pack_documents
from wattledger.llm.quality import assess_quality
from wattledger.llm.sharding import assign_shards
from wattledger.llm.tables import read_table
from wattledger.llm.token_counts import length_histogram
from wattledger.llm.toxicity import score_toxicity, train_toxicity
from wattledger.llm.urls import classify_urls, site_rule

SHARDS = 24
SITE_RULES = (
    site_rule("block", "net"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum (0 for null text).

    `law` names the sharding strategy, which balances by bytes. Adding a shard moves every boundary
    under this strategy, so `grown_shard` is left null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    score = col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(words=3, percent=85))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, learn_profiles(docs.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its reference language and `kept` flag."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and report how much a context of that length retains."""
    return length_histogram(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site `rule`, falling back to the default globs."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES).select(
        "page_id",
        "host",
        "path",
        col("site_rule").alias("rule"),
        "verdict",
        "glob_rule",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and top score. Base columns cover only bare license names."""
    matches = col("license_matches")
    base_matches = col("base")
    name_indices = [DEFAULT_TEMPLATES.index(template) for template in NAMES]
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter(matches, lambda match: match["template"].isin(name_indices)),
        )
        .select(
            "doc_id",
            "n_words",
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches["start"]).alias("first_word"),
            array_max(base_matches["start"]).alias("last_word"),
            array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
                "base_labels"
            ),
            array_join("licenses", ",").alias("labels"),
            coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum containment."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = col("leaks")
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size(leaks) > 0).alias("contaminated"),
        size(leaks).cast("long").alias("n_items"),
        coalesce(array_max(leaks["containment"]), lit(0.0)).alias("containment"),
        array_join(leaks["item_id"].cast("array<string>"), ",").alias("items"),
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout of the documents, excluded from all model training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
