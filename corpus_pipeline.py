"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last are filters that preserve the input schema.

Run as a script to write the padded sequences: `python corpus_pipeline.py <input dir> <output dir>`.
The output directory must not already exist.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.languages import drop_unidentified, learn_profiles
from wattledger.llm.near_duplicates import drop_near_duplicates
from wattledger.llm.packing import assemble_sequences, pack_documents
from wattledger.llm.quality import drop_low_quality
from wattledger.llm.tables import read_table
from wattledger.session import build_session
from wattledger.sources.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language profile learned from the corpus labels."""
    return drop_unidentified(docs, learn_profiles(docs))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of any benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and their CRC32."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.out)
