"""Exact token statistics for a corpus, all derived from one histogram of document lengths."""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, lit, log1p, when

from wattledger.llm.arrays import make_text_udf
from wattledger.llm.columns import nested_literal
from wattledger.llm.prefix_sums import with_prefix_sums
from wattledger.llm.tokenizer import ENCODING_BYTES, SharedTokenizer
from wattledger.sources.folders import materialize_with_metrics

# Prefix sum blocks per factor of e in length. The total stays under 3,000 blocks for any length.
_BLOCKS_PER_LOG_UNIT = 64


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, or 0 if the text is null or empty."""
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts).value_lengths().cast(pa.int64())

    count_tokens_udf = make_text_udf(
        docs.sparkSession, count_tokens, "long", ENCODING_BYTES
    )
    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct length `n_tokens`, which is also treated as a context limit.

    - `documents` counts documents of that length.
    - `longer_documents` and `longer_tokens` count the documents that exceed it and their tokens.
    - `quantile` is the fraction of documents that fit within the limit.
    - `truncated_tokens` counts the tokens remaining if every document is truncated to the limit.
    - `total_documents` and `total_tokens` are corpus-wide totals.

    Duplicate rows are counted, and only `text` is read. Empty input returns no rows.
    """
    length = col("n_tokens")
    doc_count = col("documents")
    lengths = with_token_counts(docs.select("text"), tokenizer_path)
    counts, totals = materialize_with_metrics(
        lengths.groupBy("n_tokens").agg(count("*").alias("documents")),
        documents=F.sum(doc_count),
        tokens=F.sum(doc_count * length),
    )
    total_documents, total_tokens = (
        lit(totals[x]).cast("long") for x in ("documents", "tokens")
    )
    suffix_sums = with_prefix_sums(
        counts.withColumn("block", -floor(log1p(length) * _BLOCKS_PER_LOG_UNIT)),
        [length.desc()],
        {"longer_documents": doc_count, "longer_tokens": doc_count * length},
    )
    longer_documents = col("longer_documents")
    return suffix_sums.withColumns(
        {
            "quantile": (total_documents - longer_documents) / total_documents,
            "truncated_tokens": total_tokens
            - col("longer_tokens")
            + longer_documents * length,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` that covers each fraction (`share`, 0 to 1) of the documents."""
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("a share lies between 0 and 1")
    decimal_quantiles = array(*[lit(Decimal(str(q))) for q in quantiles]).cast(
        "array<decimal(16,15)>"
    )
    cumulative_count = col("total_documents") - col("longer_documents")
    return (
        histogram.withColumn("share", explode(decimal_quantiles))
        .filter(cumulative_count >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `cut_documents`, `truncated_tokens` (retained) and `lost_tokens` per `context_limit`.

    A limit that is not in the histogram uses the suffix sums of the nearest length below it.
    """
    limit = col("context_limit")
    cut_documents = col("cut_documents")
    within_limit = col("n_tokens") <= limit
    over_limit = {
        metric: F.min(
            when(within_limit, col(f"longer_{metric}")).otherwise(
                col(f"total_{metric}")
            )
        )
        for metric in ("documents", "tokens")
    }
    lost_tokens = col("cut_tokens") - cut_documents * limit
    return (
        histogram.withColumn(
            "context_limit", explode(nested_literal(list(limits), "array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            over_limit["documents"].alias("cut_documents"),
            over_limit["tokens"].alias("cut_tokens"),
        )
        .select(
            limit,
            cut_documents,
            (col("total_tokens") - lost_tokens).alias("truncated_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
