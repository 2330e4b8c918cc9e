"""Score documents for toxicity with a subword model trained on labelled documents."""

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, broadcast, col, octet_length, xxhash64

from wattledger.llm.arrays import make_text_udf
from wattledger.llm.columns import nested_literal
from wattledger.llm.subwords import SubwordModel, TrainingConfig
from wattledger.sources.folders import materialize

CLEAN, TOXIC = 0, 1


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 6000,
    bytes_per_class: int = 16 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit a model on the full text of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Documents are sampled by a hash of the id, up to `examples_per_class` documents and
    `bytes_per_class` of text per class. Null labels, null texts and labels with no matching document
    are ignored, and rows are deduplicated. With no examples, every score is 0.5.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    class_samples = [
        valid_labels.filter(col("toxic") == label)
        .orderBy(id_hash)
        .limit(examples_per_class)
        for label in (CLEAN, TOXIC)
    ]
    sampled_labels = broadcast(reduce(DataFrame.union, class_samples))
    sample = materialize(
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .select(xxhash64("doc_id", "toxic", "text").alias("draw"), "toxic", "text")
        .distinct()
    )

    selected_keys, bytes_used = [], Counter()
    sizes = sample.select("draw", "toxic", octet_length("text")).collect()
    for key, label, size in sorted(sizes):
        if bytes_used[label] + size <= bytes_per_class:
            bytes_used[label] += size
            selected_keys.append(key)
    examples = sample.filter(
        array_contains(nested_literal(selected_keys, "array<long>"), col("draw"))
    )
    _, targets, texts = examples.toArrow().sort_by("draw").columns
    return SubwordModel.fit(texts.combine_chunks(), targets.to_numpy(), 2, config)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed on the full text.

    A null or empty text scores the same as one with no known subwords. Rows are scored
    independently, without a shuffle. The model's size is bounded by its `TrainingConfig`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts)[:, TOXIC])

    return docs.withColumn(
        "toxicity", make_text_udf(docs.sparkSession, score, "double")("text")
    )
