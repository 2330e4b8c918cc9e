"""Tests for the toxicity model on unseen texts. The insults are made up for the tests."""

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm.subwords import NEUTRAL_WORDS, Bag, SubwordModel
from wattledger.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ["grumblewort", "snarfbucket", "dunderplonk"]


def generate_toxic_text(rng: Random, insult: str) -> str:
    return f"{generate_prose(rng, 20)} You {insult}! {generate_prose(rng, 20)}"


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(3)
    texts = [
        generate_prose(rng, 42) if n % 4 else generate_toxic_text(rng, INSULTS[n % 3])
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (300, 1),
        (301, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "toxic", "draw"
    )
    return docs, create_dataframe(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_flags_unseen_misspellings_but_not_clean_texts(spark, random, model):
    misspellings = ["GRUMBLEWORTS", "snarfbuckett", "dunderplonq"]
    toxic_texts = [generate_toxic_text(random, word) for word in INSULTS + misspellings]
    texts = [
        *toxic_texts,
        *[generate_prose(random, n) for n in (5, 40, 100_000)],
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "toxicity")
    scores = [
        score for _, score in rows_of(score_toxicity(docs, model), "doc_id", "toxicity")
    ]
    assert [score >= 0.5 for score in scores] == [text in toxic_texts for text in texts]
    assert 0 <= min(scores) and max(scores) <= 1


def test_score_is_softmax_of_mean_word_embedding(model):
    def embed_word(word):
        indices = model.rows[Bag.of(pa.array([word])).subwords]
        return model.embeddings[indices[indices >= 0]].sum(0)

    words = ["grumbl", *["ut"] * 20, "bucket", "grumbl"]
    mean_embedding = sum(map(embed_word, words)) / (len(words) + NEUTRAL_WORDS)
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    (actual,) = model.probabilities(pa.array([" ".join(words)]))
    np.testing.assert_allclose(actual, exp_logits / exp_logits.sum())


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs, labels = examples
    with patch.object(SubwordModel, "fit") as mock_fit:
        train_toxicity(docs, labels, examples_per_class=20, bytes_per_class=3000)
        train_toxicity(
            docs.repartition(3), labels, examples_per_class=20, bytes_per_class=3000
        )
    (texts, classes, *_), (repartitioned_texts, *_) = (
        call.args for call in mock_fit.call_args_list
    )
    class_bytes = np.bincount(
        classes, [len(text.encode()) for text in texts.to_pylist()]
    )
    assert (
        all(2500 < size <= 3000 for size in class_bytes)
        and texts == repartitioned_texts
    )


def test_scores_default_to_half_without_training_examples(spark, examples):
    docs = documents(spark, ["anything", None])
    untrained_model = train_toxicity(docs, examples[1].limit(0))
    assert rows_of(score_toxicity(docs, untrained_model), "toxicity") == [
        (0.5,),
        (0.5,),
    ]
