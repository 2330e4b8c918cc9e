"""A linear classifier on averaged subword embeddings, based on Joulin et al. and Bojanowski et al.

A word's embedding is the sum of the embeddings of its character n-grams and of the word itself, all
hashed into one table. A text's embedding is the mean over its words and feeds a softmax classifier.
An obfuscated spelling unseen in training still shares most of its n-grams with the original word.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm import arrays
from wattledger.llm.shingles import GOLDEN_RATIO_64

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 22
# Smooth each mean with this many zero vectors, so a single n-gram cannot dominate a short text.
NEUTRAL_WORDS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with full-batch Adam.

    A subword gets an embedding only if it discriminates between classes: its log-likelihood ratio
    (G-statistic) must reach `min_evidence` and rank in the top `max_subwords`. The others stay
    zero, because the many rare subwords would otherwise cause overfitting. A subword gets the full
    learning rate only if it is `telling_odds` times as frequent in one class as in another, so a
    heavily repeated common word does not dominate a prediction.
    """

    dimensions: int = 8
    steps: int = 80
    learning_rate: float = 0.1
    min_evidence: float = 20.0
    max_subwords: int = 50_000
    telling_odds: float = 20.0
    seed: int = 0


class Bag(NamedTuple):
    """Texts as parallel arrays: text index (`owners`) to `tokens`, distinct `words` to `subwords`."""

    size: int
    owners: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    subwords: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bag":
        """Build a bag by lowercasing, splitting on whitespace and trimming punctuation from words."""
        lowered = pa.array(
            [text.lower() for text in arrays.to_python_strings(texts)],
            pa.large_string(),
        )
        split = pc.utf8_split_whitespace(lowered)
        trimmed = pc.ascii_trim(split.flatten(), string.punctuation)
        is_word = pc.not_equal(trimmed, "")
        tokens = trimmed.filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(split).filter(is_word).to_numpy()
        return cls(
            len(texts),
            text_ids,
            tokens.indices.to_numpy(),
            *_extract_subwords(tokens.dictionary),
        )

    def usage(self, text_mask: np.ndarray) -> np.ndarray:
        """For each entry of `subwords`, count the selected texts that contain its word."""
        pairs = np.sort((self.owners << 32 | self.tokens)[text_mask[self.owners]])
        word_ids = pairs[arrays.run_starts(pairs)] & 0xFFFFFFFF
        return np.bincount(word_ids, minlength=len(self.tokens))[self.words]

    def averages(self, embedding_rows: np.ndarray) -> "_Averages":
        """Express each text as a weighted sum of embeddings, skipping subwords whose row is -1."""
        known = np.flatnonzero(embedding_rows[self.subwords] >= 0)
        known = known[self.words[known].argsort()]
        subwords_per_word = np.bincount(self.words[known], minlength=len(self.tokens))
        sizes = subwords_per_word[self.tokens]
        entries = known[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(subwords_per_word)[self.tokens], sizes
            )
        ]
        pairs = self.owners.repeat(sizes) << 32 | embedding_rows[self.subwords[entries]]
        pairs, counts = np.unique(pairs, return_counts=True)
        weights = counts / (np.bincount(self.owners)[pairs >> 32] + NEUTRAL_WORDS)
        return _Averages(self.size, pairs >> 32, pairs & 0xFFFFFFFF, weights)


class _Averages(NamedTuple):
    """A sparse COO matrix with a row for each of `size` texts and a column for each embedding."""

    size: int
    texts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def stack(cls, matrices: Sequence["_Averages"]) -> "_Averages":
        """Stack the matrices vertically."""
        offsets = arrays.sizes_to_offsets([matrix.size for matrix in matrices])
        shifted = [
            (x.texts + offset, x.rows, x.weights)
            for x, offset in zip(matrices, offsets)
        ]
        return cls(offsets[-1], *map(np.concatenate, zip(*shifted)))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per embedding."""
        sums = [
            np.bincount(self.texts, x[self.rows] * self.weights, self.size)
            for x in matrix.T
        ]
        return np.stack(sums, 1)

    def transposed(self, num_embeddings: int) -> "_Averages":
        """Return the transpose, with one row per embedding."""
        return _Averages(num_embeddings, self.rows, self.texts, self.weights)


@dataclass(frozen=True)
class SubwordModel:
    """Trained parameters and a lookup from hashed subword to embedding row (-1 for none)."""

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict class probabilities, one row per text. A text without words uses only the bias."""
        return self._softmax(Bag.of(texts).averages(self.rows))

    def _softmax(self, averages: _Averages) -> np.ndarray:
        # Both steps are linear, so projecting before averaging is equivalent and cheaper.
        logits = averages.times(self.embeddings @ self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_classes: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> "SubwordModel":
        """Train the embeddings and softmax layer jointly. With no examples, predictions are uniform."""
        # Bags are about ten times the size of their texts, so build them twice instead of caching.
        batches = list(arrays.iter_text_slices(texts))
        embedding_rows, lr_scales = _select_subwords(
            batches, labels, num_classes, config
        )
        averages = _Averages.stack(
            [Bag.of(batch).averages(embedding_rows) for batch in batches]
        )
        model = cls(
            embedding_rows,
            np.zeros((embedding_rows.max() + 1, config.dimensions)),
            np.random.default_rng(config.seed).normal(
                size=(config.dimensions, num_classes)
            ),
            np.zeros(num_classes),
        )
        parameters = model.embeddings, model.output, model.bias
        learning_rates = [
            config.learning_rate * scale for scale in (lr_scales[:, None], 1, 1)
        ]
        optimizers = list(map(_Adam, parameters, learning_rates))
        for _ in range(config.steps):
            logit_grads = (
                model._softmax(averages) - np.eye(num_classes)[labels]
            ) / max(len(labels), 1)
            row_grads = averages.transposed(len(model.embeddings)).times(logit_grads)
            gradients = (
                row_grads @ model.output.T,
                model.embeddings.T @ row_grads,
                logit_grads.sum(0),
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        return model


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    DECAYS = (0.9, 0.99)

    def __init__(self, parameters: np.ndarray, learning_rate: float | np.ndarray):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = 0
        self.moments = np.zeros((2, *parameters.shape))

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step."""
        self.steps += 1
        for power, (moment, decay) in enumerate(zip(self.moments, self.DECAYS), 1):
            moment += (1 - decay) * (gradient**power - moment)
        m_hat, v_hat = (
            x / (1 - decay**self.steps) for x, decay in zip(self.moments, self.DECAYS)
        )
        self.parameters -= self.rate * m_hat / (np.sqrt(v_hat) + 1e-12)


def _select_subwords(
    batches: Sequence[pa.Array],
    labels: np.ndarray,
    num_classes: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Select subwords by G-test. Return the embedding row lookup and per-row learning rate scales."""
    counts = np.zeros((num_classes, 1 << BUCKET_BITS), np.int32)
    for bag, offset in zip(
        map(Bag.of, batches), arrays.sizes_to_offsets([len(batch) for batch in batches])
    ):
        for label, class_counts in enumerate(counts):
            doc_freqs = bag.usage(labels[offset : offset + bag.size] == label)
            np.add.at(class_counts, bag.subwords, doc_freqs.astype(np.int32))

    priors = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + num_classes)
    # A rarer subword cannot reach `min_evidence`, even if it occurs only in the smallest class.
    min_count = max(config.min_evidence / (-2 * np.log(priors.min())), 1)
    candidates = np.flatnonzero(counts.sum(0, np.int32) >= min_count)
    counts = counts[:, candidates]
    g_scores = 2 * (
        counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(0)))
    ).sum(0)
    top_indices = np.argsort(-g_scores, kind="stable")[: config.max_subwords]
    selected = top_indices[g_scores[top_indices] >= config.min_evidence]

    embedding_rows = np.full(1 << BUCKET_BITS, -1, np.int32)
    embedding_rows[candidates[selected]] = np.arange(len(selected))
    log_odds = np.ptp(np.log1p(counts[:, selected] / priors), axis=0)
    return embedding_rows, np.minimum(log_odds / np.log(config.telling_odds), 1) ** 2


def _extract_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words and their n-grams. Space padding gives prefixes and suffixes distinct n-grams."""
    space, empty = (pa.scalar(x, words.type) for x in (" ", ""))
    padded = pc.binary_join_element_wise(space, words, space, empty)
    lengths = pc.utf8_length(padded).to_numpy()
    characters = arrays.code_points(arrays.text_bytes(padded)[0].tobytes().decode())
    word_ids = np.arange(len(words), dtype=np.int32)
    parent_ids = word_ids.repeat(lengths)
    remaining = -arrays.concat_ranges(-lengths, lengths)

    hashes = characters.astype(np.uint64)
    positional_hashes = arrays.mix64(
        hashes + remaining.astype(np.uint64) * GOLDEN_RATIO_64
    )
    features = [
        (
            word_ids,
            np.add.reduceat(positional_hashes, arrays.sizes_to_offsets(lengths)[:-1]),
        )
    ]
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes *= GOLDEN_RATIO_64
        hashes[: 1 - length] += characters[length - 1 :]
        if length in NGRAM_LENGTHS:
            within_word = remaining >= length
            features.append(
                (parent_ids[within_word], hashes[within_word] * GOLDEN_RATIO_64)
            )
    parent_ids, hashes = map(np.concatenate, zip(*features))
    return parent_ids, (hashes >> 64 - BUCKET_BITS).astype(np.int32)
