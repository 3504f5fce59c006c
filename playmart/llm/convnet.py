"""A small convolutional text classifier (Kim, "Convolutional neural networks for sentence classification", 2014).

A word's vector is the sum of two embeddings, looked up by the hash of the word and the hash of its
prefix, which acts as a stem for the inflected forms of a longer word. Filters of several widths are
convolved over these vectors, max-pooled, and fed to a logistic output unit.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from playmart.llm.arrays import lengths_to_offsets, mix64, segment_ids
from playmart.llm.words import TextBuffer

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 12

_STEM_BYTES = 5
_PADDING = max(WIDTHS) - 1
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

# A hash must occur in this many training texts to get an embedding. Rarer ones could only be memorized.
_MIN_DOC_FREQUENCY = 3
_CONFIDENT_ODDS = 10_000_000
_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_WORD_DROPOUT = 0.3


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) row per word and the text offsets, ignoring ASCII case and punctuation."""
    buffer = TextBuffer(texts, _NORMALIZATION_TABLE)
    words = buffer.split()
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    # Mix in a truncation flag so that a short word does not share a stem with longer words that start with it.
    return (
        np.column_stack(
            [
                buffer.hashes(words),
                mix64(buffer.hashes(stems) + (stems.ends < words.ends)),
            ]
        ),
        words.bounds,
    )


@dataclass(frozen=True, eq=False)
class ConvNet:
    """The parameters of the classifier.

    The embedding table is keyed by the full 64-bit hash and holds only trained rows;
    out-of-vocabulary hashes map to the last row, which is zero. With fewer hash buckets, a harmless
    word would occasionally collide with a toxic one, and one collision is enough to dominate max pooling.

    ``trained_on`` holds the keys of the training texts, whose scores are not representative of unseen texts.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trained_on: Sequence[int] = ()

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        hashes, text_offsets = hash_words(texts)
        embedding_ids, padded_offsets = _pad_sequences(self.rows(hashes), text_offsets)
        pooled = [
            np.maximum.reduceat(feature_maps, padded_offsets[:-1], axis=1).T
            for feature_maps in self._responses(embedding_ids)
        ]
        return self._probabilities(
            np.maximum(np.stack(pooled, axis=1) + self.offsets, 0)
        )

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each hash, or -1 if it is out of vocabulary."""
        return (
            self.hashes.get_indexer(hashes.ravel())
            .astype(np.int32)
            .reshape(hashes.shape)
        )

    def gradients(
        self, embedding_ids: np.ndarray, text_offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of a batch's mean log loss with respect to each of :attr:`parameters`."""
        embedding_ids, padded_offsets = _pad_sequences(embedding_ids, text_offsets)
        windows = []
        for width, feature_maps in zip(WIDTHS, self._responses(embedding_ids)):
            max_positions = np.array(
                [
                    start + feature_maps[:, start:end].argmax(axis=1)
                    for start, end in pairwise(padded_offsets)
                ]
            )
            windows.append(embedding_ids[max_positions[:, :, None] + np.arange(width)])
        vectors = [self.embeddings[window].sum(axis=3) for window in windows]
        pooled = [
            np.einsum("tfwd,fwd->tf", *pair) for pair in zip(vectors, self.filters)
        ]
        features = np.maximum(np.stack(pooled, axis=1) + self.offsets, 0)

        grad_logits = ((self._probabilities(features) - labels) / len(labels)).astype(
            np.float32
        )
        grad_pooled = grad_logits[:, None, None] * self.weights * (features > 0)
        grad_embeddings = np.zeros_like(self.embeddings)
        grad_filters = []
        for width_index, (window, vector, filters) in enumerate(
            zip(windows, vectors, self.filters)
        ):
            grad_filters.append(
                np.einsum("tf,tfwd->fwd", grad_pooled[:, width_index], vector)
            )
            np.add.at(
                grad_embeddings,
                window,
                np.einsum("tf,fwd->tfwd", grad_pooled[:, width_index], filters)[
                    :, :, :, None
                ],
            )
        grad_embeddings[-1] = 0
        grad_weights = np.einsum("t,tkf->kf", grad_logits, features)
        return [
            grad_embeddings,
            *grad_filters,
            grad_pooled.sum(axis=0),
            grad_weights,
            grad_logits.sum(keepdims=True),
        ]

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameter arrays."""
        return [self.embeddings, *self.filters, self.offsets, self.weights, self.bias]

    def _responses(self, embedding_ids: np.ndarray) -> list[np.ndarray]:
        """Return the feature maps for each width: every filter's output for the window starting at each word."""
        vectors = self.embeddings.take(
            embedding_ids[:, 0], axis=0
        ) + self.embeddings.take(embedding_ids[:, 1], axis=0)
        num_windows = len(embedding_ids) - _PADDING
        return [
            sum(
                filters[:, shift] @ vectors[shift : shift + num_windows].T
                for shift in range(filters.shape[1])
            )
            for filters in self.filters
        ]

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = (
            np.einsum("tkf,kf->t", features.astype(np.float64), self.weights)
            + self.bias
        )
        return np.exp(-np.logaddexp(0, -logits))


def train(
    hashed_texts: Sequence[np.ndarray],
    labels: np.ndarray,
    epochs: int = 8,
    seed: int = 0,
) -> ConvNet:
    """Train a classifier with Adagrad on texts hashed by :func:`hash_words`."""
    rng = np.random.default_rng(seed)
    model = _init_model(*_compute_hash_evidence(hashed_texts, labels), rng)
    examples = [model.rows(hashes) for hashes in hashed_texts]
    accumulators = [np.full_like(parameter, 0.01) for parameter in model.parameters]
    for _ in range(epochs):
        shuffled_indices = rng.permutation(len(examples))
        for start in range(0, len(shuffled_indices), _BATCH_SIZE):
            batch = shuffled_indices[start : start + _BATCH_SIZE]
            embedding_ids = np.concatenate([examples[index] for index in batch])
            embedding_ids[rng.random(len(embedding_ids)) < _WORD_DROPOUT] = -1
            gradients = model.gradients(
                embedding_ids,
                lengths_to_offsets([len(examples[index]) for index in batch]),
                labels[batch],
            )
            for parameter, gradient, accumulator in zip(
                model.parameters, gradients, accumulators
            ):
                accumulator += gradient * gradient
                parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _init_model(
    hashes: np.ndarray, evidence: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    embeddings = sample_normal(0.03, len(hashes) + 1, DIMENSIONS)
    filters = [
        sample_normal(0.3, FILTERS_PER_WIDTH, width, DIMENSIONS) for width in WIDTHS
    ]
    weights = sample_normal(0.3, len(WIDTHS), FILTERS_PER_WIDTH)
    # Gradients reach only one window per filter, so on their own they rarely find the few discriminative
    # words in a long text. Initialize one dimension from word counts, and one filter to read it.
    embeddings[:-1, 0], embeddings[-1] = evidence, 0
    filters[0][0, 0], weights[0, 0] = 2 * np.eye(DIMENSIONS)[0], 2
    return ConvNet(
        pd.Index(hashes),
        embeddings,
        filters,
        np.zeros_like(weights),
        weights,
        np.array([-2], np.float32),
    )


def _compute_hash_evidence(
    hashed_texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary hashes and a score from 0 to 1 for how strongly each indicates label 1.

    An indicative word is assumed to have 90% of its occurrences in that class; repeats within a text are down-weighted.
    Some words look indicative by chance, so only very high odds score in full, and modest odds score near zero.
    """
    empty_text = np.empty(0, np.uint64)
    doc_hashes, term_counts = zip(
        *(
            np.unique(hashes, return_counts=True)
            for hashes in [empty_text, *hashed_texts]
        )
    )
    hashes, inverse, doc_frequencies = np.unique(
        np.concatenate(doc_hashes), return_inverse=True, return_counts=True
    )
    weights = 1 + np.log(np.concatenate(term_counts))
    is_positive = np.repeat([0, *labels], list(map(len, doc_hashes)))
    positive_counts = np.bincount(inverse, weights * is_positive)
    negative_counts = np.bincount(inverse, weights * (1 - is_positive))
    base_rate = (positive_counts.sum() + 1) / (weights.sum() + 2)
    log_odds = positive_counts * np.log(0.9 / base_rate) + negative_counts * np.log(
        0.1 / (1 - base_rate)
    )
    in_vocab = doc_frequencies >= _MIN_DOC_FREQUENCY
    return (
        hashes[in_vocab],
        np.clip(log_odds[in_vocab] / np.log(_CONFIDENT_ODDS), 0, 1) ** 2,
    )


def _pad_sequences(
    embedding_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with the zero embedding, so that no window spans two texts and every text has a window."""
    padded_offsets = text_offsets + _PADDING * np.arange(len(text_offsets))
    padded_ids = np.full((padded_offsets[-1] + _PADDING, 2), -1, np.int32)
    padded_ids[
        np.arange(len(embedding_ids)) + _PADDING * (segment_ids(text_offsets) + 1)
    ] = embedding_ids
    return padded_ids, padded_offsets
