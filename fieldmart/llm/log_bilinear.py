"""A log-bilinear language model over a fixed symbol vocabulary, with a two-symbol context.

Each context embedding is multiplied by its position's matrix, and the results are summed to give a
predicted embedding. A symbol's score is the dot product of its embedding with that prediction, plus
its bias (Mnih and Hinton, "Three New Graphical Models for Statistical Language Modelling", 2007).
Training follows Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic
Language Models" (2012).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldmart.llm.arrays import logistic

CONTEXT_SIZE = 2

_NOISE_SAMPLES = 16
_TRAIN_BATCH_SIZE = 1024
_INFERENCE_BATCH_SIZE = 8192
_LEARNING_RATE = 0.1


class Weights(NamedTuple):
    """Model parameters. ``biases`` are relative to the log of the noise distribution."""

    vectors: np.ndarray
    positions: np.ndarray
    biases: np.ndarray

    def flatten(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, values: np.ndarray) -> Weights:
        """Return new weights with the same shapes from a flat array in :meth:`flatten` order."""
        params = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self[:-1]])
        )
        return Weights(*(new.reshape(old.shape) for new, old in zip(params, self)))


def init_weights(vocab_size: int, embedding_dim: int, seed: int) -> Weights:
    embeddings = np.random.default_rng(seed).normal(0, 0.1, (vocab_size, embedding_dim))
    projection = np.vstack([np.eye(embedding_dim) / CONTEXT_SIZE] * CONTEXT_SIZE)
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embeddings, projection, np.zeros(vocab_size))
        )
    )


class NceTrainer:
    """Trains a copy of the given weights with noise-contrastive estimation (NCE) and AdaGrad."""

    def __init__(
        self, weights: Weights, noise: np.ndarray, rng: np.random.Generator
    ) -> None:
        self.weights = weights.with_values(weights.flatten())
        self._squares = [np.full_like(param, 1.0) for param in weights]
        self._noise, self._random = noise, rng

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training pass over the tokens in shuffled mini-batches."""
        order = self._random.permutation(len(targets))
        batches = np.array_split(order, -(-len(order) // _TRAIN_BATCH_SIZE))
        noise_samples = self._random.choice(
            len(self._noise), (len(batches), _NOISE_SAMPLES), p=self._noise
        )
        for batch, negatives in zip(batches, noise_samples):
            grads = nce_gradients(
                self.weights, contexts[batch], targets[batch], negatives
            )
            for param, grad, sum_squares in zip(self.weights, grads, self._squares):
                sum_squares += grad * grad
                param -= _LEARNING_RATE * grad / np.sqrt(sum_squares)


def nce_gradients(
    weights: Weights, contexts: np.ndarray, targets: np.ndarray, negatives: np.ndarray
) -> Weights:
    """Compute the NCE loss gradients, given ``negatives`` sampled from the noise distribution."""
    embeddings, projection, biases = weights
    context_vectors = embeddings.take(contexts, axis=0).reshape(len(targets), -1)
    predicted = context_vectors @ projection
    target_vectors = embeddings.take(targets, axis=0)
    offsets = biases - float(np.log(len(negatives)))
    target_errors = (
        logistic(np.einsum("ij,ij->i", predicted, target_vectors) + offsets[targets])
        - 1
    )
    negative_errors = logistic(predicted @ embeddings[negatives].T + offsets[negatives])

    d_predicted = (
        target_errors[:, None] * target_vectors
        + negative_errors @ embeddings[negatives]
    )
    d_embeddings = np.zeros_like(embeddings)
    d_biases = np.zeros_like(biases)
    _scatter_add(d_embeddings, contexts.ravel(), d_predicted @ projection.T)
    _scatter_add(d_embeddings, targets, target_errors[:, None] * predicted)
    _scatter_add(d_embeddings, negatives, negative_errors.T @ predicted)
    np.add.at(d_biases, targets, target_errors)
    np.add.at(d_biases, negatives, negative_errors.sum(axis=0))
    return Weights(d_embeddings, context_vectors.T @ d_predicted, d_biases)


def log_normalisers(weights: Weights, noise: np.ndarray) -> np.ndarray:
    """Compute the exact log of the softmax denominator for every possible context.

    The exponential of a score is a product of one factor per context symbol, so the sums over the
    vocabulary for all context pairs reduce to a single matrix multiplication.
    """
    embeddings, projection, biases = (param.astype(np.float64) for param in weights)
    first_factors, second_factors = (
        np.exp(embeddings @ matrix @ embeddings.T)
        for matrix in np.split(projection, CONTEXT_SIZE)
    )
    first_factors *= noise * np.exp(biases)
    sums = first_factors @ second_factors.T
    return np.log(sums, out=sums).astype(np.float32)


def log_probabilities(
    weights: Weights,
    noise: np.ndarray,
    normalisers: np.ndarray,
    contexts: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the natural log probability of each target given its context."""
    embeddings, projection, biases = weights
    scores = (np.log(noise) + biases)[targets] - normalisers[tuple(contexts.T)]
    for batch_start in range(0, len(targets), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        predicted = (
            embeddings.take(contexts[batch], axis=0).reshape(-1, len(projection))
            @ projection
        )
        scores[batch] += np.einsum(
            "ij,ij->i", predicted, embeddings.take(targets[batch], axis=0)
        )
    return scores


def _scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add values in place to the given rows, which may repeat. Flat indexing is much faster than 2-D."""
    flat_indices = (
        np.arange(matrix.size).reshape(matrix.shape).take(row_indices, axis=0)
    )
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
