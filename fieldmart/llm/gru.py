"""A bidirectional GRU that predicts a label for every byte in a text window.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder for Statistical Machine
Translation" (2014). Arrays have shape (position, feature, window), so each time step is a few
matrix multiplications over the whole batch of windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Token ID used to right-pad windows.
PADDING = 256

_EMBEDDING_WIDTH = 12


class GruNetwork(NamedTuple):
    """GRU weights. A leading axis of size two indexes the direction (forward, backward)."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_labels: np.ndarray


class _GruStep(NamedTuple):
    position: int
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> GruNetwork:
    def sample_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return GruNetwork(
        embedding=sample_weights(PADDING + 1, _EMBEDDING_WIDTH) / 2,
        from_input=sample_weights(2, 3 * hidden_size, _EMBEDDING_WIDTH),
        from_state=sample_weights(2, 3 * hidden_size, hidden_size) / 2,
        to_labels=sample_weights(2, num_labels, hidden_size),
    )


def label_probabilities(network: GruNetwork, token_ids: np.ndarray) -> np.ndarray:
    """Return label probabilities for each position of each window, with 0 at padded positions."""
    inputs = _embed(network, token_ids)
    passes = [
        _run_direction(network, direction, inputs, token_ids) for direction in range(2)
    ]
    return _softmax_labels(network, passes, token_ids)


def compute_gradients(
    network: GruNetwork, token_ids: np.ndarray, labels: np.ndarray
) -> GruNetwork:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    inputs = _embed(network, token_ids)
    mask = token_ids != PADDING
    passes = [
        list(_run_direction(network, direction, inputs, token_ids))
        for direction in range(2)
    ]
    d_logits = _softmax_labels(network, passes, token_ids)
    d_logits[:, labels, np.arange(len(labels))] -= mask
    d_logits /= int(mask.sum())

    grads = GruNetwork(*map(np.zeros_like, network))
    d_inputs = np.zeros_like(inputs)
    for direction, steps in enumerate(passes):
        d_state = np.zeros_like(steps[0].state)
        hidden_size = len(d_state)
        for t, prev_state, gates, recurrent_term, candidate, state in reversed(steps):
            update_gate = gates[:hidden_size]
            reset_gate = gates[hidden_size:]
            d_state = (d_state + network.to_labels[direction].T @ d_logits[t]) * mask[t]
            d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
            d_gates = np.vstack(
                [d_state * (prev_state - candidate), d_candidate * recurrent_term]
            )
            d_gates *= 2 * gates * (1 - gates)
            d_input_proj = np.vstack([d_gates, d_candidate])
            d_state_proj = np.vstack([d_gates, d_candidate * reset_gate])

            grads.to_labels[direction] += d_logits[t] @ state.T
            grads.from_input[direction] += d_input_proj @ inputs[t].T
            grads.from_state[direction] += d_state_proj @ prev_state.T
            d_inputs[t] += network.from_input[direction].T @ d_input_proj
            d_state = (
                d_state * update_gate + network.from_state[direction].T @ d_state_proj
            )
    for feature in range(_EMBEDDING_WIDTH):
        d_feature = d_inputs[:, feature].ravel()
        grads.embedding[:, feature] = np.bincount(
            token_ids.ravel(), d_feature, PADDING + 1
        )
    return grads


def train(
    network: GruNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update ``network`` in place with one Adam step per batch of windows and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, (token_ids, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        grads = compute_gradients(network, token_ids, labels)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            weights -= lr * m / (1 - 0.9**step) / denominator


def _embed(network: GruNetwork, token_ids: np.ndarray) -> np.ndarray:
    return network.embedding.take(token_ids, axis=0).transpose(0, 2, 1)


def _run_direction(
    network: GruNetwork, direction: int, inputs: np.ndarray, token_ids: np.ndarray
) -> Iterator[_GruStep]:
    """Yield the time steps for one direction. Padding is masked out by zeroing the hidden state."""
    input_weights = network.from_input[direction]
    state_weights = network.from_state[direction]
    hidden_size, (seq_len, batch_size) = state_weights.shape[1], token_ids.shape
    mask = (token_ids != PADDING).astype(inputs.dtype)
    state = np.zeros((hidden_size, batch_size), inputs.dtype)
    for t in reversed(range(seq_len)) if direction else range(seq_len):
        input_proj = input_weights @ inputs[t]
        state_proj = state_weights @ state
        prev_state = state
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
        gates = input_proj[: 2 * hidden_size]
        gates += state_proj[: 2 * hidden_size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        recurrent_term = state_proj[2 * hidden_size :]
        candidate = input_proj[2 * hidden_size :]
        candidate += gates[hidden_size:] * recurrent_term
        np.tanh(candidate, out=candidate)
        state = (candidate + gates[:hidden_size] * (prev_state - candidate)) * mask[t]
        yield _GruStep(t, prev_state, gates, recurrent_term, candidate, state)


def _softmax_labels(
    network: GruNetwork, passes: Iterable[Iterable[_GruStep]], token_ids: np.ndarray
) -> np.ndarray:
    seq_len, batch_size = token_ids.shape
    scores = np.zeros(
        (seq_len, network.to_labels.shape[1], batch_size), network.to_labels.dtype
    )
    for output_weights, steps in zip(network.to_labels, passes):
        for step in steps:
            scores[step.position] += output_weights @ step.state
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (token_ids != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores
