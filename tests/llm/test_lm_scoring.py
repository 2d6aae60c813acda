import math
from collections import Counter

import numpy as np
import pytest

from fieldmart.llm import log_bilinear
from fieldmart.llm.lm_scoring import fit_log_bilinear, score_documents
from tests.llm.support import (
    collect_and_verify_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return log_bilinear.Weights(
        *(rng.normal(0, 0.6, shape) for shape in ((7, 3), (6, 3), 7))
    )


def compute_logits(weights, context):
    embeddings, position_weights, biases = weights
    return embeddings @ (embeddings[context].ravel() @ position_weights) + biases


def test_probabilities_match_full_softmax(weights):
    noise_probs = np.arange(1, 8) / 28
    normalisers = log_bilinear.log_normalisers(weights, noise_probs)
    for context in ([0, 0], [2, 5], [5, 2]):
        contexts = np.array([context] * 7)
        targets = np.arange(7)
        log_probs = log_bilinear.log_probabilities(
            weights, noise_probs, normalisers, contexts, targets
        )
        expected = noise_probs * np.exp(compute_logits(weights, context))
        np.testing.assert_allclose(
            np.exp(log_probs), expected / expected.sum(), rtol=1e-5
        )


def test_nce_gradients_match_finite_differences(weights):
    contexts = np.array([[0, 1], [1, 1], [3, 2]])
    targets = np.array([1, 4, 4])
    noise_samples = [4, 2, 2]

    def compute_loss():
        logits = np.array(
            [compute_logits(weights, context) for context in contexts]
        ) - np.log(3)
        return np.logaddexp(
            0, np.append(-logits[range(3), targets], logits[:, noise_samples])
        ).sum()

    gradients = log_bilinear.nce_gradients(
        weights, contexts, targets, np.array(noise_samples)
    )
    for param, gradient in zip(weights, gradients):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-6


def test_counts_are_exact_for_broadcast_and_joined_words_on_edge_case_rows(
    spark, as_if_large
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(40, n, "bb").title()) for n in range(20)),
    ]
    training_rows = rows[:-8]
    model = fit_log_bilinear(
        documents(spark, training_rows), shortlist=20, broadcast_words=50
    )
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for row in collect_and_verify_rows(
        score_documents(documents(spark, rows), model), rows
    ):
        token_counts = [counts[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -12 * row.n_tokens < row.score < 0


def test_model_learns_word_order(spark):
    training_df = documents(
        spark, [(n, "the pump lifts the oil and " * 40) for n in range(200)]
    )
    rows = [
        (1, "the pump lifts the oil and " * 9),
        (2, "the oil lifts the pump and " * 9),
    ]
    scored_df = score_documents(
        documents(spark, rows), fit_log_bilinear(training_df.coalesce(1))
    )
    original, swapped = sorted(
        scored_df.select("doc_id", "score", "base_score").collect()
    )

    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > max(original.base_score / 2, swapped.score + 10)


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_log_bilinear(documents(spark, []))
    [row] = score_documents(documents(spark, [(1, "two words")]), model).collect()

    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
    assert score_documents(documents(spark, []), model).collect() == []
