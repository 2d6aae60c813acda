import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when

from fieldmart.llm import gru
from fieldmart.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    SYLLABLES,
    collect_and_verify_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture
def network():
    initial_network = gru.init_network(3, 2, np.random.default_rng(0))
    return gru.GruNetwork(*(weights.astype(float) for weights in initial_network))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        *((n, generate_text(60, n, LANGUAGES[n % 3])) for n in range(60)),
        *make_edge_case_rows(),
    ]
    lang_col = when(
        col("doc_id").between(0, 901), lit(LANGUAGES)[pmod("doc_id", lit(3))]
    )
    return documents(spark, rows).withColumn("lang", lang_col)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, steps=60)


def test_gradients_match_finite_differences(network):
    symbols = np.array([[1, 2, 3, 1], [3, 2, gru.PADDING, gru.PADDING]]).T
    labels = np.array([0, 1])

    def compute_loss():
        probs = gru.label_probabilities(network, symbols)[:, labels, [0, 1]]
        return -np.log(probs[symbols != gru.PADDING]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        for index in list(np.ndindex(weights.shape))[:250]:
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-6


def test_network_ignores_padding_and_is_bidirectional(network):
    def predict_probs(*symbols):
        return gru.label_probabilities(network, np.array(symbols)[:, None])

    np.testing.assert_allclose(
        predict_probs(5, 6, gru.PADDING)[:2], predict_probs(5, 6)
    )
    assert not np.allclose(predict_probs(5, 6)[0], predict_probs(5, 7)[0])


def test_predicts_dominant_language_of_unseen_and_mixed_texts(spark, model):
    mixed_text = f"{generate_text(3000, 1, 'aa')[:10_000]} {generate_text(9000, 1, 'bb')[:28_000]}"
    rows = [
        *((n, generate_text(8, 100 + n, LANGUAGES[n % 3])) for n in range(60)),
        (61, mixed_text),
    ]
    for row in collect_and_verify_rows(
        identify_languages(documents(spark, rows), model), rows
    ):
        assert row.lang_pred == LANGUAGES[row.doc_id % 3]
        assert 0.7 < row.score < 0.8 if row.doc_id == 61 else row.score > 0.9


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 = 15 \N{OIL DRUM}"),
        (2, "7 \N{HIRAGANA LETTER A}"),
    ]
    for row in collect_and_verify_rows(
        identify_languages(documents(spark, rows), model), rows
    ):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0


def test_training_on_bounded_sample_is_independent_of_partitioning(training):
    model_a, model_b = (
        fit_language_model(training.repartition(num_partitions), 4, steps=2)
        for num_partitions in (1, 5)
    )
    assert model_a.languages == LANGUAGES and all(
        map(np.array_equal, model_a.network, model_b.network)
    )


def test_handles_empty_training_set_and_empty_input(spark, training, model):
    empty_model = fit_language_model(training.limit(0))
    assert (
        identify_languages(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []
