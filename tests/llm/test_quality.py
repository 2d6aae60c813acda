import math

import numpy as np
import pytest

from fieldmart.llm.quality import FtrlSettings, fit_quality_model, score_quality
from tests.llm.support import (
    collect_and_verify_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def example(number):
    """Return a synthetic (doc_id, text) row, corrupted in one of three ways for odd IDs."""
    text = generate_text(20 + number % 50, number)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"w{number} " * 40,
    ]
    return number, corrupted_texts[number % 3] if number % 2 else text


def test_ftrl_update_matches_published_formula():
    ftrl = FtrlSettings(alpha=0.5, beta=1, l1=0.2, l2=0.1)
    state = np.zeros((2, 1))
    z = n = 0
    for value, label in [(0.1, 1), (1, 1), (2, 1), (1, 0)]:
        weight = (
            0
            if abs(z) <= 0.2
            else (math.copysign(0.2, z) - z) / ((1 + n**0.5) / 0.5 + 0.1)
        )
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        z = z + gradient - ((n + gradient**2) ** 0.5 - n**0.5) / 0.5 * weight
        n = n + gradient**2
        ftrl.update(state, np.array([0]), np.array([value]), label)
        assert state[:, 0] == pytest.approx([z, n])


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rows = [*map(example, range(300)), *make_edge_case_rows()]
    labels = [(n, 1 - n % 2) for n in range(200)]
    labels += [(None, 1), (0, None), (1, 1), (5000, 0), (900, 7)]
    model = fit_quality_model(documents(spark, rows), make_labels(spark, labels))
    scored_rows = collect_and_verify_rows(
        score_quality(documents(spark, rows), model), rows
    )

    assert all(0 <= row.score <= 1 for row in scored_rows)
    held_out = (row for row in scored_rows if row.doc_id in range(200, 300))
    assert all((row.score < 0.5) == row.doc_id % 2 for row in held_out)
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, map(example, range(100)))
    labels_df = make_labels(spark, ((n, 1 - n % 2) for n in range(100)))
    single_partition_model, multi_partition_model = (
        fit_quality_model(
            docs_df.repartition(num_partitions),
            labels_df.repartition(num_partitions),
            1,
            epochs=1,
        )
        for num_partitions in (1, 5)
    )
    assert 0 < len(single_partition_model.slots) < 4 * 70
    assert all(map(np.array_equal, single_partition_model, multi_partition_model))


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), make_labels(spark, []))
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []
