"""Document language identification with a byte-level recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from fieldmart.llm.arrays import (
    flatten_bytes,
    list_sums,
    list_parent_indices,
    concat_ranges,
    find_runs,
)
from fieldmart.llm.batches import Batches, BatchResults, with_computed_columns
from fieldmart.llm.corpus import sanitize_text
from fieldmart.llm.gru import (
    PADDING,
    GruNetwork,
    label_probabilities,
    init_network,
    train,
)
from fieldmart.runtime import ensure_parallelism

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_WINDOW_BYTES = 64
_TRAIN_BATCH_SIZE = 128
_INFERENCE_BATCH_SIZE = 1024
_LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    languages: list[str]
    network: GruNetwork


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    excerpt_bytes: int = 512,
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    The network is fitted on a bounded sample: at most ``examples_per_language`` documents per
    language, selected by hash, each contributing up to ``excerpt_bytes`` from a pseudorandom
    offset. Rows with a null ``lang`` or no letters are ignored; if no rows remain, the model has
    no languages. Raises ``ValueError`` if there are more than 256 languages.

    ``hidden_size`` is the hidden state size per direction. The default suits a handful of
    languages, and inference time grows roughly in proportion to it.
    """
    sample = _sample_excerpts(docs, examples_per_language, excerpt_bytes, seed)
    encoded_labels = sample["lang"].combine_chunks().dictionary_encode()
    languages = encoded_labels.dictionary.to_pylist()
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, len(languages), rng)
    if languages:
        excerpts = sample["excerpt"].combine_chunks()
        batches = _iter_training_batches(
            excerpts, encoded_labels.indices.to_numpy(), rng
        )
        train(network, batches, np.linspace(0.03, 0.001, steps).tolist())
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language, ``lang_pred``, and its probability, ``score``.

    The full text is split into windows, and the network classifies every byte. A language's
    probability is averaged over all bytes, which approximates its share of a mixed-language text.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages.
    """

    def predict_languages(batches: Batches) -> BatchResults:
        labels = pa.array([UNDETERMINED, *model.languages])
        for batch in batches:
            probs = np.zeros((len(batch), len(labels)))
            if model.languages:
                probs[:, 1:] = _pooled_probabilities(model.network, batch["text"])
            predictions = probs.argmax(axis=1)
            yield {
                "lang_pred": labels.take(predictions),
                "score": probs.max(axis=1).clip(0, 1),
            }

    text = when(sanitize_text().rlike(_LETTER_PATTERN), sanitize_text()).otherwise("")
    return with_computed_columns(
        ensure_parallelism(docs),
        predict_languages,
        "lang_pred string, score double",
        text=text,
    )


def _sample_excerpts(
    docs: DataFrame, per_language: int, excerpt_bytes: int, seed: int
) -> pa.Table:
    """Return a training sample stratified by language, in an order independent of partitioning."""
    valid_docs = docs.filter(
        col("lang").isNotNull() & sanitize_text().rlike(_LETTER_PATTERN)
    )
    labelled = valid_docs.select(
        col("lang").cast("string"),
        sanitize_text().cast("binary").alias("text"),
        shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 1).alias("draw"),
    )
    lang_counts = labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")

    # Downsample each language to a few times its quota first to keep the window sort small.
    strides = [
        (lang, max(count // (2 * per_language), 1)) for lang, count in lang_counts
    ]
    stride_table = docs.sparkSession.createDataFrame(
        strides, "lang string, stride long"
    )
    num_starts = greatest(length("text") - excerpt_bytes + 1, lit(1))
    excerpt = substring("text", pmod(F.hash("draw"), num_starts) + 1, excerpt_bytes)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        labelled.join(broadcast(stride_table), "lang")
        .filter(col("draw") <= expr(f"{2**63 - 1} div stride"))
        .select("lang", "draw", excerpt.alias("excerpt"))
        .withColumn("place", rank)
        .filter(col("place") <= per_language)
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling languages uniformly and including some short windows."""
    data, offsets = flatten_bytes(excerpts)
    label_starts, counts = find_runs(labels)
    while True:
        lang_ids = rng.integers(len(counts), size=_TRAIN_BATCH_SIZE)
        indices = label_starts[lang_ids] + rng.integers(counts[lang_ids])
        excerpt_sizes = offsets[indices + 1] - offsets[indices]
        target_sizes = rng.integers(1, 4 * _WINDOW_BYTES, _TRAIN_BATCH_SIZE).clip(
            max=_WINDOW_BYTES
        )
        sizes = np.minimum(target_sizes, excerpt_sizes)
        yield _build_padded_windows(
            data, offsets[indices] + rng.integers(excerpt_sizes - sizes + 1), sizes
        ), lang_ids


def _pooled_probabilities(network: GruNetwork, texts: pa.Array) -> np.ndarray:
    """Return each text's label probabilities averaged over its bytes, or 0 for an empty text."""
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
    text_indices = list_parent_indices(window_counts)
    starts = offsets[text_indices] + _WINDOW_BYTES * concat_ranges(0, window_counts)
    sizes = offsets[text_indices + 1] - starts
    window_sums = np.zeros((len(starts), network.to_labels.shape[1]))
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        token_ids = _build_padded_windows(data, starts[batch], sizes[batch])
        window_sums[batch] = label_probabilities(network, token_ids).sum(axis=0).T
    return (
        list_sums(window_sums, window_counts) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    positions = np.arange(_WINDOW_BYTES)[:, None]
    token_ids = data.take(starts + positions, mode="clip").astype(np.intp)
    return np.where(positions < sizes, token_ids, PADDING)
