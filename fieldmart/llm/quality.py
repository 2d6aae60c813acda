"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), for the proximal
follow-the-regularised-leader update. Its L1 penalty leaves most weights at exactly zero.

The features are unigrams and bigrams of words and of *word shapes*. A shape encodes how a word
begins and ends and whether it repeats earlier text, so it generalises to unseen words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fieldmart.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    flatten_bytes,
    list_sums,
    logistic,
    list_parent_indices,
    iter_chunk_slices,
    find_runs,
)
from fieldmart.llm.batches import (
    Batches,
    BatchResults,
    map_batches,
    numbers,
    with_computed_columns,
)
from fieldmart.llm.corpus import staging, sanitize_text
from fieldmart.llm.words import EncodedWords, ngram_hashes, split_words
from fieldmart.runtime import materialize_table, ensure_parallelism

_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS

# Feature slot reserved for the intercept. Its value is 1 in every document.
_INTERCEPT_SLOT = 0

_TEXT_BYTES_PER_CHUNK = 1 << 19
_EXAMPLES_PER_LEARNER = 10_000

# Character class of each byte: 0 = symbol, 1 = digit, 2 = uppercase, 3 = lowercase or non-ASCII.
_BYTE_CLASSES = np.repeat(
    [0, 1, 0, 2, 0, 3, 0, 3], np.diff([0, 48, 58, 65, 91, 97, 123, 128, 256])
)


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters: learning rate terms ``alpha`` and ``beta``, and L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (z and n per slot) from one document. ``slots`` must be distinct."""
        z, n = state[:, slots]
        weights = self.weights(z, n)
        gradient = (logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, slots] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


class QualityModel(NamedTuple):
    """Sparse model holding the nonzero weights (at most 2**20) and their feature slots."""

    slots: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    epochs: int = 3,
    ftrl: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Fit a text classifier on ``docs`` to predict ``quality`` in ``labels``, joined on ``doc_id``.

    Training uses the full text of at most ``max_examples`` labelled ids, sampled by hash. Labels
    other than 0 and 1, null ids and ids without a document are ignored. If an id has several
    labels, the lowest is used. Learners train in parallel on partitions of the sample, and their
    states are averaged after each epoch. With no examples, every score is 0.5.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    state = np.zeros((2, _SLOTS))
    with staging(docs.sparkSession):
        # Downsample to about twice the limit first, so each task need not send a full top-N.
        stride = max(deduplicated.count() // (2 * max_examples), 1)
        selected = (
            deduplicated.filter(id_hash % stride == 0)
            .orderBy(id_hash)
            .limit(max_examples)
        )
        sample = materialize_table(selected)
        n_learners = max(-(-sample.count() // _EXAMPLES_PER_LEARNER), 1)
        texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        examples = materialize_table(
            texts.select("doc_id", "label", sanitize_text().alias("text"))
        )
        partitioned = examples.repartitionById(n_learners, F.hash("doc_id"))
        for _ in range(epochs):
            state = _train_epoch(
                partitioned.sortWithinPartitions(id_hash, "text"),
                state,
                n_learners,
                ftrl,
            )
    weights = ftrl.weights(*state)
    return QualityModel(np.flatnonzero(weights), weights[weights != 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Null or empty text uses only the intercept."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Batches) -> BatchResults:
        weights = np.bincount(*broadcast_model.value, minlength=_SLOTS)
        for batch in batches:
            for chunk in _split_batch(batch):
                slots, values, sizes = _extract_features(chunk["text"])
                yield {"score": logistic(list_sums(weights[slots] * values, sizes))}

    return with_computed_columns(
        ensure_parallelism(docs), score_batches, "score double", text=sanitize_text()
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, n_learners: int, ftrl: FtrlSettings
) -> np.ndarray:
    """Train one learner per partition and return the state updated by their mean delta."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Batches) -> BatchResults:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for chunk in _split_batch(batch):
                slots, values, sizes = _extract_features(chunk["text"])
                offsets = sizes_to_offsets(sizes)
                for start, end, label in zip(
                    offsets, offsets[1:], chunk["label"].to_pylist()
                ):
                    ftrl.update(local_state, slots[start:end], values[start:end], label)
        z, n = local_state - broadcast_state.value
        yield {"slot": np.flatnonzero(n), "z": z[n != 0], "n": n[n != 0]}

    deltas = map_batches(examples, train_partition, "slot long, z double, n double")
    summed = (
        deltas.groupBy("slot")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    slots, *total_delta = numbers(summed, "slot", "z", "n")
    new_state = state.copy()
    new_state[:, slots] += np.array(total_delta) / n_learners
    return new_state


def _split_batch(batch: pa.RecordBatch) -> Batches:
    _, offsets = flatten_bytes(batch["text"])
    return (
        batch[chunk]
        for chunk in iter_chunk_slices(np.diff(offsets), _TEXT_BYTES_PER_CHUNK)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct feature slots, their values and the slot count per text.

    A value is the square root of the n-gram's relative frequency, which normalises for text length.
    """
    words = split_words(texts)
    hashes = words.hashes()
    keys = [np.arange(len(texts)) << _SLOT_BITS | _INTERCEPT_SLOT]
    for tokens in (hashes, _shape_hashes(words, hashes)):
        for n in (1, 2):
            ngrams, counts = ngram_hashes(tokens, words.sizes, n)
            slots = np.maximum(
                (ngrams * HASH_MULTIPLIER) >> (64 - _SLOT_BITS), _INTERCEPT_SLOT + 1
            )
            keys.append(
                list_parent_indices(counts) << _SLOT_BITS | slots.view(np.int64)
            )
    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(sorted_keys)
    text_indices = sorted_keys[starts] >> _SLOT_BITS
    slots = sorted_keys[starts] & (_SLOTS - 1)
    values = np.where(
        slots == _INTERCEPT_SLOT,
        1,
        np.sqrt(counts / np.maximum(words.sizes, 1)[text_indices]),
    )
    return slots, values, np.bincount(text_indices)


def _shape_hashes(words: EncodedWords, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's length bucket, leading and trailing byte classes, and repetition flag."""
    data, offsets = flatten_bytes(words.distinct)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.minimum(np.diff(offsets) // 4, 3)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = 4 * shapes + _BYTE_CLASSES[data[position]]

    # A word is a repeat if the trigram ending at it occurred earlier in the same text.
    text_indices = list_parent_indices(words.sizes)
    trigrams = hashes + text_indices.astype(np.uint64)
    for lag in (1, 2):
        trigrams = trigrams * HASH_MULTIPLIER
        trigrams[lag:] += hashes[:-lag] * (text_indices[lag:] == text_indices[:-lag])
    trigram_ids = pa.array(trigrams).dictionary_encode().indices.to_numpy()
    is_repeat = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0
    return (2 * shapes[words.numbers] + is_repeat + 1).astype(
        np.uint64
    ) * HASH_MULTIPLIER
