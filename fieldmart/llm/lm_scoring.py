"""Document scoring with a log-bilinear language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The
network predicts a token's *symbol* (word class): the most frequent words each have their own, and
the rest are bucketed by suffix hash. Within a symbol, word probabilities use add-one smoothing,
with one pseudocount reserved for out-of-vocabulary words.

The full word counts grow with the corpus, so they stay in a table. Only the most frequent words
are broadcast; the rest are looked up with a join, which therefore has no hot keys.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
)

from fieldmart.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    list_sums,
    concat_ranges,
)
from fieldmart.llm.batches import Batches, BatchResults, map_batches, numbers
from fieldmart.llm.corpus import KeyedDocuments, staging, sanitize_text
from fieldmart.llm.log_bilinear import (
    CONTEXT_SIZE,
    NceTrainer,
    Weights,
    log_normalisers,
    log_probabilities,
    init_weights,
)
from fieldmart.llm.words import (
    EncodedWords,
    split_lowercase_words,
    most_frequent_words,
    word_counts,
)
from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table, ensure_parallelism

# End-of-sequence symbol, also used to pad the context at the start of a text.
_EOS_SYMBOL = 0
_SUFFIX_BUCKETS = 1024
_SUFFIX_BYTES = 3

# Documents are hashed into 64 buckets, and each training phase uses a range of them.
_TRAINING_PHASES = ((0, 1), (1, 8), (8, 64))


class LogBilinearModel(NamedTuple):
    """A fitted model. ``shares`` holds the sum of add-one smoothed word counts per symbol."""

    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    listed: pa.Table
    shortlist: list[str]
    shares: np.ndarray
    noise: np.ndarray
    weights: Weights


def fit_log_bilinear(
    docs: DataFrame,
    shortlist: int = 1536,
    embedding_dim: int = 16,
    broadcast_words: int = 250_000,
    seed: int = 0,
) -> LogBilinearModel:
    """Count all tokens in ``docs`` and train the network on them for one epoch.

    Tasks train in parallel and their weights are averaged. Two short warm-up phases run first, so
    all tasks start the main phase from partly trained embeddings. The weights therefore depend
    slightly on the partitioning; the counts do not. With no documents, the symbol distribution is
    roughly uniform. ``broadcast_words`` limits the size of the broadcast vocabulary and does not
    affect any score.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with staging(docs.sparkSession) as persist:
        counts = persist(word_counts(ensure_parallelism(texts)))
    top_words = most_frequent_words(counts, max(broadcast_words, shortlist))
    shortlist_words = top_words["word"][:shortlist].to_pylist()

    token_counts, distinct_counts = _symbol_totals(counts, shortlist_words)
    token_counts[_EOS_SYMBOL] = texts.count()
    distinct_counts[_EOS_SYMBOL] = min(token_counts[_EOS_SYMBOL], 1)
    smoothed_counts = token_counts + distinct_counts
    smoothed_counts[1 : 1 + _SUFFIX_BUCKETS] += 1
    smoothed_counts[_EOS_SYMBOL] = token_counts[_EOS_SYMBOL] + 1
    noise = (token_counts + 1) / (token_counts + 1).sum()

    weights = init_weights(len(noise), embedding_dim, seed)
    bucket = pmod(xxhash64("doc_id", lit(seed)), lit(_TRAINING_PHASES[-1][1]))
    for start, stop in _TRAINING_PHASES:
        weights = _train_and_average(
            texts.filter(bucket.between(start, stop - 1)),
            shortlist_words,
            weights,
            noise,
            seed,
        )
    totals = (
        int(token_counts[_EOS_SYMBOL]),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )
    return LogBilinearModel(
        counts, *totals, top_words, shortlist_words, smoothed_counts, noise, weights
    )


def score_documents(docs: DataFrame, model: LogBilinearModel) -> DataFrame:
    """Add ``score``, the log10 probability of the text under the model.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under an add-one unigram model. A null or empty text is a single EOS token.
    """
    sc = docs.sparkSession.sparkContext
    weights = model.weights
    noise = model.noise
    log_symbol_totals = np.log(model.shares)
    shortlist = model.shortlist
    top_words = sc.broadcast(model.listed)
    normalisers = sc.broadcast(log_normalisers(weights, noise))

    def score_symbols(batches: Batches) -> BatchResults:
        frequent_words = top_words.value["word"].combine_chunks()
        log_counts = np.log10(np.append(top_words.value["count"], 0) + 1)
        for batch in batches:
            words = split_lowercase_words(batch["text"])
            contexts, targets = _build_context_target_pairs(words, shortlist)
            scores = log_probabilities(
                weights, noise, normalisers.value, contexts, targets
            )
            ranks = pc.index_in(words.distinct, frequent_words).fill_null(
                len(frequent_words)
            )
            ranks = ranks.to_numpy()[words.numbers]
            is_rare = ranks == len(frequent_words)
            rare_words = words.distinct.take(words.numbers[is_rare])
            yield {
                "key": batch["key"],
                "n_words": words.sizes,
                "log_symbols": list_sums(
                    scores - log_symbol_totals[targets], words.sizes + 1
                ),
                "log_counts": list_sums(log_counts[ranks], words.sizes),
                "rare": to_list_array(rare_words, list_sums(is_rare, words.sizes)),
            }

    keyed = KeyedDocuments(docs)
    schema = "key long, n_words long, log_symbols double, log_counts double, rare array<string>"
    with staging(docs.sparkSession) as persist:
        scored = materialize_table(
            map_batches(ensure_parallelism(keyed.texts()), score_symbols, schema)
        )
        rare_words = scored.select("key", explode("rare").alias("word"))
        rare_by_doc = lookup_join(
            rare_words, model.word_counts, "word", deal_by="key"
        ).groupBy("key")
        rare_totals = rare_by_doc.agg(
            count_if(col("count").isNull()).alias("unknown"),
            F.sum(log10(col("count") + 1)).alias("log_rare_counts"),
        )
        n_tokens = col("n_words") + 1
        log_eos_count = math.log10(model.documents + 1)
        log_counts = col("log_counts") + col("log_rare_counts") + log_eos_count
        smoothed_total = model.tokens + model.distinct_tokens + 1
        totals = scored.drop("rare").join(rare_totals, "key", "left").fillna(0)
        results = totals.select(
            "key",
            n_tokens.alias("n_tokens"),
            (col("n_words") - col("unknown") + min(model.documents, 1)).alias(
                "n_known"
            ),
            (log_counts - n_tokens * math.log10(smoothed_total)).alias("base_score"),
            (log_counts + col("log_symbols") / math.log(10)).alias("score"),
        )
        return keyed.with_results(persist(results))


def _symbol_totals(counts: DataFrame, shortlist: list[str]) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""

    def assign_symbols(batches: Batches) -> BatchResults:
        for batch in batches:
            yield {
                "symbol": _words_to_symbols(batch["word"], shortlist),
                "count": batch["count"],
            }

    per_word = map_batches(counts, assign_symbols, "symbol long, count long")
    totals = np.zeros((2, 1 + _SUFFIX_BUCKETS + len(shortlist)), np.int64)
    for symbol, *sums in (
        per_word.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    ):
        totals[:, symbol] = sums
    return totals


def _train_and_average(
    texts: DataFrame,
    shortlist: list[str],
    weights: Weights,
    noise: np.ndarray,
    seed: int,
) -> Weights:
    """Train on each partition independently and average the results, weighted by token count."""

    def train_partition(batches: Batches) -> BatchResults:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        trainer = NceTrainer(weights, noise, rng)
        n_tokens = 0
        for batch in batches:
            contexts, targets = _build_context_target_pairs(
                split_lowercase_words(batch["text"]), shortlist
            )
            trainer.learn(contexts, targets)
            n_tokens += len(targets)
        if n_tokens:
            values = trainer.weights.flatten().astype(np.float64)
            indices = np.arange(len(values))
            yield {
                "place": indices,
                "value": values,
                "tokens": np.full(len(values), n_tokens),
            }

    partition_weights = map_batches(
        texts, train_partition, "place long, value double, tokens long"
    )
    weighted_mean = (F.sum(col("value") * col("tokens")) / F.sum("tokens")).alias(
        "value"
    )
    averaged = (
        partition_weights.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
    )
    return (
        weights.with_values(*numbers(averaged, "value")) if len(averaged) else weights
    )


def _words_to_symbols(words: pa.Array, shortlist: list[str]) -> np.ndarray:
    ranks = pc.index_in(words, pa.array(shortlist, words.type)).fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(words)
    suffix_hash = np.zeros(len(words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffix_hash = (
            suffix_hash + data[np.maximum(offsets[1:] - i, offsets[:-1])]
        ) * HASH_MULTIPLIER
    return 1 + np.where(
        ranks < 0,
        (suffix_hash >> 32).astype(np.int64) % _SUFFIX_BUCKETS,
        _SUFFIX_BUCKETS + ranks,
    )


def _build_context_target_pairs(
    words: EncodedWords, shortlist: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return context and target symbols for each token, including EOS. Contexts never span texts."""
    offsets = sizes_to_offsets(words.sizes + CONTEXT_SIZE + 1)
    symbols = _words_to_symbols(words.distinct, shortlist)
    sequence = np.full(offsets[-1], _EOS_SYMBOL)
    sequence[concat_ranges(offsets[:-1] + CONTEXT_SIZE, words.sizes)] = symbols[
        words.numbers
    ]
    starts = concat_ranges(offsets[:-1], words.sizes + 1)
    contexts = np.column_stack(
        [sequence[starts + shift] for shift in range(CONTEXT_SIZE)]
    )
    return contexts, sequence[starts + CONTEXT_SIZE]
