"""Split, hash and count words delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, floor, log2, octet_length
from xxhash import xxh3_64_intdigest

from fieldmart.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    list_sizes,
    list_sums,
    concat_ranges,
)
from fieldmart.llm.batches import Batches, BatchResults, map_batches

# Longer words are excluded from vocabularies to bound their size.
_MAX_VOCAB_WORD_LENGTH = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the distinct words, and each text as a list of word indices."""

    distinct: pa.Array
    numbers: np.ndarray
    sizes: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in each text."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.numbers]


def split_words(texts: pa.Array) -> EncodedWords:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    dict_array = tokens.flatten().filter(is_word).dictionary_encode()
    return EncodedWords(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        list_sums(is_word, list_sizes(tokens)),
    )


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def ngram_hashes(
    hashes: np.ndarray, sizes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word n-gram and the number of n-grams per text.

    A non-empty text with fewer than ``n`` words yields a single n-gram of all its words.
    """
    offsets = sizes_to_offsets(sizes + n - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], sizes)] = hashes
    ngrams = padded
    for shift in range(1, n):
        ngrams = (ngrams[:-1] ^ (ngrams[:-1] >> 29)) * HASH_MULTIPLIER + padded[shift:]
    counts = np.maximum(sizes - n + 1, np.minimum(sizes, 1))
    return ngrams[concat_ranges(offsets[:-1], counts)], counts


def word_counts(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in the ``text`` column."""

    def count_words(batches: Batches) -> BatchResults:
        for batch in batches:
            words = split_lowercase_words(batch["text"])
            yield {"word": words.distinct, "count": np.bincount(words.numbers)}

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words from a materialized table of counts, most frequent first.

    A histogram estimates the count cutoff first, to avoid collecting ``limit`` words per task.
    """
    eligible_words = counts.filter(octet_length("word") <= _MAX_VOCAB_WORD_LENGTH)
    count_bin = floor(8 * log2("count"))
    min_bin, running_total = 0, 0
    for min_bin, num_words in sorted(
        eligible_words.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    ):
        running_total += num_words
        if running_total >= limit:
            break
    top_words = (
        eligible_words.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(limit)
    )
    return top_words.toArrow().combine_chunks()
