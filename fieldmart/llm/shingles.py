"""Build word shingle sets for documents and find those that cannot have a near duplicate."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from xxhash import xxh3_128_digest

from fieldmart.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    list_sums,
    find_runs,
)
from fieldmart.llm.batches import Batches, BatchResults, map_batches, map_groups
from fieldmart.llm.words import split_lowercase_words, ngram_hashes
from fieldmart.runtime import get_shuffle_partitions

# Bytes of input text per bucket. This much text yields at most four million shingles.
_TEXT_BYTES_PER_BUCKET = 8 << 20


def build_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the distinct shingle hashes, their count and their digest for each ``key``."""

    def compute_shingles(batches: Batches) -> BatchResults:
        for batch in batches:
            shingles, sizes = _distinct_shingles(batch["text"], shingle_size)
            shingle_sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
            yield {
                "key": batch["key"],
                "size": sizes,
                "digest": [
                    xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                ],
                "shingles": to_list_array(shingles.view(np.int64), sizes),
            }

    schema = "key long, size long, digest binary, shingles array<long>"
    return map_batches(texts, compute_shingles, schema)


def find_unlinkable_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``key`` and ``size`` of sets whose fraction of shared shingles is below ``threshold``.

    A shingle is shared if any other set contains it. Most documents fall below the threshold.
    Every shingle in the corpus is checked, so the shuffle packs many truncated hashes into each
    row. This is safe because a hash collision can only make a shingle appear shared.
    """
    text_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = text_bytes // _TEXT_BYTES_PER_BUCKET + 1
    num_partitions = min(num_buckets, get_shuffle_partitions(texts.sparkSession))

    def bucket_shingles(batches: Batches) -> BatchResults:
        for batch in batches:
            shingles, sizes = _distinct_shingles(batch["text"], shingle_size)
            owners = np.repeat(
                np.column_stack([batch["key"].to_numpy(), sizes]), sizes, axis=0
            )
            # A shingle that repeats within the batch is emitted only once, with its owner zeroed.
            first_idx, counts = _first_indices_and_counts(shingles)
            shingles = shingles[first_idx]
            owners = owners[first_idx] * (counts == 1)[:, None]
            yield _pack_buckets(
                (shingles >> 32) % num_buckets, shingles.astype(np.uint32), owners
            )

    def count_unique_shingles(batches: Batches) -> BatchResults:
        for shingles, owners in _unpack_buckets(batches):
            first_idx, counts = _first_indices_and_counts(shingles)
            sole_owners = owners[first_idx[counts == 1]]
            sole_owners = sole_owners[sole_owners[:, 1] > 0]
            first_idx, unique_counts = _first_indices_and_counts(sole_owners[:, 0])
            yield _pack_buckets(
                _scatter(sole_owners[first_idx, 0]) % num_buckets,
                unique_counts,
                sole_owners[first_idx],
            )

    def filter_below_threshold(batches: Batches) -> BatchResults:
        for unique_counts, owners in _unpack_buckets(batches):
            order = np.argsort(owners[:, 0])
            first_idx, counts = find_runs(owners[order, 0])
            keys, sizes = owners[order[first_idx]].T
            shared_counts = sizes - list_sums(unique_counts[order], counts)
            below_threshold = (
                shared_counts * threshold.denominator < sizes * threshold.numerator
            )
            yield {"key": keys[below_threshold], "size": sizes[below_threshold]}

    packed_schema = "bucket long, values binary, holders binary"
    bucketed = map_batches(texts, bucket_shingles, packed_schema)
    partial_counts = map_groups(
        bucketed, "bucket", count_unique_shingles, packed_schema, num_partitions
    )
    return map_groups(
        partial_counts,
        "bucket",
        filter_below_threshold,
        "key long, size long",
        num_partitions,
    )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    words = split_lowercase_words(texts)
    shingles, counts = ngram_hashes(words.hashes(), words.sizes, shingle_size)
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], list_sums(is_first, counts)


def _first_indices_and_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the occurrence count of each distinct value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return find_runs(np.maximum.accumulate(codes))[0], np.bincount(codes)


def _scatter(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * HASH_MULTIPLIER) >> 32


def _pack_buckets(buckets: np.ndarray, values: np.ndarray, owners: np.ndarray) -> dict:
    """Pack 32-bit values and their owners (source set key and size) into one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(buckets[order])
    return {
        "bucket": buckets[order[starts]].astype(np.int64),
        "values": to_binary_array(
            values[order].astype(np.uint32), sizes_to_offsets(counts)
        ),
        "holders": to_binary_array(
            owners.take(order, axis=0).ravel(), 2 * sizes_to_offsets(counts)
        ),
    }


def _unpack_buckets(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the values and owners of each bucket."""
    for batch in batches:
        for start, count in zip(*find_runs(batch["bucket"].to_numpy())):
            rows = batch.slice(start, count)
            values = flatten_bytes(rows["values"])[0]
            owners = flatten_bytes(rows["holders"])[0]
            yield values.view(np.uint32), owners.view(np.int64).reshape(-1, 2)
