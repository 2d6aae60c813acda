"""Exact top-k search by integer inner product, with MaxScore pruning on an inverted index.

See Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). A vector is a list of
distinct ``terms`` with signed integer ``weights``, so both weighted words and quantised embeddings
can be searched. Each pair of vector shard and query block is processed in one task.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from fieldmart.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_parent_indices,
    find_runs,
)
from fieldmart.llm.batches import Batches, BatchResults, map_groups
from fieldmart.runtime import materialize_table, get_shuffle_partitions

# The inner product of two vectors with squared norms below this limit cannot overflow int64.
_MAX_SQUARED_NORM = float(2**62)

_TERMS_PER_PROBE = 4
_CANDIDATES_PER_RESULT = 8


class InvertedIndex:
    """Posting lists for one shard, mapping each term to its sorted vector rows and weights."""

    def __init__(self, vectors: pa.RecordBatch) -> None:
        self._ids = vectors["vec_id"].to_numpy()
        terms, sizes = flatten_lists(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        starts, lengths = find_runs(terms[order])
        self._terms = terms[order[starts]]
        self._edges = sizes_to_offsets(lengths)
        self._rows = list_parent_indices(sizes)[order]
        self._weights = flatten_lists(vectors["weights"])[0][order]
        self._cells = list_parent_indices(lengths) * len(self._ids) + self._rows
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._lowest = np.minimum.reduceat(self._weights, starts)

    def search(
        self, query_id: int, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``query_id``."""
        list_ids, weights, max_remaining = self._by_descending_bound(terms, weights)
        rows = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(self._ids), np.int64)

        # A term is essential while it and all later terms together could reach the threshold.
        cursor, threshold = 0, -math.inf
        while cursor < len(list_ids) and max_remaining[cursor] >= threshold:
            postings = slice(*self._edges[list_ids[cursor] : list_ids[cursor] + 2])
            np.add.at(
                scores, self._rows[postings], weights[cursor] * self._weights[postings]
            )
            cursor += 1
            if cursor == -(-len(list_ids) // 3):
                threshold = self._threshold(
                    rows, scores, list_ids[cursor:], weights[cursor:], k
                )

        # Probe non-essential terms only for vectors that can still reach the threshold.
        scores = scores[rows]
        for start in range(cursor, len(list_ids), _TERMS_PER_PROBE):
            is_competitive = scores >= threshold - max_remaining[start]
            rows = rows[is_competitive]
            probed = slice(start, start + _TERMS_PER_PROBE)
            scores = scores[is_competitive] + self._probe(
                rows, list_ids[probed], weights[probed]
            )

        is_candidate = scores >= _kth_largest(scores, k)
        ids = self._ids[rows[is_candidate]]
        scores = scores[is_candidate]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _by_descending_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return posting list ids, query weights and suffix sums of bounds, by descending bound."""
        list_ids = np.searchsorted(self._terms, terms)
        present = list_ids < np.searchsorted(self._terms, terms, "right")
        list_ids = list_ids[present]
        weights = weights[present]
        extreme = np.where(weights > 0, self._highest[list_ids], self._lowest[list_ids])
        bounds = np.maximum(weights * extreme, 0)
        order = np.argsort(bounds)
        cumulative_bounds = list(accumulate(bounds[order].tolist()))
        return list_ids[order[::-1]], weights[order[::-1]], cumulative_bounds[::-1]

    def _threshold(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
    ) -> float:
        """Return a lower bound on the k-th best score by fully scoring the top candidates."""
        candidates = rows[
            scores[rows] >= _kth_largest(scores[rows], _CANDIDATES_PER_RESULT * k)
        ]
        return _kth_largest(
            scores[candidates] + self._probe(candidates, list_ids, weights), k
        )

    def _probe(
        self, rows: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Binary search the given posting lists and return their score contribution per row."""
        keys = list_ids[:, None] * len(self._ids) + rows
        positions = np.searchsorted(self._cells, keys).clip(max=len(self._cells) - 1)
        return weights @ (self._weights[positions] * (self._cells[positions] == keys))


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else -math.inf


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each ``embedding`` to ``terms`` (dimension indices) and integer ``weights``.

    A component x becomes ``floor(scale * x)``. A vector is dropped if it is null, has a null or
    non-finite component, or has a norm so large (2**31 after scaling) that a score might overflow
    int64. Vectors may differ in dimensionality.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and Spark orders NaN above every number.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.filter(squared_norm < _MAX_SQUARED_NORM).select(
        "vec_id",
        transform("embedding", lambda _, index: index).alias("terms"),
        transform(scaled, lambda x: floor(x)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    postings_per_shard: int = 1 << 19,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id``, ``terms`` and ``weights``; other columns are ignored. A query never
    matches the vector with its own id. Ties go to the smaller id, and with fewer than ``k``
    candidates all are returned. Vectors with no term in common score 0. Rows containing nulls, or
    with mismatched term and weight counts, are dropped. Rows are deduplicated by id, keeping the
    smallest ``(terms, weights)``.

    ``postings_per_shard`` and ``queries_per_block`` bound task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_shards(batches: Batches) -> BatchResults:
        for batch in batches:
            for start, count in zip(*find_runs(batch["task"].to_numpy())):
                yield from _search_shard(batch.slice(start, count), k)

    queries, vectors = (
        materialize_table(_deduplicate_vectors(df)) for df in (queries, vectors)
    )
    n_postings = vectors.select(F.sum(size("terms") + 1)).first()[0] or 1
    n_shards = -(-n_postings // postings_per_shard)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        -(-queries.count() // queries_per_block), -(-2 * n_cores // n_shards)
    )

    def assign_tasks(
        df: DataFrame, shard: Column, block: Column, is_query: bool
    ) -> DataFrame:
        bucketed = df.select("*", shard.alias("shard"), block.alias("block"))
        task = col("shard").cast("long") * n_blocks + col("block")
        return bucketed.select(
            *df.columns, task.alias("task"), lit(is_query).alias("is_query")
        )

    tasks = assign_tasks(
        vectors, _hash_bucket(n_shards), _explode_buckets(n_blocks), False
    ).union(
        assign_tasks(queries, _explode_buckets(n_shards), _hash_bucket(n_blocks), True)
    )
    schema = "query_id long, vec_id long, score long"
    n_partitions = min(
        n_shards * n_blocks,
        max(get_shuffle_partitions(tasks.sparkSession), 4 * n_cores),
    )
    hits = map_groups(tasks, "task", search_shards, schema, n_partitions)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"),
        col("terms").cast("array<long>"),
        col("weights").cast("array<long>"),
    )
    has_null = exists(concat("terms", "weights"), lambda x: x.isNull())
    is_valid = (
        col("vec_id").isNotNull() & (size("terms") == size("weights")) & ~has_null
    )
    min_vector = F.min(struct("terms", "weights")).alias("vector")
    return (
        typed.filter(is_valid)
        .groupBy("vec_id")
        .agg(min_vector)
        .select("vec_id", "vector.*")
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _search_shard(batch: pa.RecordBatch, k: int) -> BatchResults:
    queries = batch.filter(batch["is_query"])
    if not len(queries):
        return
    index = InvertedIndex(batch.filter(~np.asarray(batch["is_query"])))
    query_ids = queries["vec_id"].to_numpy()
    results = [
        index.search(query_id, terms.values.to_numpy(), weights.values.to_numpy(), k)
        for query_id, terms, weights in zip(
            query_ids, queries["terms"], queries["weights"]
        )
    ]
    ids, scores = zip(*results)
    yield {
        "query_id": np.repeat(query_ids, [len(hit_ids) for hit_ids in ids]),
        "vec_id": np.concatenate(ids),
        "score": np.concatenate(scores),
    }
