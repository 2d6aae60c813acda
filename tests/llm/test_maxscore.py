import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fieldmart.llm.maxscore import InvertedIndex, quantise, top_k_search

SPARSE_VECTORS = st.dictionaries(
    st.integers(0, 11), st.sampled_from([-40, -1, 0, 1, 2, 50]), max_size=12
)


def brute_force_top_k(query_id, query, vectors, k):
    scores = [
        (vec_id, sum(weight * vector.get(term, 0) for term, weight in query.items()))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda match: (-match[1], match[0]))[:k]


def build_shard(vectors):
    list_type = pa.list_(pa.int64())
    columns = {
        "vec_id": pa.array(list(vectors), pa.int64()),
        "terms": pa.array([list(vector) for vector in vectors.values()], list_type),
        "weights": pa.array(
            [list(vector.values()) for vector in vectors.values()], list_type
        ),
    }
    return InvertedIndex(pa.record_batch(columns))


def search(shard, query_id, query, k):
    terms, weights = (
        np.array(list(values), np.int64) for values in (query, query.values())
    )
    return list(zip(*shard.search(query_id, terms, weights, k)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 99), SPARSE_VECTORS, max_size=40),
    SPARSE_VECTORS,
    st.integers(1, 4),
)
def test_shard_search_matches_brute_force_with_ties_and_negative_weights(
    vectors, query, k
):
    assert search(build_shard(vectors), 0, query, k) == brute_force_top_k(
        0, query, vectors, k
    )


def test_non_essential_term_is_probed_for_few_candidates_and_never_scanned(monkeypatch):
    vectors = {n: {0: 1 + n % 3} | ({1: n} if n % 50 == 0 else {}) for n in range(5000)}
    shard, probe_sizes = build_shard(vectors), []

    def spy_probe(rows, *args):
        probe_sizes.append(len(rows))
        return InvertedIndex._probe(shard, rows, *args)

    monkeypatch.setattr(shard, "_probe", spy_probe)
    assert search(shard, -1, {0: 1, 1: 1}, 3) == brute_force_top_k(
        -1, {0: 1, 1: 1}, vectors, 3
    )
    assert probe_sizes == [24, 3]


def test_top_k_is_exact_across_shards_and_blocks_on_edge_case_vectors(spark):
    rng = np.random.default_rng(0)
    valid_vectors = {n: rng.normal(0, 0.2, 12).tolist() for n in range(200)}
    valid_vectors |= {n: valid_vectors[7] for n in range(200, 300)}
    valid_vectors |= {300: [], 301: [0.5], -10: [-0.001] * 12, 310: [4e6, -4e6]}
    invalid_rows = [
        (400, None),
        (410, [None, 1.0]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (440, [1e30]),
    ]
    rows = [
        *valid_vectors.items(),
        *invalid_rows,
        (None, [9.0]),
        (10, valid_vectors[10]),
        (301, [0.7]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = quantise(embeddings_df.withColumn("terms", lit(0))).withColumn(
        "task", lit(0)
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, 700, queries_per_block=9
    )

    quantised = {
        n: dict(enumerate(math.floor(256 * x) for x in xs))
        for n, xs in valid_vectors.items()
    }
    assert sorted(result_df.collect()) == [
        (n, rank, *match)
        for n in sorted(quantised)
        if n % 10 == 0
        for rank, match in enumerate(
            brute_force_top_k(n, quantised[n], quantised, 5), start=1
        )
    ]


def test_handles_fewer_than_k_candidates_and_empty_index(spark):
    rows = [(0, [1.0]), (1, [-1.0])]
    vectors_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert top_k_search(vectors_df.filter("vec_id = 0"), vectors_df).collect() == [
        (0, 1, 1, -65536)
    ]
    assert top_k_search(vectors_df, vectors_df.limit(0)).collect() == []
