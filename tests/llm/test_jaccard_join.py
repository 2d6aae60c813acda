import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fieldmart.llm.components import connected_components
from fieldmart.llm.jaccard_join import jaccard_join
from fieldmart.llm.sparse_product import SparseBlock, overlap_counts
from tests.llm.support import (
    collect_and_verify_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1))
    return (
        {tuple(words[start : start + shingle_size]) for start in starts}
        if words
        else set()
    )


def assert_matches_brute_force(spark, rows, shingle_size=5, threshold=0.75, **options):
    result_rows = collect_and_verify_rows(
        jaccard_join(documents(spark, rows), shingle_size, threshold, **options), rows
    )
    shingle_sets = [shingles(row.text, shingle_size) for row in result_rows]
    min_jaccard = Fraction(str(threshold))
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= min_jaccard * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, row in enumerate(result_rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        doc_ids = {result_rows[j].doc_id for j in visited} - {None}
        assert (row.n_shingles, row.component_id) == (
            len(shingle_sets[i]),
            min(doc_ids, default=None),
        )
        assert [result_rows[j].doc_id for j in visited if result_rows[j].is_first] == [
            row.component_id
        ]
        assert "n_links" not in row or row.n_links == len(neighbors[i])
    return {row.doc_id: row for row in result_rows}


def make_near_duplicates(count, seed):
    """Generate variants of one text with up to six words replaced, so only some pairs match."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_text(120, seed).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(120)] = rng.choice("VWXYZ")
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9])
def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns(density):
    rng = np.random.default_rng(0)
    left, right = (rng.random((num_rows, 5000)) < density for num_rows in (60, 45))
    blocks = (SparseBlock(*np.nonzero(matrix), len(matrix)) for matrix in (left, right))
    assert (overlap_counts(*blocks, 5000) == left.astype(int) @ right.T).all()


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (80, 80),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(51, 70), 99], 50
    )


def test_handles_edge_case_rows_threshold_ties_and_transitive_matches(spark):
    def make_range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    texts = [
        make_range_text(0, 10),
        make_range_text(0, 12),
        make_range_text(100, 109),
        make_range_text(100, 111),
        *(make_range_text(200 + shift, 260 + shift) for shift in range(24, -1, -6)),
        "one",
        "one two",
        "É",
        "é",
        generate_text(50, 903, "bb") + " more",
    ]
    rows_by_id = assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()]
    )
    assert [rows_by_id[n].component_id for n in range(9)] == [0, 0, 2, 3, 4, 4, 4, 4, 4]


@pytest.mark.parametrize("count_links", [True, False])
def test_large_near_duplicate_group_is_split_into_tiles(
    spark, as_if_large, count_links
):
    boilerplate = [
        f"{generate_text(40, -5)} {generate_text(n % 14, n)}" for n in range(40)
    ]
    texts = (
        make_near_duplicates(90, 1)
        + make_near_duplicates(8, 2)
        + boilerplate
        + [generate_text(30, 3)] * 30
    )
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    rows_by_id = assert_matches_brute_force(
        spark, rows, count_links=count_links, block_rows=16
    )
    assert max(Counter(row.component_id for row in rows_by_id.values()).values()) > 40


def test_counts_near_duplicates_without_all_pairs_comparison(spark):
    # With two rows per block, an all-pairs comparison would need over a million tiles.
    rows = [(n, f"{generate_text(60, 1)} {n % 3000}") for n in range(3100)]
    joined_df = jaccard_join(documents(spark, rows), block_rows=2)
    assert joined_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 3099, 3100)
    ]


def test_handles_near_duplicates_on_both_sides_of_similarity_bound(spark):
    def make_variant(n):
        num_removed, num_added = divmod(n % 35, 7)
        shared_words = random.Random(n).sample(range(28), 28 - num_removed)
        return " ".join(
            [*map(str, shared_words), *(f"{n}-{word}" for word in range(num_added))]
        )

    assert_matches_brute_force(
        spark, [(n, make_variant(n)) for n in range(105)], 1, block_rows=16
    )


def test_supports_custom_shingle_size_and_threshold(spark):
    assert_matches_brute_force(
        spark, [(n, " ".join(generate_text(3, n))) for n in range(60)], 2, 0.4
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert_matches_brute_force(spark, [])
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
