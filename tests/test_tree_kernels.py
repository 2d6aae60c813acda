import numpy as np
import pytest

from fieldmart.models import tree_kernels as kernels


def get_leaf_value(tree, point):
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (point[tree.feature[node]] > tree.threshold[node])
    return tree.value[node]


def fit_regression_tree(bins, labels, max_depth=30):
    bin_edges = [np.arange(feature_bins.max()) + 0.5 for feature_bins in bins]
    weights = np.ones(len(labels))
    return kernels.grow_regression_tree(bins, weights, labels, bin_edges, max_depth)


@pytest.mark.parametrize("copies", [1, 40], ids=["leaf_sets", "walking"])
def test_both_scorers_match_reference_tree_traversal(copies):
    rng = np.random.default_rng(0)
    trees = [
        kernels.grow_isolation_tree(rng.normal(size=(256, 3)), rng) for _ in range(12)
    ]
    trees.append(kernels.grow_isolation_tree(np.ones((9, 3)), rng))
    boundary_points = np.repeat([[tree.threshold[0]] for tree in trees[:-1]], 3, axis=1)
    points = np.vstack([rng.normal(size=(600, 3)) * 2, boundary_points])

    scores = kernels.build_leaf_sum_scorer(trees * copies, 3)(points.T.copy()) / len(
        trees * copies
    )
    assert scores == pytest.approx(
        [np.mean([get_leaf_value(t, x) for t in trees]) for x in points]
    )


def test_expected_path_lengths():
    lengths = [
        kernels.expected_path_length(num_points) for num_points in (0, 1, 2, 256)
    ]
    assert lengths == pytest.approx([0, 0, 1, 10.2448], abs=1e-4)


@pytest.mark.parametrize("seed", range(5))
def test_regression_tree_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 9, (3, 200))
    labels = rng.normal(size=200)

    def compute_greedy_sse(indices, depth):
        splits = [
            (
                indices[feature_bins[indices] <= threshold],
                indices[feature_bins[indices] > threshold],
            )
            for feature_bins in bins
            for threshold in range(8)
        ]
        splits = [split for split in splits if min(map(len, split))]
        if not depth or not splits:
            return labels[indices].var() * len(indices)
        best_split = min(
            splits,
            key=lambda split: sum(compute_greedy_sse(child, 0) for child in split),
        )
        return sum(compute_greedy_sse(child, depth - 1) for child in best_split)

    tree = fit_regression_tree(bins, labels, max_depth=3)
    sse = sum(
        (get_leaf_value(tree, point) - label) ** 2
        for point, label in zip(bins.T, labels)
    )
    assert sse == pytest.approx(compute_greedy_sse(np.arange(200), 3))


def test_tree_stops_splitting_at_max_depth_or_constant_labels():
    bins = np.arange(64)[None, :]
    assert len(fit_regression_tree(bins, np.arange(64.0)).left) == 127
    assert len(fit_regression_tree(bins, np.arange(64.0), max_depth=4).left) == 31
    assert len(fit_regression_tree(bins, np.ones(64)).left) == 1
