"""NumPy kernels for the tree models, executed inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np

Scorer = Callable[[np.ndarray], np.ndarray]

_WORD_BITS = 64
_ROWS_PER_CACHE_BLOCK = 256

# Leaf bitmasks grow quadratically with the node count and take about 40 MB at this limit.
_MAX_QUICKSCORER_NODES = 32_000


class Tree(NamedTuple):
    """A binary tree stored as parallel arrays, with one entry per node in breadth-first order.

    An internal node routes a row to ``left`` if its ``feature`` is at most ``threshold``, else to
    ``left + 1``. A leaf has an infinite threshold and is its own ``left``, so rows stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray


def build_leaf_sum_scorer(trees: Sequence[Tree], num_features: int) -> Scorer:
    """Build a scorer that maps ``columns[feature, row]`` to each row's sum of leaf values."""
    if sum(len(tree.left) for tree in trees) <= _MAX_QUICKSCORER_NODES:
        return _build_quickscorer(trees, num_features)
    return lambda columns: sum(_traverse_tree(tree, columns) for tree in trees)


def _traverse_tree(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf value using a vectorized, level-by-level traversal."""
    num_rows = columns.shape[1]
    values = columns.ravel()
    row_idx = np.arange(num_rows)
    left = tree.left.astype(np.intp)
    column_offset = tree.feature.astype(np.intp) * num_rows
    node = np.zeros(num_rows, dtype=np.intp)
    parent = None
    while not np.array_equal(node, parent):
        goes_right = values.take(
            column_offset.take(node) + row_idx
        ) > tree.threshold.take(node)
        node, parent = left.take(node) + goes_right, node
    return tree.value.take(node)


def _build_quickscorer(trees: Sequence[Tree], num_features: int) -> Scorer:
    """Build a traversal-free scorer based on Lucchese et al., "QuickScorer" (SIGIR 2015).

    The set of reachable leaves is constant between adjacent thresholds of a feature. These sets
    are precomputed as bitmasks, and ANDing a row's masks leaves one set bit per tree.
    """
    lows, highs, values = map(
        np.concatenate, zip(*(_leaf_bounds(tree, num_features) for tree in trees))
    )
    thresholds = [np.unique(high) for high in highs.T]
    leaf_masks = [
        np.packbits(
            (low < edges[:, None]) & (edges[:, None] <= high), axis=1, bitorder="little"
        ).view(np.uint64)
        for edges, low, high in zip(thresholds, lows.T.copy(), highs.T.copy())
    ]
    # A word with no set bits maps to position 64, which is padded with 0.
    word_values = np.pad(values.reshape(-1, _WORD_BITS), [(0, 0), (0, 1)])
    word_offsets = np.arange(len(word_values)) * (_WORD_BITS + 1)

    def score_block(ranks: np.ndarray) -> np.ndarray:
        words = reduce(
            iand, (masks.take(rank, axis=0) for masks, rank in zip(leaf_masks, ranks))
        )
        return word_values.take(word_offsets + np.bitwise_count(words - 1)).sum(axis=1)

    def score(columns: np.ndarray) -> np.ndarray:
        ranks = np.stack(
            [edges.searchsorted(column) for edges, column in zip(thresholds, columns)]
        )
        blocks = np.array_split(
            ranks, ranks.shape[1] // _ROWS_PER_CACHE_BLOCK + 1, axis=1
        )
        return np.concatenate([score_block(block) for block in blocks])

    return score


def _leaf_bounds(
    tree: Tree, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return leaf lower bounds, upper bounds and values, word-aligned with unreachable leaves."""
    is_internal = np.isfinite(tree.threshold)
    lows, highs = (
        np.full((len(is_internal), num_features), bound) for bound in (-np.inf, np.inf)
    )
    for node in np.flatnonzero(is_internal):
        left = tree.left[node]
        feature = tree.feature[node]
        lows[left : left + 2], highs[left : left + 2] = lows[node], highs[node]
        highs[left, feature] = lows[left + 1, feature] = tree.threshold[node]
    padding = np.full(
        (-np.count_nonzero(~is_internal) % _WORD_BITS, num_features), np.inf
    )
    return (
        np.concatenate([lows[~is_internal], padding]),
        np.concatenate([highs[~is_internal], padding]),
        np.pad(tree.value[~is_internal], (0, len(padding))),
    )


def expected_path_length(num_samples: int) -> float:
    """Return the average path length in an isolation tree built on ``num_samples`` samples."""
    if num_samples <= 2:
        return max(num_samples - 1, 0)
    return (
        2 * (np.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


def grow_isolation_tree(samples: np.ndarray, rng: np.random.Generator) -> Tree:
    """Grow an isolation tree by randomly splitting ``samples``. Leaf values are path lengths."""
    max_depth = (len(samples) - 1).bit_length()
    queue, nodes = [(samples, 0)], []
    for node_id, (node_samples, depth) in enumerate(queue):
        can_split = len(node_samples) > 1 and depth < max_depth
        candidate_features = (
            np.flatnonzero(np.ptp(node_samples, axis=0)) if can_split else ()
        )
        if len(candidate_features) == 0:
            nodes.append(
                (0, np.inf, node_id, depth + expected_path_length(len(node_samples)))
            )
            continue
        feature = rng.choice(candidate_features)
        values = node_samples[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        nodes.append((feature, threshold, len(queue), 0.0))
        goes_left = values <= threshold
        queue += [
            (node_samples[goes_left], depth + 1),
            (node_samples[~goes_left], depth + 1),
        ]
    return _build_tree(*map(np.array, zip(*nodes)))


def grow_regression_tree(
    bins: np.ndarray,
    weights: np.ndarray,
    label_sums: np.ndarray,
    bin_edges: Sequence[Sequence[float]],
    max_depth: int,
) -> Tree:
    """Grow a least-squares regression tree level by level from a histogram of the examples.

    Histogram cell ``i`` is in bin ``bins[f, i]`` of feature ``f`` and holds ``weights[i]``
    examples whose labels sum to ``label_sums[i]``. ``bin_edges[f]`` holds the bin boundaries.
    """
    upper_edges = np.full((len(bin_edges), max(map(len, bin_edges)) + 1), np.inf)
    for row, feature_edges in zip(upper_edges, bin_edges):
        row[: len(feature_edges)] = feature_edges

    node = np.zeros(len(weights), dtype=np.intp)
    levels, level_start, level_width = [], 0, 1
    while level_width:
        level_nodes = np.arange(level_width)
        gains, split_bins = np.stack(
            [_find_best_splits(node, b, weights, label_sums) for b in bins], axis=1
        )
        feature = gains.argmax(axis=0)
        split_bin = split_bins[feature, level_nodes].astype(np.intp)
        should_split = (gains.max(axis=0) > 0) & (len(levels) < max_depth)
        left_child = 2 * (should_split.cumsum() - 1)
        levels.append(
            (
                feature,
                np.where(should_split, upper_edges[feature, split_bin], np.inf),
                level_start
                + np.where(should_split, level_width + left_child, level_nodes),
                np.bincount(node, label_sums) / np.bincount(node, weights),
            )
        )
        goes_right = bins[feature[node], np.arange(len(node))] > split_bin[node]
        is_active = should_split[node]
        node = (left_child[node] + goes_right)[is_active]
        bins, weights, label_sums = (
            bins[:, is_active],
            weights[is_active],
            label_sums[is_active],
        )
        level_start = level_start + level_width
        level_width = 2 * should_split.sum()
    return _build_tree(*map(np.concatenate, zip(*levels)))


def _find_best_splits(
    node: np.ndarray, bins: np.ndarray, weights: np.ndarray, label_sums: np.ndarray
) -> np.ndarray:
    """Return the gain and last left-side bin of each node's best split on one feature."""
    num_bins = bins.max() + 1
    weights, label_sums = (
        np.bincount(node * num_bins + bins, values) for values in (weights, label_sums)
    )
    occupied = np.flatnonzero(weights > 0)
    node, bins = np.divmod(occupied, num_bins)
    node_starts = np.flatnonzero(np.diff(node, prepend=-1))

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.concatenate([[0], values[occupied].cumsum()])
        boundary_sums = np.append(prefix_sums[node_starts], prefix_sums[-1])
        return (
            prefix_sums[1:] - boundary_sums[node],
            boundary_sums[node + 1] - prefix_sums[1:],
        )

    (left_weight, right_weight), (left_sum, right_sum) = map(
        compute_split_sums, (weights, label_sums)
    )
    gap = np.diff(bins, append=0)
    scaled_mean_diff = left_sum * right_weight - right_sum * left_weight
    gain = (gap > 0) * scaled_mean_diff**2 / np.maximum(left_weight * right_weight, 1)
    best_gain = np.maximum.reduceat(gain, node_starts)
    candidates = np.flatnonzero(gain == best_gain[node])
    best_idx = candidates[np.searchsorted(candidates, node_starts)]
    # All splits within a run of empty bins have equal gain; the midpoint gives the widest margin.
    return np.stack([best_gain, bins[best_idx] + (gap[best_idx] - 1) // 2])


def _build_tree(
    feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, value: np.ndarray
) -> Tree:
    return Tree(
        feature.astype(np.int8), threshold, left.astype(np.int32), value.astype(float)
    )
