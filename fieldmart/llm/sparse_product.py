"""Block multiplication of sparse binary matrices, and connected components of the result."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldmart.llm.arrays import sizes_to_offsets, iter_chunk_slices, concat_ranges

_PAIRS_PER_CHUNK = 1 << 20
_PANEL_COLUMNS = 2048

# Approximate cost of accumulating one pair from a sparse column, in cells of a dense product.
_CELLS_PER_PAIR = 256


class SparseBlock(NamedTuple):
    """A binary matrix block with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def only(self, column_mask: np.ndarray) -> SparseBlock:
        """Return a block with the columns selected by ``column_mask``, reindexed from zero."""
        selected = column_mask[self.columns]
        return SparseBlock(
            self.rows[selected],
            (np.cumsum(column_mask) - 1)[self.columns[selected]],
            self.height,
        )


def overlap_counts(left: SparseBlock, right: SparseBlock, width: int) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows.

    Each column adds one to every pair of rows that contain it. The few columns set in most rows,
    as in a cluster of near duplicates, are multiplied as dense panels instead.
    """
    pair_counts = np.bincount(left.columns, minlength=width) * np.bincount(
        right.columns, minlength=width
    )
    is_dense = pair_counts > max(
        left.height * right.height // _CELLS_PER_PAIR, _CELLS_PER_PAIR
    )
    is_sparse = (pair_counts > 0) & ~is_dense
    overlaps = _sparse_product(left.only(is_sparse), right.only(is_sparse))
    dense_left = left.only(is_dense)
    dense_right = right.only(is_dense)
    for start_col in range(0, is_dense.sum(), _PANEL_COLUMNS):
        overlaps += (
            _dense_panel(dense_left, start_col) @ _dense_panel(dense_right, start_col).T
        ).astype(np.int64)
    return overlaps


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _sparse_product(left: SparseBlock, right: SparseBlock) -> np.ndarray:
    right_rows = right.rows[np.argsort(right.columns)]
    column_sizes = np.bincount(right.columns)
    starts = sizes_to_offsets(column_sizes)[left.columns]
    sizes = column_sizes[left.columns]
    overlaps = np.zeros(left.height * right.height, np.int64)
    for chunk in iter_chunk_slices(sizes, _PAIRS_PER_CHUNK):
        flat_indices = np.repeat(left.rows[chunk] * right.height, sizes[chunk])
        flat_indices += right_rows[concat_ranges(starts[chunk], sizes[chunk])]
        overlaps += np.bincount(flat_indices, minlength=len(overlaps))
    return overlaps.reshape(left.height, right.height)


def _dense_panel(block: SparseBlock, start_col: int) -> np.ndarray:
    in_panel = (block.columns >= start_col) & (
        block.columns < start_col + _PANEL_COLUMNS
    )
    columns = block.columns[in_panel] - start_col
    panel = np.zeros((block.height, columns.max() + 1), np.float32)
    panel[block.rows[in_panel], columns] = 1
    return panel
