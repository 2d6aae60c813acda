"""A random forest for a few numeric features, trained from a single aggregation of the data.

As in MLlib, features are binned and trees split on bin edges. A tree then needs only the count
and label sum of its bootstrap sample in each cell of the bin grid. Spark aggregates these for all
trees at once over the full training set, and each tree is grown from its cells in its own task.
The grid bounds the number of cells regardless of table size. MLlib's forest makes at least one
pass over the data per level, which is too expensive for deep trees. With more than a handful of
features the grid is too large, so use MLlib instead.

The trees are kept in a table because a forest of deep trees can take a gigabyte.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from fieldmart.functions.exact import to_hundredths
from fieldmart.models.binning import bin_index, compute_bin_edges
from fieldmart.models.ensemble import (
    MAX_BROADCAST_NODES,
    Columns,
    TreeEnsemble,
    grow_trees,
    read_trees,
    split_trees_for_broadcast,
)
from fieldmart.models.sampling import bootstrap_weight, explode_tree_ids, uniform_draw
from fieldmart.models.tree_kernels import Tree, grow_regression_tree
from fieldmart.runtime import materialize_table, get_shuffle_partitions

# Spark reads files in batches of thousands of rows, too many when each row is a deep tree.
_TREES_PER_FILE = 8


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Their meaning does not depend on the training set size.

    ``bins`` gives the number of bins per feature. Their product bounds the memory a task needs to
    grow a tree, at about 200 bytes per cell. ``max_cells`` is the per-task limit; a larger grid is
    rejected rather than coarsened.
    """

    bins: Sequence[int]
    trees: int = 100
    max_depth: int = 18
    max_cells: int = 2**22

    def __post_init__(self) -> None:
        if math.prod(self.bins) > self.max_cells:
            raise ValueError(
                f"the grid of bins may have at most max_cells={self.max_cells} cells"
            )


@dataclass(frozen=True)
class RandomForest:
    """Bagged regression trees that consider every feature at every split.

    A forest with more than ``nodes_at_once`` nodes is applied in several passes, one per group of
    trees. Each group is read and broadcast once, then reused across predictions.
    """

    trees: DataFrame
    nodes_at_once: int = MAX_BROADCAST_NODES

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        key_cols: Sequence[str],
        features: Sequence[str],
        label: str,
        settings: ForestSettings,
        seed: int = 42,
    ) -> RandomForest:
        """Fit a forest on all of ``train_df``. ``label`` must be a decimal column with scale 2.

        Sampling is keyed on ``key_cols`` only and labels are summed as integer hundredths,
        so the trees are deterministic regardless of row order or cluster configuration.
        """
        edges = compute_bin_edges(
            train_df, dict(zip(features, settings.bins, strict=True))
        )
        grid_shape = [len(feature_edges) + 1 for feature_edges in edges]
        max_depth = settings.max_depth
        cell_id = lit(0).cast("long")
        for feature, feature_edges, num_bins in zip(features, edges, grid_shape):
            cell_id = cell_id * num_bins + bin_index(feature, feature_edges)
        binned_df = train_df.select(
            cell_id.alias("cell"),
            to_hundredths(label).alias("label"),
            xxhash64(*key_cols).alias("example"),
        )

        def grow_tree(_: int, cells: Columns) -> Tree:
            bin_indices = np.stack(np.unravel_index(cells["cell"], grid_shape))
            weights, label_sums = (
                cells[name].astype(float) for name in ("weight", "label_sum")
            )
            return grow_regression_tree(
                bin_indices, weights, label_sums, edges, max_depth
            )

        cell_stats = _bootstrap_cells(binned_df, settings.trees, seed)
        trees = grow_trees(cell_stats, settings.trees, grow_tree)
        return cls(materialize_table(trees, rows_per_file=_TREES_PER_FILE))

    def predict(
        self, df: DataFrame, features: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the mean tree prediction: within the training label range, or 0 with no trees."""
        summed_df = df.withColumn(output_col, lit(0.0))
        num_trees = 0
        for group in self._groups:
            partial_df = materialize_table(summed_df) if num_trees else summed_df
            summed_df = partial_df.withColumn(
                output_col, col(output_col) + group.leaf_value_sum(features)
            )
            num_trees += len(group)
        return summed_df.withColumn(
            output_col, col(output_col) / max(num_trees, 1) / 100
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.write.option("maxRecordsPerFile", _TREES_PER_FILE).parquet(
            f"{folder}/trees"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RandomForest:
        return cls(read_trees(spark, f"{folder}/trees"))

    @cached_property
    def _groups(self) -> list[TreeEnsemble]:
        return [
            TreeEnsemble(group)
            for group in split_trees_for_broadcast(self.trees, self.nodes_at_once)
        ]


def _bootstrap_cells(binned_df: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Aggregate the bootstrap weight and label sum for each tree and cell.

    Rows are first range-partitioned by cell, with skewed cells spread over several partitions.
    Each task then sees few cells, so the rows exploded per tree are aggregated map-side before
    the shuffle.
    """
    sample_weight = col("copies")
    return (
        binned_df.repartitionByRange(
            get_shuffle_partitions(binned_df.sparkSession), "cell", "example"
        )
        .withColumn("tree", explode_tree_ids(num_trees))
        .withColumn("draw", uniform_draw(seed, "example", "tree"))
        .withColumn("copies", bootstrap_weight(col("draw")))
        .groupBy("tree", "cell")
        .agg(
            F.sum(sample_weight).alias("weight"),
            F.sum(sample_weight * col("label")).alias("label_sum"),
        )
        .filter(col("weight") > 0)
    )
