"""Parallel training, persistence and scoring of tree ensembles stored as one row per tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, struct

from fieldmart.models import tree_kernels
from fieldmart.models.tree_kernels import Tree, build_leaf_sum_scorer

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_kernels)

Columns = Mapping[str, np.ndarray]

_SCHEMA = (
    "tree int, feature array<tinyint>, threshold array<double>, left array<int>,"
    " value array<double>"
)

# Corresponds to a broadcast of about 42 MB.
MAX_BROADCAST_NODES = 2**21


def grow_trees(
    train_df: DataFrame, trees: int, grow_tree: Callable[[int, Columns], Tree]
) -> DataFrame:
    """Group ``train_df`` by ``tree`` and grow one tree per group. Group sizes must be bounded."""

    def grow_group(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        tree = grow_tree(
            tree_id, {name: group[name].to_numpy() for name in group.column_names}
        )
        arrays = {name: [values] for name, values in tree._asdict().items()}
        return pa.table({"tree": group["tree"][:1], **arrays})

    num_partitions = min(trees, train_df.sparkSession.sparkContext.defaultParallelism)
    return (
        train_df.repartitionById(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(grow_group, _SCHEMA)
    )


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def split_trees_for_broadcast(
    trees: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> list[DataFrame]:
    """Split stored trees into broadcast-sized groups. An oversized tree gets its own group."""
    groups, remaining_capacity = [], 0
    for tree_id, num_nodes in sorted(trees.select("tree", size("feature")).collect()):
        if num_nodes > remaining_capacity:
            groups.append([])
            remaining_capacity = max_nodes
        groups[-1].append(tree_id)
        remaining_capacity -= num_nodes
    return [trees.filter(col("tree").between(group[0], group[-1])) for group in groups]


class TreeEnsemble:
    """An ensemble of trees broadcast to the executors.

    The trees must be inherently small, like isolation trees, or be one group from
    :func:`split_trees_for_broadcast`. They are held only in the broadcast variable, which Spark
    can spill to disk, so an ensemble is cheap to keep.
    """

    def __init__(self, trees: DataFrame) -> None:
        self._spark = trees.sparkSession
        table = trees.toArrow().sort_by("tree")
        self._schema = table.schema
        self._numbers = table["tree"].to_pylist()
        arrays = [
            [table[name][row].values.to_numpy() for name in Tree._fields]
            for row in range(len(self))
        ]
        self._broadcast = self._spark.sparkContext.broadcast(arrays)

    def __len__(self) -> int:
        return len(self._numbers)

    def leaf_value_sum(self, features: Sequence[Column]) -> Column:
        """Sum each row's leaf values across all trees. ``features`` must be non-null doubles."""
        broadcast_trees = self._broadcast
        num_features = len(features)

        @arrow_udf("double")
        def score_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = build_leaf_sum_scorer(
                [Tree(*arrays) for arrays in broadcast_trees.value], num_features
            )
            for batch in batches:
                yield pa.array(scorer(np.stack(batch.flatten())))

        return score_rows(
            struct(*[value.alias(f"x{n}") for n, value in enumerate(features)])
        )

    def save(self, path: str) -> None:
        rows = [
            {"tree": tree_id, **Tree(*arrays)._asdict()}
            for tree_id, arrays in zip(self._numbers, self._broadcast.value)
        ]
        table = pa.Table.from_pylist(rows, self._schema)
        self._spark.createDataFrame(table, _SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        return cls(read_trees(spark, path))
