"""Row numbers and running aggregates that avoid moving a whole table or group to one partition.

A standard window sorts each group in a single task, and one pump can hold a third of all readings.
These operators range-partition rows evenly across group boundaries, compute each partition
independently, then apply an offset from the preceding partitions. Range boundaries are sampled,
so the partitions are materialized to keep both steps consistent even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from fieldmart.functions.exact import ColumnOrName, array_literal
from fieldmart.runtime import materialize, materialize_table

# monotonically_increasing_id keeps the position within the partition in its lowest 33 bits.
_POSITION_BITS = 33


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a null-safe function that merges two partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def build_aggregate_columns(
    aggregates: Mapping[str, MergeableAggregate],
) -> list[Column]:
    """Build an aggregate expression for each column, aliased to the column's name."""
    return [agg.aggregate(name).alias(name) for name, agg in aggregates.items()]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, sorted by ``order_by``, as ``output_col``."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=1
    )
    offset = array_literal(offsets, "long")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col(output_col) % 2**_POSITION_BITS
    )


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked in ``place`` after applying the limit."""
    ranked = with_global_row_number(df.orderBy(*order_by).limit(n), order_by, "place")
    return ranked.select(col("place").cast("int"), *df.columns)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its per-group aggregate through the current row.

    Tied rows stay in one partition, so ``order_by`` should end with a tiebreaker column.
    """
    partitioned = materialize_table(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    one_range_per_task = partitioned.repartitionById(
        len(partitioned.inputFiles()) or 1, "_range"
    )
    partial_aggregates = one_range_per_task.withColumns(
        {
            name: agg.aggregate(name).over(running_window)
            for name, agg in aggregates.items()
        }
    )
    # A partition boundary splits at most one group, so there is at most one offset per partition.
    offsets = broadcast(_compute_partition_offsets(partitioned, keys, aggregates))
    merge_exprs = {
        name: agg.merge(col("_carry")[name], col(name))
        for name, agg in aggregates.items()
    }
    return (
        partial_aggregates.withColumn("_piece", struct("_range", *keys))
        .join(offsets, "_piece", "left")
        .withColumns(merge_exprs)
        .select(df.columns)
    )


def _compute_partition_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """For each partition that continues a group, aggregate that group's preceding partitions."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        agg.aggregate(name).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        partitioned.groupBy("_range", *keys)
        .agg(*build_aggregate_columns(aggregates))
        .select(
            struct("_range", *keys).alias("_piece"),
            struct(*offset_exprs).alias("_carry"),
            count("*").over(preceding_window).alias("_earlier_pieces"),
        )
        .filter(col("_earlier_pieces") > 0)
        .drop("_earlier_pieces")
    )
