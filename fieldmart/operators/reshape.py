"""Helpers for combining results into long-format DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit

from fieldmart.functions.exact import array_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    return spark.tvf.inline(array_literal(rows, f"struct<{schema}>"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def aggregate_to_rows(
    df: DataFrame, structs: Iterable[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute several structs of aggregates in one pass and explode them into one row each."""
    aggregated = df.groupBy(*keys).agg(array(*structs).alias("structs"))
    return aggregated.select(*keys, inline("structs"))


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each table, with the table name in ``name_col``."""
    return union_all(
        df.agg(lit(name).alias(name_col), count("*").alias(count_col))
        for name, df in tables.items()
    )
