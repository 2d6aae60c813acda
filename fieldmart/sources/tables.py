"""Reading the operational tables from any supported source."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldmart.runtime import run_concurrently, materialize_table
from fieldmart.sources.database import Database
from fieldmart.sources.schemas import SPECS
from fieldmart.sources.warehouse import Warehouse

Source = str | Database | Mapping[str, DataFrame]

_WAREHOUSE_PREFIX = "warehouse:"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an operational table with its declared schema.

    ``source`` is a folder with a ``<table>.parquet`` for each table, a database or its ``jdbc:``
    URL, ``warehouse:<folder>`` for tables loaded from CSV, or a mapping of names to DataFrames.
    """
    spec = SPECS[name]
    if isinstance(source, Mapping):
        return source[name]
    if database := _resolve_database(spark, source):
        return spec.conform(
            database.read_table(name, spec.primary_key or spec.schema.names[0])
        )
    source = str(source)
    if source.startswith(_WAREHOUSE_PREFIX):
        return spec.conform(
            Warehouse(spark, source.removeprefix(_WAREHOUSE_PREFIX)).read(name)
        )
    return spark.read.schema(spec.schema).parquet(f"{source}/{name}.parquet")


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def snapshot(
    spark: SparkSession, source: Source, names: Collection[str]
) -> dict[str, DataFrame]:
    """Snapshot each named table so that repeated reads return the same data.

    Database tables are materialized once. File-based tables are pinned to their current files.
    """

    def snapshot_table(name: str) -> DataFrame:
        df = read_table(spark, source, name)
        return materialize_table(df) if _resolve_database(spark, source) else df

    return dict(zip(names, run_concurrently(spark, snapshot_table, names)))


def _resolve_database(spark: SparkSession, source: Source) -> Database | None:
    if isinstance(source, str) and source.startswith("jdbc:"):
        return Database(spark, source)
    return source if isinstance(source, Database) else None
