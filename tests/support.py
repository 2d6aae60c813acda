"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from fieldmart.sources.schemas import SPECS


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a source table in Arrow. Omitted columns are null; dates may be ISO strings."""
    schema = to_arrow_schema(SPECS[table_name].schema)

    def cast_value(col_name: str, value):
        data_type = schema.field(col_name).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    typed_rows = [
        {col_name: cast_value(col_name, value) for col_name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a source table as a DataFrame, casting rows with `build_arrow_table`."""
    values = [
        tuple(row.values()) for row in build_arrow_table(table_name, rows).to_pylist()
    ]
    return spark.createDataFrame(values, SPECS[table_name].schema)


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SPECS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    """Evaluate DuckDB SQL over the tables of a source folder."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Float tolerance is 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_rows(arrow_table: pa.Table) -> list[dict]:
    fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by(
        [(field.name, "ascending") for field in fields]
    ).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def column(df: DataFrame, col_name: str, order_by: str) -> list:
    """Collect the values of `col_name`, sorted by the `order_by` column."""
    return [
        row[col_name] for row in sorted(df.collect(), key=lambda row: row[order_by])
    ]


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file in a dataset to its modification time."""
    root = Path(folder)
    return {
        str(file.relative_to(root)): file.stat().st_mtime_ns
        for file in root.rglob("*.parquet")
        if not file.relative_to(root).parts[0].startswith("_")
    }


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def scanned_paths(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the paths scanned in the block, once per query."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )
        return {execution.executionId(): execution for execution in executions}

    paths, prior_executions = [], get_executions()
    yield paths
    for execution_id, execution in get_executions().items():
        if execution_id not in prior_executions:
            paths += set(
                re.findall(
                    r"Location: \w+ \[(.*)\]", execution.physicalPlanDescription()
                )
            )
