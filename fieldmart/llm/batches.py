"""Running NumPy code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmart.llm.arrays import find_runs
from fieldmart.llm.corpus import unique_column_name

Batches = Iterator[pa.RecordBatch]
BatchResults = Iterator[Mapping[str, Any]]
BatchTransform = Callable[[Batches], BatchResults]
Material = TypeVar("Material")
Tool = TypeVar("Tool")

# Spark's own limit suits narrow rows. Text swells tenfold and more while it is being analysed.
_BATCH_BYTES = 4 << 20


def map_batches(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """The rows that ``step`` makes of each partition, given as columns by name."""
    layout = _prepare_arrow_batches(rows, schema)

    def run(batches: Batches) -> Batches:
        for columns in step(batches):
            yield pa.record_batch(dict(columns), schema=layout)
        _release_memory()

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    step: BatchTransform,
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Like :func:`map_batches`, with all rows of an integer ``key`` together in one batch.

    The caller must bound the size of a group. Many small groups share a batch. Spark sizes the
    tasks by their bytes, unless groups that are small but slow ask for a number of ``partitions``.
    """

    def on_whole_groups(batches: Batches) -> BatchResults:
        return step(_align_batches_to_groups(batches, key))

    on_whole_groups.__name__ = step.__name__
    if partitions is None:
        dealt = rows.repartition(key)
    else:
        dealt = rows.repartitionById(partitions, (col(key) % partitions).cast("int"))
    return map_batches(dealt.sortWithinPartitions(key), on_whole_groups, schema)


def with_computed_columns(
    rows: DataFrame, step: BatchTransform, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns that ``step`` computes, row for row, from ``inputs``.

    The other columns never leave the JVM.
    """
    layout = _prepare_arrow_batches(rows, schema)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in step(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.record_batch(dict(columns), schema=layout).to_struct_array()
        _release_memory()

    run.__name__ = step.__name__
    # Spark would otherwise compute the result a second time for a filter on it.
    compute = arrow_udf(run, schema).asNondeterministic()
    result = unique_column_name(rows, *layout.names)
    arguments = struct(*[column.alias(name) for name, column in inputs.items()])
    computed = rows.withColumn(result, compute(arguments))
    return computed.withColumns(
        {name: col(result)[name] for name in layout.names}
    ).drop(result)


def cache_per_worker(
    spark: SparkSession, build: Callable[[Material], Tool], material: Material
) -> Callable[[], Tool]:
    """A way for tasks to get ``build(material)``, made once per Python worker.

    ``material`` is broadcast, so its size must be bounded.
    """
    shipped = spark.sparkContext.broadcast({"material": material})

    def get() -> Tool:
        held = shipped.value
        if "tool" not in held:
            held["tool"] = build(held["material"])
        return held["tool"]

    return get


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Numeric columns without nulls, as NumPy arrays."""
    return [np.asarray(batch[name]) for name in names]


def _prepare_arrow_batches(rows: DataFrame, schema: str) -> pa.Schema:
    """Lower the session's limit on the size of a batch, and translate ``schema`` to Arrow."""
    spark = rows.sparkSession
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > _BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _release_memory() -> None:
    """A worker outlives its task, and neither Arrow nor NumPy can use what the other has freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Hold back the last group of each batch, since the next batch may continue it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        starts, _ = find_runs(batch[key].to_numpy())
        held = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]]
    yield from held
