"""Helpers for shared scratch storage, lineage truncation and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fieldmart.sources.files import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8

# With dynamic allocation, a cluster starts with few cores and needs pending tasks to scale up.
_MIN_SKETCH_TASKS = 2048

_scope: ContextVar[ScratchFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder that
    goes when Spark exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = ScratchFolder(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for output with no explicit target."""
    return f"{get_checkpoint_dir(spark)}/fieldmart-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and accurate size statistics."""
    return _write_table(_scope.get(), rows, rows_per_file)


def _write_table(
    folder: ScratchFolder | None, rows: DataFrame, rows_per_file: int = 0
) -> DataFrame:
    spark = rows.sparkSession
    folder = folder or ScratchFolder(spark, get_checkpoint_dir(spark))
    path = f"{folder.path}/{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that the current thread materialized inside the block.

    Otherwise they remain until Spark exits, which is too long for streaming or multi-step jobs.
    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    materialize_in_parent = partial(_write_table, _scope.get())
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield materialize_in_parent
    finally:
        _scope.reset(token)
        folder.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if ``rows`` has too few for an expensive stage."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > num_cores:
        return rows
    return rows.repartition(num_cores)


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce a large table to two partitions per core, or ``_MIN_SKETCH_TASKS`` if greater.

    Each aggregation task emits one sketch per group, and a single task merges them. Coalescing
    bounds the number of sketches by cluster size instead of table size, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(2 * num_cores, _MIN_SKETCH_TASKS))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
