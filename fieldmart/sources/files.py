"""Small JSON records and scratch folders, on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split_part

Record = dict[str, Any]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def count_matches(spark: SparkSession, pattern: str) -> int:
    return len(_glob(spark, pattern))


def get_file_stats_by_folder(
    spark: SparkSession, pattern: str
) -> dict[str, tuple[int, int]]:
    """Map the name of each folder matching a glob to its data file count and total bytes."""
    if not count_matches(spark, pattern):
        return {}
    files_df = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    # Only metadata is read, so the partition count does not need to scale with file size.
    metadata_df = files_df.select("path", "length").coalesce(
        spark.sparkContext.defaultParallelism
    )
    by_folder = metadata_df.groupBy(split_part("path", lit("/"), lit(-2)))
    return {
        row[0]: row[1:] for row in by_folder.agg(count("*"), F.sum("length")).collect()
    }


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> Record:
    return json.loads(read_bytes(spark, path))


def create_record(spark: SparkSession, path: str, record: Record) -> None:
    """Atomically create a JSON file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


class ScratchFolder:
    """A uniquely named temporary folder, deleted when Spark exits if not removed earlier."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "scratch"
    ) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def keep(self) -> None:
        """Make the folder permanent."""
        self._system.cancelDeleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


class CommitLog:
    """A folder of versioned JSON records, where the latest holds the current state.

    A job commits its work atomically by appending a record. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> Record:
        """Return the latest record, or an empty dict if the log is empty."""
        return self._before(self._length())

    def append(self, record: Record) -> None:
        create_record(self._spark, self._path(self._length()), record)

    def amend(self, changes: Record) -> None:
        """Append the latest record merged with ``changes``. Fails on a concurrent append."""
        version = self._length()
        create_record(self._spark, self._path(version), self._before(version) | changes)

    def _before(self, version: int) -> Record:
        return read_record(self._spark, self._path(version - 1)) if version else {}

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _length(self) -> int:
        """Count the records. Versions are contiguous, so a binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._path(version))

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, lo=low, key=is_missing)
