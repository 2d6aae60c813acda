"""Named Parquet tables with atomic multi-table commits.

Spark commits one table at a time. A release therefore writes its tables to its own folder and
makes them visible to readers with a single commit log record. An interrupted release is never
referenced, so it needs no rollback and the previous tables stay readable.
Tables can be partitioned into buckets; a release then writes only the changed buckets and
references the others in place.

A release deletes only its own discarded staging data; :meth:`Warehouse.unused_folders` lists the
folders that can be removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldmart.runtime import run_concurrently
from fieldmart.sources.files import CommitLog, Record, ScratchFolder, glob_paths
from fieldmart.sources.partitioned import create_empty_df


def _open(spark: SparkSession, root: str, entry: Record) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    folders = [f"{root}/{folder}" for folder in _get_entry_folders(entry)]
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def _read_matching_buckets(
    root: str, entry: Record, df: DataFrame, bucket: Column
) -> DataFrame:
    """Read the buckets present in ``df``, or the full table if it is not bucketed yet."""
    if "buckets" in entry:
        bucket_ids = {
            str(bucket_id) for (bucket_id,) in df.select(bucket).distinct().collect()
        }
        entry = entry | {
            "buckets": {
                b: path for b, path in entry["buckets"].items() if b in bucket_ids
            }
        }
    return _open(df.sparkSession, root, entry)


def _get_entry_folders(entry: Record) -> list[str]:
    return list(entry["buckets"].values()) if "buckets" in entry else [entry["folder"]]


class Release:
    """Uncommitted tables and folders that are not yet visible to readers."""

    def __init__(
        self, spark: SparkSession, root: str, published: Mapping[str, Record]
    ) -> None:
        self._spark = spark
        self._root = root
        self._published = published
        self._folder = f"releases/{uuid.uuid4().hex}"
        self.entries: dict[str, Record] = {}

    def folder(self, name: str) -> str:
        """Reserve a folder, e.g. for a model that is published with the tables."""
        self.entries[name] = {"folder": f"{self._folder}/{name}"}
        return f"{self._root}/{self._folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the release and read it back for use by downstream tables."""
        df.write.parquet(self.folder(name))
        self.entries[name]["schema"] = df.schema.jsonValue()
        return _open(self._spark, self._root, self.entries[name])

    def write_checked(
        self,
        name: str,
        df: DataFrame,
        schema: StructType,
        correct_fn: Callable[[DataFrame], DataFrame | None],
    ) -> DataFrame:
        """Like :meth:`write`, for data that is expensive to compute and not yet validated.

        ``df`` is staged and passed to ``correct_fn``, which returns the rows to write instead. If
        it returns None, the staged data becomes the table, exposing the columns of ``schema``.
        """
        staging = ScratchFolder(self._spark, f"{self._root}/{self._folder}", name)
        df.write.parquet(staging.path, mode="append")
        corrected_df = correct_fn(
            self._spark.read.schema(df.schema).parquet(staging.path)
        )
        if corrected_df is not None:
            written_df = self.write(name, corrected_df)
            staging.remove()
            return written_df
        staging.keep()
        folder = staging.path.removeprefix(f"{self._root}/")
        self.entries[name] = {"folder": folder, "schema": schema.jsonValue()}
        return _open(self._spark, self._root, self.entries[name])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        written = run_concurrently(
            self._spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written))

    def write_buckets(self, name: str, df: DataFrame, bucket: Column) -> None:
        """Replace the buckets present in ``df``, keeping the table's other buckets."""
        folder = f"{self._folder}/{name}"
        bucketed_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{self._root}/{folder}")
        bucket_paths = glob_paths(self._spark, f"{self._root}/{folder}/bucket=*")
        bucket_ids = (path.rpartition("=")[2] for path in bucket_paths)
        existing_buckets = self._published.get(name, {}).get("buckets", {})
        buckets = existing_buckets | {b: f"{folder}/bucket={b}" for b in bucket_ids}
        self.entries[name] = {"schema": df.schema.jsonValue(), "buckets": buckets}

    def merge_buckets(
        self,
        name: str,
        df: DataFrame,
        bucket: Column,
        merge_fn: Callable[..., DataFrame],
    ) -> None:
        """Replace the buckets present in ``df`` with ``merge_fn(existing_df, df)``."""
        entry = self._published.get(name)
        existing_df = (
            _read_matching_buckets(self._root, entry, df, bucket)
            if entry
            else df.limit(0)
        )
        self.write_buckets(name, merge_fn(existing_df, df), bucket)


class Warehouse:
    """The published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._ledger = CommitLog(spark, f"{root}/ledger")

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Open a release and commit it if the block succeeds. Other tables are unchanged."""
        release = Release(self._spark, self._root, self._ledger.latest())
        yield release
        self._ledger.amend(release.entries)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace ``tables`` in one release and read them back."""
        with self.release() as release:
            return release.write_all(tables)

    def __contains__(self, name: str) -> bool:
        return name in self._ledger.latest()

    def read(self, name: str) -> DataFrame:
        return _open(self._spark, self._root, self._entry(name))

    def read_buckets(self, name: str, df: DataFrame, bucket: Column) -> DataFrame:
        """Read a table, pruned to the buckets present in ``df``."""
        return _read_matching_buckets(self._root, self._entry(name), df, bucket)

    def folder(self, name: str) -> str:
        """Return the path to the current version of a table or model."""
        return f"{self._root}/{self._entry(name)['folder']}"

    def tables(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of all tables, unaffected by later releases."""
        return {
            name: _open(self._spark, self._root, entry)
            for name, entry in self._ledger.latest().items()
            if "schema" in entry
        }

    def create_views(self) -> None:
        """Register each current table as a temporary view of the same name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from superseded or interrupted releases, for manual cleanup.

        Call only when no release is in progress, and let active readers finish before deleting.
        """
        current = {
            folder
            for entry in self._ledger.latest().values()
            for folder in _get_entry_folders(entry)
        }
        bucket_parents = {
            folder.rpartition("/")[0] for folder in current if "/bucket=" in folder
        }
        patterns = [
            "releases/*/*",
            *(f"{folder}/bucket=*" for folder in bucket_parents),
        ]
        candidates = (
            path
            for pattern in patterns
            for path in glob_paths(self._spark, f"{self._root}/{pattern}")
        )
        referenced = current | bucket_parents
        return [
            path
            for path in candidates
            if path[path.rindex("releases/") :] not in referenced
        ]

    def _entry(self, name: str) -> Record:
        entry = self._ledger.latest().get(name)
        if entry is None:
            raise LookupError(f"{name} has not been published in {self._root}")
        return entry
