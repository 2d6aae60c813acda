"""Append-only partitioned tables with small-file compaction."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod
from pyspark.sql.types import StructType

from fieldmart.operators.reshape import create_literal_df
from fieldmart.sources.files import (
    CommitLog,
    Record,
    count_matches,
    get_file_stats_by_folder,
)
from fieldmart.sources.partitioned import PartitionedTable

TARGET_BYTES = 128 << 20

# The value Spark uses in the directory name when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AppendOnlyTable(PartitionedTable):
    """A partitioned table where each batch appends files, at a cost independent of table size.

    :meth:`compact` stages the compacted files and records its plan in a commit log before
    overwriting any partition. While that plan is pending, :meth:`read` serves those partitions from
    staging, so it returns every row exactly once even if compaction is interrupted. Rows with a
    null partition value are preserved.

    Each file is sorted by ``order`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str = "date",
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_column)
        self.order = order

    @classmethod
    def open_dated(cls, spark: SparkSession, path: str) -> AppendOnlyTable:
        """Open a date-partitioned table, merging the schemas of its files."""
        table = cls(spark, path, StructType().add("date", "date"))
        roots = [path, table._merged.path] if table._journal.latest() else [path]
        patterns = [f"{root}/date=*" for root in roots]
        if matched_patterns := [
            pattern for pattern in patterns if count_matches(spark, pattern)
        ]:
            df = spark.read.parquet(
                *matched_patterns, mergeSchema=True, recursiveFileLookup=True
            )
            table.schema = StructType([*df.drop("date").schema, *table.schema])
        return table

    def append(self, df: DataFrame) -> None:
        self._finish()
        rebalanced_df = df.select(self.schema.names).hint("rebalance", self.column)
        writer = rebalanced_df.sortWithinPartitions(self.column, *self.order).write
        writer.partitionBy(self.column).parquet(self.path, mode="append")

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        df = super().read(partitions)
        pending_plan = self._journal.latest()
        if not pending_plan:
            return df
        staged_df = self._merged.read(partitions)
        return df.filter(~self._folder_name().isin(*pending_plan)).union(staged_df)

    def file_counts(
        self, partitions: Sequence[str] | None = None
    ) -> dict[str, tuple[int, int]]:
        """Return the data file count and total size in bytes for each partition."""
        partition_glob = "*" if partitions is None else f"{{{','.join(partitions)}}}"
        stats_by_folder = get_file_stats_by_folder(
            self.spark, f"{self.path}/{self.column}={partition_glob}"
        )
        return {
            folder.partition("=")[2]: stats for folder, stats in stats_by_folder.items()
        }

    def compact(
        self,
        target_bytes: int = TARGET_BYTES,
        partitions: Sequence[str] | None = None,
        excess: int = 2,
    ) -> None:
        """Compact each partition that has at least ``excess`` times its target file count.

        Other partitions are untouched. Merging small files reduces their total size, so compaction
        repeats until no partition qualifies, which makes a rerun a no-op.
        """
        self._finish()
        while True:
            plan = {
                partition: target_files
                for partition, (num_files, total_bytes) in self.file_counts(
                    partitions
                ).items()
                if num_files
                >= max(excess, 2)
                * (target_files := math.ceil(total_bytes / target_bytes))
            }
            if not plan:
                return
            self._write(self.read(list(plan)), plan, self._merged.path, "static")
            self._journal.append(plan)
            self._finish()

    def _finish(self) -> None:
        """Complete any pending compaction by replacing the original files with the staged data."""
        if plan := self._journal.latest():
            self.install(plan)
            self._journal.append({})

    def install(self, plan: Record) -> None:
        """Overwrite the partitions in ``plan`` with their staged rows. This is idempotent."""
        self._write(self._merged.read(list(plan)), plan, self.path, "dynamic")

    def _write(
        self, df: DataFrame, plan: Mapping[str, int], path: str, overwrite_mode: str
    ) -> None:
        """Write each partition as its planned number of files, using one task per file."""
        task_ranges = [
            {"_folder": partition, "_first": first_task_id, "_files": num_files}
            for (partition, num_files), first_task_id in zip(
                plan.items(), accumulate(plan.values(), initial=0)
            )
        ]
        task_ranges_df = create_literal_df(
            self.spark, task_ranges, "_folder string, _first int, _files int"
        )
        task_id = col("_first") + pmod(F.hash(*df.columns), "_files")
        (
            df.join(broadcast(task_ranges_df), self._folder_name() == col("_folder"))
            .repartitionById(sum(plan.values()), task_id)
            .select(*df.drop(self.column).columns, col("_folder").alias(self.column))
            .sortWithinPartitions(self.column, *self.order)
            .write.partitionBy(self.column)
            .option("partitionOverwriteMode", overwrite_mode)
            .parquet(path, mode="overwrite")
        )

    def _folder_name(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit(NULL_PARTITION))

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_compaction/ledger")

    @property
    def _merged(self) -> PartitionedTable:
        path = f"{self.path}/_compaction/merged"
        return PartitionedTable(self.spark, path, self.schema, self.column)
