"""Plain Parquet datasets partitioned by date or by another column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import StructType

from fieldmart.runtime import materialize_table
from fieldmart.sources.files import CommitLog, Record, count_matches, exists

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns of ``schema``; return an empty DataFrame if ``path`` is missing."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


class PartitionedTable:
    """A dataset in ``<column>=<value>`` folders, written with dynamic partition overwrite.

    The partition column must have low cardinality, such as dates or bucket numbers, because
    partition lists are kept in memory.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, column: str = "date"
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = column

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read all partitions, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            return read_parquet(self.spark, self.path, self.schema)
        pattern = f"{self.path}/{self.column}={{{','.join(partitions)}}}"
        if not partitions or not count_matches(self.spark, pattern):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(pattern).select(self.schema.names)

    def folder_count(self) -> int:
        return count_matches(self.spark, f"{self.path}/{self.column}=*")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, formatted as in the folder names."""
        values_df = df.select(self.column).dropna().distinct()
        return sorted(
            row[0]
            for row in values_df.select(col(self.column).cast("string")).collect()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, dropping rows with a null partition value.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        (
            df.filter(col(self.column).isNotNull())
            .hint("rebalance", self.column)
            .write.partitionBy(self.column)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite")
        )


class JournaledTable(PartitionedTable):
    """A partitioned dataset with a write-ahead log for read-modify-write updates.

    These updates are not idempotent: after a failure, some partitions may already contain the
    change. New rows are therefore staged and logged before any partition is modified, and an
    interrupted update is completed from the staged rows.
    """

    def recover(self) -> int | None:
        """Complete any interrupted update and return the last applied input position."""
        entry = self._journal.latest()
        if "partitions" in entry:
            self._apply(entry)
        return entry.get("position")

    def start_from(self, df: DataFrame, position: int) -> None:
        """Write the initial load, which needs no staging as it depends on no existing rows."""
        self.replace(self._conform(df))
        self._journal.append({"position": position})

    def rewrite(self, partitions: Sequence[str], df: DataFrame, position: int) -> None:
        """Overwrite ``partitions`` with ``df`` and record the input position.

        Call :meth:`recover` before reading the existing rows.
        """
        if not partitions:
            return
        self._conform(df).write.parquet(self._staging, mode="overwrite")
        entry = {"position": position, "partitions": list(partitions)}
        self._journal.append(entry)
        self._apply(entry)

    def merge(self, df: DataFrame, merge_fn: MergeFunction, position: int) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``."""
        updates_df = materialize_table(df)
        partitions = self.partitions_of(updates_df)
        self.rewrite(partitions, merge_fn(self.read(partitions), updates_df), position)

    def upsert(
        self,
        df: DataFrame,
        key: str,
        position: int,
        resolve_fn: MergeFunction = lambda existing_df, updates_df: updates_df,
    ) -> None:
        """Upsert ``df`` by ``key``. A key must not move between partitions.

        For each key in ``df``, ``resolve_fn`` selects one row from the existing and incoming rows.
        """

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            keys_df = updates_df.select(key).distinct()
            resolved_df = resolve_fn(
                existing_df.join(keys_df, key, "left_semi"), updates_df
            )
            return existing_df.join(keys_df, key, "left_anti").unionByName(resolved_df)

        self.merge(df, apply_updates, position)

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_journal/ledger")

    @property
    def _staging(self) -> str:
        return f"{self.path}/_journal/staged"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema.toNullable())

    def _apply(self, entry: Record) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging)
        self.replace(staged_df)
        for empty_partition in set(entry["partitions"]) - set(
            self.partitions_of(staged_df)
        ):
            folder = f"{self.path}/{self.column}={empty_partition}"
            empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
            empty_df.write.parquet(folder, mode="overwrite")
        self._journal.append({"position": entry["position"]})


def id_range_bucket(key: str, bucket_size_log2: int = 20) -> Column:
    """Return a ``bucket`` partition column for a table with sequential ids but no date.

    Each bucket covers a fixed id range, so its size does not grow with the table. Updates mostly
    affect recent ids and therefore touch few buckets.
    """
    return shiftright(key, bucket_size_log2).alias("bucket")


def write_by_date(df: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the ``date=YYYY-MM-DD`` partitions present in ``df``, keeping all others."""
    table = PartitionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table
