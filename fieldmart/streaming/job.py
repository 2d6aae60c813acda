"""Shared input sources, sinks and execution helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldmart.runtime import scratch_scope
from fieldmart.sources.compaction import AppendOnlyTable
from fieldmart.sources.partitioned import JournaledTable, read_parquet
from fieldmart.sources.schemas import SPECS
from fieldmart.sources.tables import read_table

# Compaction threshold, as a multiple of a partition's target file count.
_MAX_EXCESS_FILES = 32


@dataclass(frozen=True)
class Inputs:
    """Input locations for a streaming job.

    New rows arrive as Parquet files in ``<landing>/<table>``. Static tables and historical
    training data are read from the batch ``source``.
    """

    spark: SparkSession
    landing: str
    source: str
    files_per_batch: int = 1000

    def stream(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SPECS[table_name].schema)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.landing}/{table_name}")

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.source, table_name)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a reader for its output table.

    The checkpoint is stored in the job's folder, so a job recreated with the same folder
    resumes where the previous run stopped, without losing or duplicating rows.
    """

    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files every ``interval``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger_options).start()


def output_path(folder: str) -> str:
    return f"{folder}/table"


def build_append_job(stream_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each row exactly once using Spark's file sink."""
    path = output_path(folder)
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        folder,
        writer,
        lambda: read_parquet(stream_df.sparkSession, path, stream_df.schema),
    )


def build_rewrite_writer(
    stream_df: DataFrame,
    table: JournaledTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an idempotent writer that calls ``process_batch`` to rewrite ``table`` per micro-batch.

    Spark may replay the last batch after a restart. The batch ID serves as the table's journal
    position, so an already committed batch is not applied again.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.recover()
        if last_batch_id is None or last_batch_id < batch_id:
            with scratch_scope(table.spark):
                process_batch(batch_df, batch_id)
        elif last_batch_id == batch_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(f"{table.path} is ahead of the stream's checkpoint")

    return stream_df.writeStream.foreachBatch(process_batch_once)


def append_batch(table: AppendOnlyTable, batch_df: DataFrame) -> None:
    """Append a batch and compact any affected partitions that have too many files."""
    if affected_partitions := table.partitions_of(batch_df):
        table.append(batch_df)
        table.compact(partitions=affected_partitions, excess=_MAX_EXCESS_FILES)
