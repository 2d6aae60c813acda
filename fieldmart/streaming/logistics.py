"""Streaming job for deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldmart.operators.logistics import enrich_deliveries
from fieldmart.sources.partitioned import create_empty_df, read_parquet
from fieldmart.streaming.job import Inputs, StreamJob, output_path


def stream_logistics_mart(inputs: Inputs, folder: str) -> StreamJob:
    """Append each delivery exactly once, enriched with driver, vehicle, cost per km and delay flag.

    Each micro-batch is joined as a static DataFrame, so skewed driver keys can be spread across
    tasks. Each batch is written to its own directory, which is overwritten on replay.
    """
    deliveries_df = inputs.stream("deliveries")
    path = output_path(folder)

    def enrich(df: DataFrame) -> DataFrame:
        return enrich_deliveries(df, inputs.table("drivers"), inputs.table("vehicles"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enrich(batch_df).write.parquet(f"{path}/batch={batch_id}", mode="overwrite")

    def read_output() -> DataFrame:
        schema = enrich(create_empty_df(inputs.spark, deliveries_df.schema)).schema
        return read_parquet(inputs.spark, path, schema)

    return StreamJob(
        folder, deliveries_df.writeStream.foreachBatch(process_batch), read_output
    )
