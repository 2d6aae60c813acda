"""Streaming jobs for well telemetry, production reports and uploaded corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldmart.operators import feed
from fieldmart.operators.telemetry import DAILY_COLUMNS
from fieldmart.operators.wells import aggregate_dashboard_metrics, with_well_name
from fieldmart.plans.lake import daily_telemetry_table, fold_readings
from fieldmart.runtime import materialize_table
from fieldmart.sources.partitioned import JournaledTable, id_range_bucket, read_parquet
from fieldmart.sources.schemas import PRODUCTION_FEED
from fieldmart.streaming.job import Inputs, StreamJob, output_path, build_rewrite_writer


def stream_telemetry_daily(inputs: Inputs, folder: str) -> StreamJob:
    """Incrementally update the daily telemetry averages for each well.

    Running sums are stored in the table rather than the state store to avoid unbounded state
    growth. Each micro-batch reads and rewrites only the date partitions it has readings for.
    """
    readings_df = inputs.stream("well_telemetry")
    daily_table = daily_telemetry_table(readings_df, output_path(folder))
    writer = build_rewrite_writer(
        readings_df,
        daily_table,
        lambda df, batch_id: fold_readings(daily_table, df, batch_id),
    )
    return StreamJob(folder, writer, lambda: daily_table.read().select(DAILY_COLUMNS))


def stream_well_kpi(inputs: Inputs, folder: str) -> StreamJob:
    """Upsert the KPIs of each producing well. The state holds one row of running sums per well."""

    def with_name_and_bucket(df: DataFrame) -> DataFrame:
        return with_well_name(df, inputs.table("wells")).select(
            "*", id_range_bucket("well_id")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so every partition commits its state, even if the join would skip it.
        kpi_table.upsert(
            with_name_and_bucket(materialize_table(batch_df)), "well_id", batch_id
        )

    metrics_df = aggregate_dashboard_metrics(inputs.stream("production"))
    kpi_table = JournaledTable(
        inputs.spark,
        output_path(folder),
        with_name_and_bucket(metrics_df).schema,
        "bucket",
    )
    writer = build_rewrite_writer(metrics_df, kpi_table, process_batch).outputMode(
        "update"
    )
    return StreamJob(folder, writer, lambda: kpi_table.read().drop("bucket"))


def stream_feed_upsert(inputs: Inputs, folder: str) -> StreamJob:
    """Upsert the latest valid version of each uploaded report, regardless of arrival order.

    Rejected lines are quarantined and can be read with :func:`read_quarantined_lines`.
    """

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.select(
            "prod_id", *df.drop("prod_id").columns, id_range_bucket("prod_id")
        )

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return feed.get_latest_versions(existing_df.unionByName(incoming_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize_table(
            feed.validate_feed_lines(batch_df, inputs.table("wells"))
        )
        quarantine_path = f"{folder}/rejected/batch={batch_id}"
        feed.get_rejected_lines(validated_df).write.parquet(
            quarantine_path, mode="overwrite"
        )
        reports_table.upsert(
            with_bucket(feed.get_accepted_lines(validated_df)),
            "prod_id",
            batch_id,
            merge_latest,
        )

    lines_df = inputs.stream("production_feed")
    schema = with_bucket(feed.parse_feed_lines(lines_df)).schema
    reports_table = JournaledTable(inputs.spark, output_path(folder), schema, "bucket")
    writer = build_rewrite_writer(lines_df, reports_table, process_batch)
    return StreamJob(folder, writer, lambda: reports_table.read().drop("bucket"))


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct lines rejected by :func:`stream_feed_upsert`, with raw text and reason."""
    schema = StructType(list(PRODUCTION_FEED.schema)).add("reject_reason", "string")
    return read_parquet(spark, f"{folder}/rejected", schema).distinct()
