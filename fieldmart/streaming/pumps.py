"""Streaming jobs that score pump readings with models pre-trained on historical data.

Each model is fitted when its job is first created and persisted in the job's folder. Restarts
reload it, so a reading gets the same score regardless of when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from fieldmart.functions.exact import coalesce_zero
from fieldmart.functions.times import calendar_day
from fieldmart.models.baseline import Baseline
from fieldmart.models.isolation_forest import IsolationForest
from fieldmart.operators.anomalies import READING_COLUMNS
from fieldmart.operators.pumps import aggregate_pump_condition, with_three_factor_risk
from fieldmart.plans.pumps import ISOLATION_COLUMNS
from fieldmart.runtime import materialize_table, scratch_scope
from fieldmart.sources.compaction import AppendOnlyTable
from fieldmart.sources.files import CommitLog
from fieldmart.sources.partitioned import (
    JournaledTable,
    PartitionedTable,
    id_range_bucket,
    create_empty_df,
)
from fieldmart.sources.warehouse import Warehouse
from fieldmart.streaming.job import (
    Inputs,
    StreamJob,
    build_append_job,
    append_batch,
    output_path,
    build_rewrite_writer,
)

_DAILY_COUNTS_SCHEMA = "date date, readings long, anomalies long, affected_pumps long"


def stream_sensor_alerts(inputs: Inputs, folder: str) -> StreamJob:
    """Append an alert for each z-score anomaly, including its most anomalous measure."""
    baseline = _load_baseline(inputs, folder)
    anomalies_df = baseline.flag(inputs.stream("pump_sensors")).filter(
        col("zscore_anomaly") == 1
    )
    measure_col = baseline.strangest_measure().alias("measure")
    return build_append_job(
        anomalies_df.select(*READING_COLUMNS, measure_col, "max_abs_z"), folder
    )


def stream_isolation_scores(inputs: Inputs, folder: str) -> StreamJob:
    """Append each reading's anomaly score and flag from the persisted isolation forest."""
    scored_df = _load_forest(inputs, folder).score(inputs.stream("pump_sensors"))
    return build_append_job(scored_df.select(ISOLATION_COLUMNS), folder)


def stream_anomalies_per_day(inputs: Inputs, folder: str) -> StreamJob:
    """Maintain daily counts of readings, z-score anomalies and distinct affected pumps.

    An exact distinct count must retain each day's pump IDs for as long as late data can arrive.
    They are stored in a date-partitioned table rather than the state store, and each micro-batch
    appends only new (date, pump_id) pairs.
    """
    flagged = _load_baseline(inputs, folder).flag(inputs.stream("pump_sensors"))
    template_df = _count_by_pump_day(flagged)
    join_keys = ["date", "pump_id"]
    pump_days_table = AppendOnlyTable(
        inputs.spark, f"{folder}/pump_days", template_df.select(join_keys).schema
    )
    daily_table = JournaledTable(
        inputs.spark, output_path(folder), StructType.fromDDL(_DAILY_COUNTS_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize_table(_count_by_pump_day(batch_df))
        dates = daily_table.partitions_of(incoming_df)
        new_keys_df = (
            incoming_df.select(join_keys)
            .dropna()
            .join(pump_days_table.read(dates), join_keys, "left_anti")
        )
        append_batch(pump_days_table, materialize_table(new_keys_df))

        # Recount the stored pumps instead of incrementing, so the count stays correct on replay.
        pumps_df = pump_days_table.read(dates).select(
            "date", lit(1).alias("affected_pumps")
        )
        counts_df = (
            daily_table.read(dates)
            .drop("affected_pumps")
            .unionByName(incoming_df.drop("pump_id"))
        )
        sum_exprs = [
            coalesce_zero(F.sum(name)).alias(name)
            for name in daily_table.schema.names[1:]
        ]
        totals_df = (
            counts_df.unionByName(pumps_df, allowMissingColumns=True)
            .groupBy("date")
            .agg(*sum_exprs)
        )
        daily_table.rewrite(dates, totals_df, batch_id)

    return StreamJob(
        folder,
        build_rewrite_writer(flagged, daily_table, process_batch),
        daily_table.read,
    )


def _count_by_pump_day(flagged: DataFrame) -> DataFrame:
    """Count readings and anomalies by date and pump. Normal readings get a null ``pump_id``."""
    anomaly_flag = col("zscore_anomaly")
    return (
        flagged.filter(col("timestamp").isNotNull())
        .groupBy(
            calendar_day("timestamp").alias("date"),
            when(anomaly_flag == 1, col("pump_id")).alias("pump_id"),
        )
        .agg(count("*").alias("readings"), F.sum(anomaly_flag).alias("anomalies"))
    )


def stream_pump_risk(inputs: Inputs, folder: str) -> StreamJob:
    """Maintain each pump's three-factor risk score, based on z-score anomalies.

    The state holds one row of running sums per pump. Scores are normalized by fleet-wide maximums,
    which any reading can change, so every micro-batch rescores all pumps.
    """
    flagged = _load_baseline(inputs, folder).flag(inputs.stream("pump_sensors"))
    condition_df = aggregate_pump_condition(flagged, anomaly_rate="zscore_anomaly")

    def with_risk_and_bucket(df: DataFrame) -> DataFrame:
        return with_three_factor_risk(df).select("*", id_range_bucket("pump_id"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(inputs.spark):
            risk_table.replace(with_risk_and_bucket(materialize_table(batch_df)))

    schema = with_risk_and_bucket(
        create_empty_df(inputs.spark, condition_df.schema)
    ).schema
    risk_table = PartitionedTable(inputs.spark, output_path(folder), schema, "bucket")
    writer = condition_df.writeStream.outputMode("complete").foreachBatch(process_batch)
    return StreamJob(folder, writer, lambda: risk_table.read().drop("bucket"))


def _load_baseline(inputs: Inputs, folder: str) -> Baseline:
    commit_log = CommitLog(inputs.spark, f"{folder}/baseline")
    if not commit_log.latest():
        commit_log.append(Baseline.fit(inputs.table("pump_sensors")).to_record())
    return Baseline.from_record(commit_log.latest())


def _load_forest(inputs: Inputs, folder: str) -> IsolationForest:
    model_store = Warehouse(inputs.spark, f"{folder}/models")
    if "forest" not in model_store:
        forest, _ = IsolationForest.fit_and_score(
            inputs.table("pump_sensors"), columns=[]
        )
        with model_store.release() as release:
            forest.save(inputs.spark, release.folder("forest"))
    return IsolationForest.load(inputs.spark, model_store.folder("forest"))
