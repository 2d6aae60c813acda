"""Streaming job that joins pump readings to subsequent failure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, date_add, explode
from pyspark.sql.types import StructType

from fieldmart.functions.times import calendar_day
from fieldmart.operators.failures import pre_failure_profiles
from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table
from fieldmart.sources.compaction import AppendOnlyTable
from fieldmart.sources.files import count_matches
from fieldmart.sources.partitioned import JournaledTable
from fieldmart.streaming.job import (
    Inputs,
    StreamJob,
    append_batch,
    output_path,
    build_rewrite_writer,
)

_READING_COLUMNS = [
    "record_id",
    "pump_id",
    "timestamp",
    "vibration",
    "temperature",
    "day",
]
_FAILURE_COLUMNS = ["failure_id", "pump_id", "failure_date", "failure_type", "day"]
_PROFILE_SCHEMA = (
    "failure_id long, pump_id long, failure_date timestamp_ntz, failure_type string,"
    " avg_vibration double, max_vibration double, avg_temperature double, day date"
)
_PUMP_DAY_KEY = ["pump_id", "day"]


def stream_pre_failure(inputs: Inputs, folder: str) -> StreamJob:
    """Incrementally update the sensor profile for the 24 hours before each failure.

    A failure may be logged weeks after its readings, or before them, so a stream-stream join
    would need unbounded state. Instead, each stream is appended to a table partitioned by day,
    regardless of the number of pumps, with files sorted by pump. Each micro-batch finds the
    affected failures and scans only the readings from the failure day and the day before;
    if no failures are affected, no readings are scanned.
    """
    if count_matches(inputs.spark, f"{folder}/{{readings,failures}}/cell=*"):
        raise RuntimeError(
            f"{folder} is filed by ranges of pumps; start the job in a new folder"
        )
    events_df = (
        inputs.stream("pump_sensors")
        .unionByName(inputs.stream("pump_failures"), allowMissingColumns=True)
        .withColumn("day", calendar_day(coalesce("timestamp", "failure_date")))
        .dropna(subset=_PUMP_DAY_KEY)
        .select(*dict.fromkeys(_READING_COLUMNS + _FAILURE_COLUMNS))
    )
    readings, failures = (
        AppendOnlyTable(
            inputs.spark,
            f"{folder}/{name}",
            events_df[columns].schema,
            "day",
            ["pump_id"],
        )
        for name, columns in (
            ("readings", _READING_COLUMNS),
            ("failures", _FAILURE_COLUMNS),
        )
    )
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    profiles = JournaledTable(inputs.spark, output_path(folder), schema, "day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(readings, batch_df.filter(col("failure_id").isNull()))
        append_batch(failures, batch_df.filter(col("failure_id").isNotNull()))
        affected_df = materialize_table(
            _read_adjacent_days(batch_df, +1, failures, "failure_id")
        )
        if affected_df.isEmpty():
            return
        updates_df = pre_failure_profiles(
            _read_adjacent_days(affected_df, -1, readings, "record_id"), affected_df
        )
        profiles.upsert(
            updates_df.withColumn("day", calendar_day("failure_date")),
            "failure_id",
            batch_id,
        )

    writer = build_rewrite_writer(events_df, profiles, process_batch)
    return StreamJob(folder, writer, lambda: profiles.read().drop("day"))


def _read_adjacent_days(
    events_df: DataFrame, day_offset: int, table: AppendOnlyTable, key: str
) -> DataFrame:
    """Read the rows for each event's pump on the event day and on that day plus ``day_offset``.

    The result is deduplicated because a replayed micro-batch is appended twice.
    """
    days = explode(array("day", date_add("day", day_offset))).alias("day")
    keys_df = materialize_table(events_df.select("pump_id", days).distinct())
    min_id, max_id = keys_df.select(F.min("pump_id"), F.max("pump_id")).first()
    candidates_df = table.read(table.partitions_of(keys_df)).filter(
        col("pump_id").between(min_id, max_id)
    )
    return lookup_join(
        candidates_df, keys_df, _PUMP_DAY_KEY, "left_semi", deal_by=key
    ).distinct()
