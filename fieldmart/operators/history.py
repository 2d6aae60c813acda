"""SCD Type 2 history of production reports, with a validity interval for each version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldmart.operators.ordered import SUM, with_running_aggregates
from fieldmart.runtime import materialize_table
from fieldmart.sources.schemas import SPECS

_VALUE_COLUMNS = SPECS["production"].schema.names[1:]
HISTORY_COLUMNS = [
    "prod_id",
    "version",
    "line_id",
    "valid_from",
    "valid_to",
    *_VALUE_COLUMNS,
]


def build_initial_history(production_df: DataFrame) -> DataFrame:
    """Build the history of uncorrected reports: version 1 with an unbounded validity interval."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    initial_columns = {
        "version": lit(1).cast("long"),
        "line_id": lit(None).cast("long"),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    return production_df.withColumns(initial_columns).select(HISTORY_COLUMNS)


def merge_into_history(history_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Merge parsed lines into the history in version order, including late-arriving lines.

    The lines must not already be in the history. Only affected reports are renumbered, and no
    report's versions have to be processed in a single task.
    """
    affected_ids_df = lines_df.select("prod_id").distinct()
    versions_df = history_df.join(affected_ids_df, "prod_id", "left_semi").unionByName(
        lines_df.withColumnRenamed("received_at", "valid_from"),
        allowMissingColumns=True,
    )
    increments_df = versions_df.withColumn("version", lit(1).cast("long")).drop(
        "valid_to"
    )
    numbered_df = materialize_table(
        with_running_aggregates(
            increments_df, ["prod_id"], ["valid_from", "line_id"], {"version": SUM}
        )
    )
    valid_to_df = numbered_df.select(
        "prod_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    rebuilt_df = numbered_df.join(valid_to_df, ["prod_id", "version"], "left")
    return history_df.join(affected_ids_df, "prod_id", "left_anti").unionByName(
        rebuilt_df
    )


def get_snapshot_as_of(history_df: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return a point-in-time production snapshot, including lines received up to ``as_of``."""
    as_of_ts = lit(str(as_of)).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    not_expired = col("valid_to").isNull() | (as_of_ts < col("valid_to"))
    return history_df.filter(has_started & not_expired).select(
        "prod_id", *_VALUE_COLUMNS
    )
