"""Time-window aggregations and as-of joins that avoid range joins.

A range join pairs each failure of a pump with each of its readings, which is quadratic for a
hot key. These operators use window-sized time buckets or running aggregates instead, so every
row is processed a constant number of times. Null keys and timestamps never match.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from fieldmart.functions.times import time_bucket_start, hours_interval
from fieldmart.operators.joins import lookup_join
from fieldmart.operators.ordered import (
    MAX,
    SUM,
    MergeableAggregate,
    build_aggregate_columns,
    with_running_aggregates,
)


class TimedFrame(NamedTuple):
    """A DataFrame with the names of its unique ID and timestamp columns."""

    rows: DataFrame
    id: str
    time: str

    def placed(self, key: str) -> DataFrame:
        """Return the rows with a non-null key and timestamp."""
        return self.rows.filter(col(key).isNotNull() & col(self.time).isNotNull())


def aggregate_lookback(
    events: TimedFrame,
    readings: TimedFrame,
    key: str,
    hours: int,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate the readings that share each event's key over ``[time - hours, time)``.

    The window spans the start of the event's time bucket and the end of the previous bucket, so
    each event combines one forward and one backward running aggregate. The result has the event
    ID and the columns in ``aggregates``, which are null if the window has no readings.
    """
    is_forward = col("_forwards")
    time = col("_time")
    is_reading = col(events.id).isNull()
    partition_keys = [key, "_block", "_forwards"]
    window_bounds = _explode_window_bounds(events, key, hours)
    bucketed = readings.placed(key).withColumn(
        "_block", time_bucket_start(readings.time, hours)
    )
    per_timestamp = (
        lookup_join(
            bucketed,
            window_bounds.select(partition_keys).distinct(),
            partition_keys[:2],
            "inner",
            deal_by=readings.id,
        )
        .groupBy(*partition_keys, col(readings.time).alias("_time"))
        .agg(*build_aggregate_columns(aggregates))
    )
    # Break timestamp ties so readings at the window end are excluded and those at the start included.
    order_by = [
        when(is_forward, time).asc(),
        when(~is_forward, time).desc(),
        is_forward == is_reading,
        events.id,
    ]
    timeline = per_timestamp.unionByName(window_bounds, allowMissingColumns=True)
    partial_aggregates = with_running_aggregates(
        timeline, partition_keys, order_by, aggregates
    ).filter(~is_reading)
    return partial_aggregates.groupBy(events.id).agg(
        *build_aggregate_columns(aggregates)
    )


def asof_join(
    events: TimedFrame, readings: TimedFrame, key: str, output_col: str
) -> DataFrame:
    """Add the key's latest reading at or before each event as the struct ``output_col``.

    The lookback is unbounded and ties go to the highest ID. The struct is null without a match.
    """
    value_cols = readings.rows.drop(key, readings.time, readings.id).columns
    reading_rows = readings.placed(key).select(
        key,
        col(readings.time).alias(events.time),
        col(readings.id).alias(events.id),
        struct(readings.time, readings.id, *value_cols).alias(output_col),
    )
    event_rows = events.rows.withColumn("_is_event", lit(True))
    timeline = event_rows.unionByName(reading_rows, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline, [key], [events.time, "_is_event", events.id], {output_col: MAX}
    )
    return forward_filled.filter("_is_event").drop("_is_event")


def flag_upcoming_event(
    readings: TimedFrame, events: TimedFrame, key: str, hours: int, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, true if an event with the same key follows within ``hours``.

    Only two events need checking: the last in the reading's time bucket and the first in the next.
    Readings with a null key or timestamp are dropped.
    """
    is_forward = col("_forwards")
    time = col("_time")
    bucket_bounds = (
        _explode_window_bounds(events, key, hours)
        .groupBy(key, "_block")
        .agg(
            F.max(when(is_forward, time)).alias("_last_end"),
            F.min(when(~is_forward, time)).alias("_first_start"),
        )
    )
    bucketed = readings.placed(key).withColumn(
        "_block", time_bucket_start(readings.time, hours)
    )
    reading_time = col(readings.time)
    in_window = (reading_time < col("_last_end")) | (
        reading_time >= col("_first_start")
    )
    return lookup_join(
        bucketed, bucket_bounds, [key, "_block"], deal_by=readings.id
    ).select(*readings.rows.columns, coalesce(in_window, lit(False)).alias(output_col))


def _explode_window_bounds(events: TimedFrame, key: str, hours: int) -> DataFrame:
    """Explode each event into two rows: its lookback window's end (``_forwards``) and start."""
    window_end = col(events.time)
    return (
        events.placed(key)
        .withColumn("_forwards", explode(lit([True, False])))
        .withColumn(
            "_time",
            when(col("_forwards"), window_end).otherwise(
                window_end - hours_interval(hours)
            ),
        )
        .select(
            key,
            time_bucket_start("_time", hours).alias("_block"),
            "_forwards",
            "_time",
            events.id,
        )
    )


def with_trailing_sums(
    readings: TimedFrame, key: str, hours: int, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add per-key sums of the integer ``value_exprs`` over the ``hours`` before each reading.

    The window includes its start and excludes the reading's own timestamp. Each reading is added
    to a running sum just after its timestamp and subtracted ``hours`` later. Readings with a null
    key or timestamp are dropped.
    """
    # Each exploded row reads the running sum (sign 0), adds to it (1) or subtracts from it (-1).
    sign = col("_sign")
    reading_time = col(readings.time)
    deltas = (
        readings.placed(key)
        .withColumns(dict(value_exprs))
        .withColumn("_sign", explode(lit([0, 1, -1])))
        .withColumns({name: sign * col(name) for name in value_exprs})
        .withColumn(
            readings.time,
            when(sign < 0, reading_time + hours_interval(hours)).otherwise(
                reading_time
            ),
        )
    )
    order_by = [readings.time, sign != 0, readings.id]
    return (
        with_running_aggregates(
            deltas, [key], order_by, dict.fromkeys(value_exprs, SUM)
        )
        .filter(sign == 0)
        .drop("_sign")
    )
