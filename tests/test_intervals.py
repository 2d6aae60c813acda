"""Check interval operators against brute force, including windows that don't divide a day evenly."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from fieldmart.operators.intervals import (
    TimedFrame,
    flag_upcoming_event,
    aggregate_lookback,
    with_trailing_sums,
)
from fieldmart.operators.ordered import MAX, SUM

pytestmark = [
    pytest.mark.usefixtures("as_if_large"),
    pytest.mark.parametrize("hours", [5, 24]),
]


def generate_timestamped_rows(count, seed):
    """Generate rows timestamped on the hour (+/- 1 microsecond) before and after the Unix epoch."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(
            hours=rng.randint(-40, 40), microseconds=rng.choice([0, 0, 1, -1])
        )
        return rng.choice([None] + [datetime(1970, 1, 1) + offset] * 15)

    keys = [1, 1, 2, 3, None]
    return [
        (n, rng.choice(keys), random_timestamp(), rng.randint(1, 999))
        for n in range(count)
    ]


READINGS = generate_timestamped_rows(300, 1)
EVENTS = generate_timestamped_rows(40, 2)


def create_timed_input(spark, rows, id_column):
    schema = f"{id_column} long, key long, at timestamp_ntz, value long"
    return TimedFrame(spark.createDataFrame(rows, schema), id_column, "at")


def get_readings_in_window(key, end, hours):
    if key is None or end is None:
        return []
    start = end - timedelta(hours=hours)
    return [
        row for row in READINGS if row[1] == key and row[2] and start <= row[2] < end
    ]


def test_aggregate_lookback(spark, hours):
    readings = create_timed_input(spark, READINGS, "reading")
    readings = readings._replace(rows=readings.rows.withColumn("peak", col("value")))
    aggregations = {"value": SUM, "peak": MAX}
    result_df = aggregate_lookback(
        create_timed_input(spark, EVENTS, "event"), readings, "key", hours, aggregations
    )

    expected = []
    for event_id, key, ts, _ in EVENTS:
        if key and ts:
            values = [row[3] for row in get_readings_in_window(key, ts, hours)]
            expected.append((event_id, sum(values) or None, max(values, default=None)))
    assert sorted(result_df.collect()) == expected


def test_flag_upcoming_event(spark, hours):
    readings = create_timed_input(spark, READINGS, "reading")
    events = create_timed_input(spark, EVENTS, "event")
    result_df = flag_upcoming_event(readings, events, "key", hours, "soon").select(
        "reading", "soon"
    )

    flagged_ids = {
        row[0]
        for _, key, ts, _ in EVENTS
        for row in get_readings_in_window(key, ts, hours)
    }
    assert sorted(result_df.collect()) == [
        (n, n in flagged_ids) for n, key, ts, _ in READINGS if key and ts
    ]


def test_trailing_sums(spark, hours):
    result_df = with_trailing_sums(
        create_timed_input(spark, READINGS, "reading"),
        "key",
        hours,
        {"sum": col("value")},
    )

    assert sorted(result_df.collect()) == [
        (
            n,
            key,
            ts,
            value,
            sum(row[3] for row in get_readings_in_window(key, ts, hours)),
        )
        for n, key, ts, value in READINGS
        if key and ts
    ]
