"""Predict the probability that a pump fails soon after a reading, using the failure log as labels.

A pump's measures drift for a day or more before most failures, so the logistic regression uses
both the level of each measure and its drift from that pump's historical mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fieldmart.functions.exact import coalesce_zero, safe_divide, total
from fieldmart.functions.times import (
    MICROS_PER_HOUR,
    calendar_day,
    epoch_micros,
    from_epoch_micros,
)
from fieldmart.models.logistic import fit_logistic_probability
from fieldmart.operators.failures import WARNING_HOURS, with_failure_label
from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table
from fieldmart.sources.schemas import PUMP_MEASURES

_FEATURES = [
    f"{measure}_{suffix}" for measure in PUMP_MEASURES for suffix in ("level", "drift")
]


def failure_probabilities(
    sensors: DataFrame, failures: DataFrame, horizon_hours: int = WARNING_HOURS
) -> DataFrame:
    """Predict the probability of a failure within ``horizon_hours`` of each reading.

    Readings with a null pump ID or timestamp are dropped. The last quarter of the time range is
    held out as ``is_test``. Training ends ``horizon_hours`` before that cutoff, because the labels
    of later readings would leak failures from the test period.
    """
    timestamp = col("timestamp")
    readings = sensors.filter(col("pump_id").isNotNull() & timestamp.isNotNull())
    time_range = readings.agg(
        coalesce_zero(epoch_micros(F.min(timestamp))),
        coalesce_zero(epoch_micros(F.max(timestamp))),
    )
    min_micros, max_micros = time_range.first()
    cutoff = min_micros + (max_micros - min_micros) * 3 // 4

    examples = materialize_table(
        _with_features(
            with_failure_label(readings, failures, horizon_hours), readings
        ).select(
            "record_id",
            "pump_id",
            "timestamp",
            col("fails_soon").cast("int"),
            (timestamp > from_epoch_micros(cutoff)).alias("is_test"),
            *_FEATURES,
        )
    )
    train_df = examples.filter(
        timestamp <= from_epoch_micros(cutoff - horizon_hours * MICROS_PER_HOUR)
    )
    probability = fit_logistic_probability(train_df, _FEATURES, "fails_soon")
    return examples.withColumn("failure_probability", probability).drop(*_FEATURES)


def _with_features(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each measure's level and drift, imputing nulls with the pump's historical mean."""
    dated_df = df.withColumn("day", calendar_day("timestamp"))
    features = {}
    for measure in PUMP_MEASURES:
        value = col(measure).cast("double")
        historical_mean = col(f"usual_{measure}")
        features[f"{measure}_level"] = coalesce_zero(coalesce(value, historical_mean))
        features[f"{measure}_drift"] = coalesce_zero(value - historical_mean)
    joined_df = lookup_join(
        dated_df, _historical_means(readings), ["pump_id", "day"], deal_by="record_id"
    )
    return joined_df.withColumns(features)


def _historical_means(readings: DataFrame) -> DataFrame:
    """Compute expanding means per pump and day, using only earlier days to avoid leakage.

    Each window partition has one row per day, so its size is bounded by the date range.
    """
    daily_totals = readings.groupBy(
        "pump_id", calendar_day("timestamp").alias("day")
    ).agg(
        *[total(measure).alias(f"{measure}_sum") for measure in PUMP_MEASURES],
        *[count(measure).alias(f"{measure}_count") for measure in PUMP_MEASURES],
    )
    history_window = (
        Window.partitionBy("pump_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_mean(measure: str) -> Column:
        sums = (
            F.sum(f"{measure}_{suffix}").over(history_window)
            for suffix in ("sum", "count")
        )
        return safe_divide(*sums).alias(f"usual_{measure}")

    return daily_totals.select("pump_id", "day", *map(compute_mean, PUMP_MEASURES))
