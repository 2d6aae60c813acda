"""Pump risk scoring from sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    lit,
    try_divide,
)

from fieldmart.functions.exact import cast_decimals_to_double, mean, round_score
from fieldmart.functions.times import hours_between
from fieldmart.operators.intervals import TimedFrame, asof_join
from fieldmart.operators.joins import lookup_join
from fieldmart.operators.ordered import (
    SUM,
    with_global_row_number,
    with_running_aggregates,
)

# Avoids division by zero in the three-factor score when the fleet-wide maximum is 0.
_EPSILON = 1e-6


def aggregate_pump_condition(readings: DataFrame, **rates: str) -> DataFrame:
    """Compute reading count, max vibration and mean temperature per pump. Supports streaming input.

    Each keyword adds a column of that name: the fraction of readings with the given 0/1 flag set.
    """
    return (
        readings.filter(col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(
            count("*").alias("readings"),
            *[avg(flag).alias(name) for name, flag in rates.items()],
            F.max("vibration").cast("double").alias("max_vibration"),
            mean("temperature").alias("avg_temperature"),
        )
    )


def with_three_factor_risk(
    pump_metrics: DataFrame,
    anomaly_weight: float = 0.5,
    vibration_weight: float = 0.3,
    temperature_weight: float = 0.2,
) -> DataFrame:
    """Add the dashboards' ``risk_score``, based on anomaly rate, vibration and temperature.

    Vibration and temperature are normalized by their maximum across all pumps.
    """
    score = (
        anomaly_weight * col("anomaly_rate")
        + vibration_weight * _normalize_by_max(pump_metrics, "max_vibration", _EPSILON)
        + temperature_weight
        * _normalize_by_max(pump_metrics, "avg_temperature", _EPSILON)
    )
    return pump_metrics.withColumn("risk_score", round_score(score, 4))


def rank_by_two_factor_risk(
    pump_metrics: DataFrame, anomaly_weight: float = 0.6, vibration_weight: float = 0.4
) -> DataFrame:
    """Add the analysts' ``risk_score``, which excludes temperature, and rank pumps by it."""
    vibration = _normalize_by_max(pump_metrics, "max_vibration")
    score = anomaly_weight * col("anomaly_rate") + vibration_weight * vibration
    scored = pump_metrics.drop("avg_temperature").withColumn(
        "risk_score", round_score(score, 3)
    )
    return with_global_row_number(
        scored, [desc_nulls_last("risk_score"), "pump_id"], "risk_rank"
    )


def _normalize_by_max(
    pump_metrics: DataFrame, column: str, epsilon: float = 0.0
) -> Column:
    return try_divide(column, pump_metrics.agg(F.max(column)).scalar() + epsilon)


def with_pump_risk(readings: DataFrame, pump_risk: DataFrame) -> DataFrame:
    """Add the pump's ``risk_score`` to each reading."""
    scores = pump_risk.select("pump_id", "risk_score")
    return cast_decimals_to_double(
        lookup_join(readings, scores, "pump_id", deal_by="record_id")
    )


def build_vibration_series(sensors: DataFrame) -> DataFrame:
    """Number each pump's readings from 1 in timestamp order, with null timestamps last."""
    points = sensors.filter(col("pump_id").isNotNull()).select(
        "record_id", "pump_id", lit(1).alias("point_number"), "timestamp", "vibration"
    )
    order_by = [asc_nulls_last("timestamp"), "record_id"]
    return cast_decimals_to_double(
        with_running_aggregates(points, ["pump_id"], order_by, {"point_number": SUM})
    )


def with_wellhead_telemetry(
    sensors: DataFrame, pumps: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """As-of join each pump reading to its well's latest telemetry and add the telemetry's age."""
    measures = ["pressure_in", "pressure_out", "oil_flow_rate"]
    readings = sensors.select("record_id", "pump_id", "timestamp", "vibration")
    readings_with_well = lookup_join(
        readings, pumps.select("pump_id", "well_id"), "pump_id", deal_by="record_id"
    )
    wellhead = telemetry.select("record_id", "well_id", "timestamp", *measures)
    join_inputs = (
        TimedFrame(df, "record_id", "timestamp")
        for df in (readings_with_well, wellhead)
    )
    joined = asof_join(*join_inputs, "well_id", "latest").select(
        *readings_with_well.columns,
        col("latest.record_id").alias("telemetry_record_id"),
        *[f"latest.{name}" for name in measures],
        hours_between("latest.timestamp", "timestamp").alias("age_hours"),
    )
    return cast_decimals_to_double(joined)
