"""Pump failure analysis: pre-failure readings, alert quality, reliability and production impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from fieldmart.functions.exact import (
    cast_decimals_to_double,
    flag,
    to_hundredths,
    mean,
    coalesce_zero,
    safe_divide,
    total,
)
from fieldmart.functions.times import calendar_day, hours_between
from fieldmart.models.baseline import Baseline
from fieldmart.operators.intervals import (
    TimedFrame,
    flag_upcoming_event,
    aggregate_lookback,
)
from fieldmart.operators.joins import lookup_join
from fieldmart.operators.ordered import MAX, MIN, SUM, MergeableAggregate
from fieldmart.operators.reshape import aggregate_to_rows

WARNING_HOURS = 24
ALERT_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)


def pre_failure_profiles(
    sensors_df: DataFrame, failures_df: DataFrame, lookback_hours: int = WARNING_HOURS
) -> DataFrame:
    """Aggregate vibration and temperature before each failure, omitting empty lookback windows."""
    aggregates_df = _aggregate_before_failures(
        sensors_df,
        failures_df,
        lookback_hours,
        vibration_sum=(SUM, to_hundredths("vibration")),
        vibration_count=(SUM, flag(col("vibration").isNotNull())),
        max_vibration=(MAX, col("vibration")),
        temperature_sum=(SUM, to_hundredths("temperature")),
        temperature_count=(SUM, flag(col("temperature").isNotNull())),
    )
    with_readings_df = aggregates_df.filter(col("vibration_count").isNotNull())
    return failures_df.join(with_readings_df, "failure_id").select(
        "failure_id",
        "pump_id",
        "failure_date",
        "failure_type",
        safe_divide("vibration_sum", col("vibration_count") * 100).alias(
            "avg_vibration"
        ),
        col("max_vibration").cast("double"),
        safe_divide("temperature_sum", col("temperature_count") * 100).alias(
            "avg_temperature"
        ),
    )


def warning_lead_times(
    flagged_df: DataFrame, failures_df: DataFrame, lookback_hours: int = WARNING_HOURS
) -> DataFrame:
    """Return each failure's z-score alert count and lead time within the lookback window."""
    alert = col("zscore_anomaly")
    alerts_df = _aggregate_before_failures(
        flagged_df,
        failures_df,
        lookback_hours,
        readings=(SUM, lit(1)),
        alerts=(SUM, alert),
        first_alert_at=(MIN, when(alert == 1, col("timestamp"))),
    )
    return failures_df.join(alerts_df, "failure_id", "left").select(
        "failure_id",
        "pump_id",
        "failure_date",
        coalesce_zero("readings").alias("readings"),
        coalesce_zero("alerts").alias("alerts"),
        "first_alert_at",
        hours_between("first_alert_at", "failure_date").alias("lead_hours"),
    )


def _aggregate_before_failures(
    sensors_df: DataFrame,
    failures_df: DataFrame,
    lookback_hours: int,
    **metrics: tuple[MergeableAggregate, Column],
) -> DataFrame:
    value_exprs = [expr.alias(name) for name, (_, expr) in metrics.items()]
    aggregates = {name: aggregate for name, (aggregate, _) in metrics.items()}
    readings = _timed_readings(
        sensors_df.select("record_id", "pump_id", "timestamp", *value_exprs)
    )
    return aggregate_lookback(
        _to_timed_failures(failures_df), readings, "pump_id", lookback_hours, aggregates
    )


def with_failure_label(
    sensors_df: DataFrame, failures_df: DataFrame, horizon_hours: int = WARNING_HOURS
) -> DataFrame:
    """Add ``fails_soon``, true if the pump fails within ``horizon_hours`` of the reading.

    Readings with a null pump ID or timestamp are dropped.
    """
    readings = _timed_readings(sensors_df)
    events = _to_timed_failures(failures_df)
    return flag_upcoming_event(readings, events, "pump_id", horizon_hours, "fails_soon")


def _timed_readings(sensors_df: DataFrame) -> TimedFrame:
    return TimedFrame(sensors_df, "record_id", "timestamp")


def _to_timed_failures(failures_df: DataFrame) -> TimedFrame:
    return TimedFrame(failures_df, "failure_id", "failure_date")


def compute_alert_precision_recall(
    sensors_df: DataFrame,
    failures_df: DataFrame,
    thresholds: Sequence[float] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall of z-score alerts as failure predictors, per threshold."""
    baseline = Baseline.fit(sensors_df)
    fails_soon = col("fails_soon")

    def count_outcomes(threshold: float) -> Column:
        alert = baseline.exceeds(threshold)
        return struct(
            lit(threshold).cast("decimal(3,2)").alias("threshold"),
            count_if(alert).alias("alerts"),
            count_if(alert & fails_soon).alias("hits"),
            count_if(~alert & fails_soon).alias("misses"),
        )

    labelled_df = with_failure_label(cast_decimals_to_double(sensors_df), failures_df)
    return aggregate_to_rows(labelled_df, map(count_outcomes, thresholds)).withColumns(
        {
            "alert_precision": safe_divide("hits", "alerts"),
            "alert_recall": safe_divide("hits", col("hits") + col("misses")),
        }
    )


def compute_reliability_by_model(
    pumps_df: DataFrame, failures_df: DataFrame
) -> DataFrame:
    """Compute failure counts, mean repair time and mean time between failures per make and model.

    Failures are deduplicated by pump and failure time. The intervals between a pump's failures
    sum to the span from its first failure to its last, so no sort is needed.
    """
    pump_stats_df = (
        failures_df.dropna(subset=["pump_id", "failure_date"])
        .groupBy("pump_id", "failure_date")
        .agg(F.max("downtime_hours").alias("repair"))
        .groupBy("pump_id")
        .agg(
            count("*").alias("failures"),
            total("repair").alias("repair_hours"),
            count("repair").alias("timed_repairs"),
            hours_between(F.min("failure_date"), F.max("failure_date")).alias(
                "span_hours"
            ),
        )
    )
    return (
        pumps_df.join(pump_stats_df, "pump_id", "left")
        .groupBy("manufacturer", "model")
        .agg(
            count("*").alias("pump_count"),
            count("failures").alias("failed_pumps"),
            coalesce_zero(F.sum("failures")).alias("failures"),
            safe_divide(F.sum("repair_hours"), F.sum("timed_repairs")).alias(
                "avg_repair_hours"
            ),
            safe_divide(F.sum("span_hours"), F.sum(col("failures") - 1)).alias(
                "avg_hours_between"
            ),
        )
    )


def compute_production_impact(
    failures_df: DataFrame,
    pumps_df: DataFrame,
    production_df: DataFrame,
    baseline_days: int = 7,
) -> DataFrame:
    """Compare a well's failure-day oil output with its mean over the prior ``baseline_days``."""
    well_failures_df = lookup_join(
        failures_df.select(
            "failure_id", "pump_id", calendar_day("failure_date").alias("failure_day")
        ),
        pumps_df.select("pump_id", "well_id"),
        "pump_id",
        "inner",
        deal_by="failure_id",
    ).dropna()
    daily_oil_df = production_df.groupBy("well_id", "date").agg(
        F.max("oil_ton").alias("oil")
    )
    days_before = col("days_before")
    baseline_oil = when(days_before > 0, col("oil"))
    failure_day_oil = when(days_before == 0, col("oil"))
    # Compute the metrics once per well-day, since all failures on that well-day share them.
    metrics_df = (
        well_failures_df.select("well_id", "failure_day")
        .distinct()
        .withColumn("days_before", explode(sequence(lit(0), lit(baseline_days))))
        .withColumn("date", date_sub("failure_day", days_before))
        .join(daily_oil_df, ["well_id", "date"])
        .groupBy("well_id", "failure_day")
        .agg(
            count(baseline_oil).alias("baseline_days"),
            mean(baseline_oil).alias("baseline_oil_ton"),
            F.max(failure_day_oil).cast("double").alias("failure_day_oil_ton"),
        )
    )
    output_ratio = safe_divide("failure_day_oil_ton", "baseline_oil_ton")
    return lookup_join(
        well_failures_df, metrics_df, ["well_id", "failure_day"], deal_by="failure_id"
    ).select(
        "failure_id",
        "pump_id",
        "well_id",
        "failure_day",
        coalesce_zero("baseline_days").alias("baseline_days"),
        "baseline_oil_ton",
        "failure_day_oil_ton",
        when(col("baseline_oil_ton") > 0, output_ratio).alias("output_ratio"),
    )
