"""Anomaly detection for pump readings, with aggregation by day and by episode."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, try_multiply

from fieldmart.functions.exact import flag, to_hundredths, safe_divide
from fieldmart.functions.times import calendar_day
from fieldmart.models.baseline import Z_THRESHOLD, Baseline
from fieldmart.models.isolation_forest import IsolationForest
from fieldmart.operators.intervals import TimedFrame, with_trailing_sums
from fieldmart.operators.ordered import SUM, with_running_aggregates

READING_COLUMNS = ["record_id", "pump_id", "timestamp"]


def flag_zscore_anomalies(sensors_df: DataFrame) -> DataFrame:
    """Add ``zscore_anomaly`` using a baseline fitted on the same readings, without imputation."""
    return Baseline.fit(sensors_df).flag(sensors_df)


def flag_combined_anomalies(sensors_df: DataFrame, fill_for_zscore: bool) -> DataFrame:
    """Add ``zscore_anomaly``, ``iso_anomaly`` and their logical OR, ``is_anomaly``.

    The isolation forest always imputes nulls with medians. ``fill_for_zscore`` controls whether
    the z-score rule also imputes them (as in the marts) or skips them (as in the studies).
    """
    forest, scored_df = IsolationForest.fit_and_score(sensors_df)
    baseline = forest.baseline if fill_for_zscore else forest.baseline.without_filling()
    flag_columns = ["zscore_anomaly", "iso_anomaly"]
    return baseline.flag(scored_df).select(
        *sensors_df.columns, *flag_columns, greatest(*flag_columns).alias("is_anomaly")
    )


def anomalies_per_day(flagged_df: DataFrame) -> DataFrame:
    """Count daily readings and anomalies, per detector and combined."""
    return (
        flagged_df.filter(col("timestamp").isNotNull())
        .groupBy(calendar_day("timestamp").alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("zscore_anomaly").alias("zscore_anomalies"),
            F.sum("iso_anomaly").alias("iso_anomalies"),
            F.sum("is_anomaly").alias("anomalies"),
        )
    )


def group_into_episodes(
    flagged_df: DataFrame, flag_column: str = "zscore_anomaly"
) -> DataFrame:
    """Group each pump's consecutive anomalies into episodes, which end only at a normal reading.

    Uses gaps-and-islands grouping: an episode's rows share a running count of normal readings.
    """
    readings_df = flagged_df.dropna(subset=["pump_id", "timestamp"]).select(
        *READING_COLUMNS,
        "vibration",
        flag_column,
        (1 - col(flag_column)).alias("normal"),
    )
    running_df = with_running_aggregates(
        readings_df, ["pump_id"], ["timestamp", "record_id"], {"normal": SUM}
    )
    return (
        running_df.filter(col(flag_column) == 1)
        .groupBy("pump_id", "normal")
        .agg(
            F.min(struct("timestamp", "record_id"))["record_id"].alias(
                "first_record_id"
            ),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("readings"),
            F.max("vibration").cast("double").alias("max_vibration"),
        )
        .drop("normal")
    )


def trailing_anomalies(
    sensors_df: DataFrame, window_hours: int = 24, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag vibration anomalies by z-score against the same pump's preceding ``window_hours``."""
    value = col("value")
    readings_df = sensors_df.filter(col("vibration").isNotNull()).select(
        *READING_COLUMNS, to_hundredths("vibration").alias("value")
    )
    sum_exprs = {"count": lit(1), "sum": value, "squares": value * value}
    sums_df = with_trailing_sums(
        TimedFrame(readings_df, "record_id", "timestamp"),
        "pump_id",
        window_hours,
        sum_exprs,
    )
    # Use exact integer arithmetic, falling back to doubles only when 38 digits would overflow.
    is_anomaly = coalesce(
        _exceeds_zscore_threshold(threshold, "decimal(38,0)"),
        _exceeds_zscore_threshold(threshold, "double"),
    )
    return sums_df.select(
        *READING_COLUMNS,
        (value / 100).alias("vibration"),
        col("count").alias("baseline_readings"),
        safe_divide("sum", col("count") * 100).alias("baseline_mean"),
        flag(is_anomaly).alias("is_anomaly"),
    )


def _exceeds_zscore_threshold(threshold: float, numeric_type: str) -> Column:
    """Build the z-score predicate, squared and cross-multiplied to avoid roots and division."""

    def multiply(*factors: Column) -> Column:
        return reduce(try_multiply, factors)

    value, count, total, sum_squares = (
        col(name).cast(numeric_type) for name in ("value", "count", "sum", "squares")
    )
    threshold_squared = Fraction(str(threshold)) ** 2
    scaled_deviation = multiply(count, value) - total
    scaled_variance = multiply(count, sum_squares) - multiply(total, total)
    return (scaled_variance > 0) & (
        multiply(
            scaled_deviation,
            scaled_deviation,
            count - 1,
            lit(threshold_squared.denominator),
        )
        > multiply(scaled_variance, count, lit(threshold_squared.numerator))
    )
