"""Analyses and reports on pump anomalies, risk and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldmart.models.baseline import Baseline
from fieldmart.models.clipping import sigma_clipped_ranges
from fieldmart.models.failure_risk import failure_probabilities
from fieldmart.models.isolation_forest import IsolationForest
from fieldmart.models.regimes import operating_regimes
from fieldmart.operators import anomalies, failures, pumps
from fieldmart.operators.anomalies import READING_COLUMNS
from fieldmart.operators.statistics import estimate_quantiles_by_group
from fieldmart.runtime import materialize
from fieldmart.sources.schemas import PUMP_MEASURES
from fieldmart.sources.tables import read_table, read_tables
from fieldmart.sources.target import Target

ISOLATION_COLUMNS = ["record_id", "pump_id", "anomaly_score", "iso_anomaly"]

_NORMAL_RANGE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def pump_health_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pump health report and return pumps ranked by risk score.

    The score combines anomaly rate and vibration. Also writes daily anomaly counts, sensor
    profiles for the day before each failure, and the vibration series.
    """
    sensors_df, failures_df = _read_sensors_and_failures(spark, source)
    flagged_df = anomalies.flag_combined_anomalies(sensors_df, fill_for_zscore=False)
    pump_condition_df = pumps.aggregate_pump_condition(
        flagged_df, zscore_rate="zscore_anomaly", anomaly_rate="is_anomaly"
    )
    tables = {
        "risk_ranking": lambda: pumps.rank_by_two_factor_risk(
            materialize(pump_condition_df)
        ),
        "anomalies_per_day": lambda: anomalies.anomalies_per_day(flagged_df),
        "pre_failure": lambda: failures.pre_failure_profiles(
            sensors_df, failures_df
        ).drop("avg_vibration"),
        "vibration_series": lambda: pumps.build_vibration_series(sensors_df),
    }
    return Target(spark, target).replace("reports/pump_health", tables)["risk_ranking"]


def sensors_standardized(spark: SparkSession, source: str) -> DataFrame:
    """Standardize the five measures of each reading after imputing nulls with the median."""
    sensors_df = _read_sensors(spark, source)
    baseline = Baseline.fit_filled(sensors_df)
    zscore_columns = [
        baseline.standardized(name).alias(f"z_{name}") for name in PUMP_MEASURES
    ]
    return sensors_df.select(*READING_COLUMNS, *zscore_columns)


def sensor_zscore_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each reading's maximum absolute fleet-wide z-score and its anomaly flag.

    The threshold is 2.5 sample standard deviations. Nulls and zero-variance measures have no
    score, and a reading with no scores is not flagged.
    """
    flagged_df = anomalies.flag_zscore_anomalies(_read_sensors(spark, source))
    return flagged_df.select(*READING_COLUMNS, "max_abs_z", "zscore_anomaly")


def sensor_isolation_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each reading with an isolation forest and flag the most anomalous 10%.

    Unlike a z-score, this also detects unusual combinations of values that are each within range.
    """
    sensors_df = _read_sensors(spark, source)
    return IsolationForest.fit_and_score(sensors_df, columns=["record_id", "pump_id"])[
        1
    ]


def anomalies_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Count the readings flagged each day by z-score, by isolation forest and by either method."""
    flagged_df = anomalies.flag_combined_anomalies(
        _read_sensors(spark, source), fill_for_zscore=False
    )
    return anomalies.anomalies_per_day(flagged_df)


def vibration_series(spark: SparkSession, source: str) -> DataFrame:
    """Return each pump's vibration readings, numbered in timestamp order."""
    return pumps.build_vibration_series(_read_sensors(spark, source))


def sensor_trailing_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag vibration anomalies against each pump's own trailing 24-hour baseline.

    Rising vibration on a normally low-vibration pump can still be within the fleet-wide range.
    Each row includes its baseline's count and mean; a zero-variance baseline flags nothing.
    """
    return anomalies.trailing_anomalies(_read_sensors(spark, source))


def anomaly_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group each pump's consecutive z-score anomalies into episodes for maintenance crews.

    Only a normal reading ends an episode. A gap in time does not.
    """
    return anomalies.group_into_episodes(
        anomalies.flag_zscore_anomalies(_read_sensors(spark, source))
    )


def sensor_clipped_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Compute each measure's normal range, using sigma clipping so outliers do not inflate it."""
    return sigma_clipped_ranges(_read_sensors(spark, source))


def approx_pump_sensor_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p05, p50 and p95 per pump and measure, as a basis for alert thresholds."""
    sensors_df = _read_sensors(spark, source).filter(col("pump_id").isNotNull())
    quantiles_df = estimate_quantiles_by_group(
        sensors_df, ["pump_id"], PUMP_MEASURES, _NORMAL_RANGE_QUANTILES, rank_error=0.01
    )
    return quantiles_df.filter(col("value_count") > 0)


def pump_operating_regimes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each reading to one of five regimes to separate stopped, rough and normal operation."""
    return operating_regimes(_read_sensors(spark, source))


def failure_warning_lead(spark: SparkSession, source: str) -> DataFrame:
    """Compute the lead time of the first z-score alert, if any, in the 24 hours before a failure.

    Returns one row per logged failure. ``readings`` distinguishes a missed warning from a pump
    that sent no data.
    """
    sensors_df, failures_df = _read_sensors_and_failures(spark, source)
    return failures.warning_lead_times(
        anomalies.flag_zscore_anomalies(sensors_df), failures_df
    )


def alert_hit_rate(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate how well z-score alerts predict a failure within 24 hours, at five thresholds.

    Precision and recall are computed over individual readings. They show the trade-off between
    false alarms and missed failures as the threshold increases.
    """
    return failures.compute_alert_precision_recall(
        *_read_sensors_and_failures(spark, source)
    )


def pump_failure_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability of pump failure within 24 hours of each reading.

    Features use only the pump's own readings up to that timestamp. Rows marked ``is_test``, the
    last 25% of the time range, are held out of training for evaluation against ``fails_soon``.
    """
    return failure_probabilities(*_read_sensors_and_failures(spark, source))


def pump_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate failures, repair time and time between failures by pump manufacturer and model."""
    return failures.compute_reliability_by_model(
        *read_tables(spark, source, "pumps", "pump_failures")
    )


def failure_production_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure the drop in a well's oil output on the day one of its pumps failed.

    ``output_ratio`` is that day's oil divided by the mean of the previous seven days. Multiple
    reports for the same day are deduplicated by keeping the highest amount.
    """
    tables = read_tables(spark, source, "pump_failures", "pumps", "production")
    return failures.compute_production_impact(*tables)


def pump_wellhead_readings(spark: SparkSession, source: str) -> DataFrame:
    """As-of join pump readings to wellhead pressures and flow, with the telemetry age in hours."""
    tables = read_tables(spark, source, "pump_sensors", "pumps", "well_telemetry")
    return pumps.with_wellhead_telemetry(*tables)


def _read_sensors(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "pump_sensors")


def _read_sensors_and_failures(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "pump_sensors", "pump_failures")
