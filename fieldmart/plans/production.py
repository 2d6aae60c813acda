"""Views, analyses and reports on well production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldmart.operators import cleaning, production, statistics, telemetry, wells
from fieldmart.operators.anomalies import flag_zscore_anomalies
from fieldmart.runtime import materialize
from fieldmart.sources.tables import read_table, read_tables
from fieldmart.sources.target import Target

_CORRELATION_COLUMNS = ("oil_ton", "temperature", "pressure")


def create_views(reports_df: DataFrame, wells_df: DataFrame) -> None:
    """Register the ``v_daily_production`` and ``v_well_kpi`` temp views for ad-hoc SQL."""
    production.aggregate_daily_oil(reports_df).createOrReplaceTempView(
        "v_daily_production"
    )
    wells.compute_unrounded_kpi(reports_df, wells_df).createOrReplaceTempView(
        "v_well_kpi"
    )


def view_daily_production(spark: SparkSession, source: str) -> DataFrame:
    """Register and return ``v_daily_production``: daily oil totals, including unknown wells."""
    daily_df = production.aggregate_daily_oil(read_table(spark, source, "production"))
    daily_df.createOrReplaceTempView("v_daily_production")
    return spark.table("v_daily_production")


def view_well_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Register and return ``v_well_kpi``: unrounded KPIs for each producing well."""
    create_views(*_read_reports_and_wells(spark, source))
    return spark.table("v_well_kpi")


def production_exploration_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate production by day and by well after removing oil outliers.

    Writes both tables and returns the daily one.
    """
    trimmed_df, wells_df = _load_trimmed_reports_and_wells(spark, source)
    daily_df = production.aggregate_daily_totals(trimmed_df).select(
        "date",
        col("total_oil_ton").alias("total_oil"),
        "avg_pressure",
        "avg_temperature",
        col("avg_downtime_ratio").alias("downtime_coef"),
    )
    tables = {
        "daily": daily_df,
        "well_kpi_explore": wells.compute_trimmed_kpi(trimmed_df, wells_df),
    }
    return Target(spark, target).replace("reports/production_exploration", tables)[
        "daily"
    ]


def production_analysis_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the production analysis report and return wells ranked by mean daily oil.

    Also writes daily totals, the best and worst wells, correlations and a pivot of oil by pressure
    and temperature.
    """
    inputs = _read_reports_and_wells(spark, source)
    reports_df = production.filter_producing_reports(*inputs)
    kpi_df = materialize(wells.compute_output_kpi(*inputs))
    tables = {
        "well_ranking": lambda: wells.rank_by_oil(kpi_df),
        "best_worst_wells": lambda: wells.get_top_and_bottom_wells(kpi_df),
        "daily_oil": lambda: production.aggregate_daily_oil(reports_df),
        "production_correlation": lambda: statistics.compute_correlation_matrix(
            reports_df, _CORRELATION_COLUMNS
        ),
        "pressure_temperature_pivot": lambda: production.pivot_oil_by_conditions(
            reports_df
        ),
    }
    return Target(spark, target).replace("reports/production_analysis", tables)[
        "well_ranking"
    ]


def production_clean_explore(spark: SparkSession, source: str) -> DataFrame:
    """Return reports with well attributes, nulls imputed on producing days and outliers removed."""
    return production.with_well_attributes(
        *_load_trimmed_reports_and_wells(spark, source)
    )


def well_kpi_explore(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean oil and downtime per well after removing oil outliers."""
    return wells.compute_trimmed_kpi(*_load_trimmed_reports_and_wells(spark, source))


def best_worst_wells(spark: SparkSession, source: str) -> DataFrame:
    """Return the top two and bottom two wells by mean daily oil.

    Only producing days count, so a well that never produced cannot be among the worst.
    """
    return wells.get_top_and_bottom_wells(
        materialize(wells.compute_output_kpi(*_read_reports_and_wells(spark, source)))
    )


def production_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of oil, temperature and pressure on producing days.

    Returns one row per ordered pair of measures, using the reports where both are non-null.
    """
    return statistics.compute_correlation_matrix(
        _load_producing_reports(spark, source), _CORRELATION_COLUMNS
    )


def production_bins(spark: SparkSession, source: str) -> DataFrame:
    """Count producing days in five equal-width bins each for pressure and temperature."""
    reports_df = _load_producing_reports(spark, source)
    return statistics.compute_histograms(
        reports_df, production.CONDITIONS, production.CONDITION_BINS
    )


def pressure_temperature_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot mean oil on producing days by pressure bin and temperature bin.

    Shows which conditions give the highest output. See ``production_bins`` for the bin edges.
    """
    return production.pivot_oil_by_conditions(_load_producing_reports(spark, source))


def field_production_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up monthly oil, gas and water to field, region and company level.

    ``grain`` holds the aggregation level, which distinguishes subtotals from groups with a null
    field or region.
    """
    return production.build_field_rollup(*_read_reports_and_wells(spark, source))


def well_outages(spark: SparkSession, source: str) -> DataFrame:
    """Find each well's outages: consecutive days without oil, which producing-day KPIs exclude.

    A day with no report is not known to be idle, so it ends an outage.
    """
    return wells.find_outages(read_table(spark, source, "production"))


def well_decline_rates(spark: SparkSession, source: str) -> DataFrame:
    """Fit a decline curve for each well and forecast its next-day oil.

    ``daily_factor`` is the fraction of output retained from one day to the next. A well must have
    produced oil on at least two dates to be included.
    """
    return wells.fit_decline_curves(read_table(spark, source, "production"))


def well_deferred_oil(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the oil each well lost to downtime, to help prioritize repairs."""
    return wells.compute_deferred_oil(*_read_reports_and_wells(spark, source))


def well_lifting_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute each well's monthly water, gas and energy per ton of oil."""
    return wells.compute_lifting_ratios(read_table(spark, source, "production"))


def well_health_overview(spark: SparkSession, source: str) -> DataFrame:
    """Build one dashboard row per well: output, latest telemetry time, pump alerts and failures."""
    tables = read_tables(
        spark, source, "wells", "production", "well_telemetry", "pumps"
    )
    sensors_df, failures_df = read_tables(
        spark, source, "pump_sensors", "pump_failures"
    )
    return wells.build_health_overview(
        *tables, flag_zscore_anomalies(sensors_df), failures_df
    )


def telemetry_production_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile metered flow with reported oil per well and day, keeping unmatched rows.

    A ``metered_ratio`` far from 1 suggests a faulty meter or an incorrect report.
    """
    telemetry_df, reports_df = read_tables(
        spark, source, "well_telemetry", "production"
    )
    return telemetry.reconcile_with_production(telemetry_df, reports_df)


def telemetry_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find each well's telemetry gaps longer than six hours, including ongoing ones."""
    return telemetry.find_telemetry_gaps(read_table(spark, source, "well_telemetry"))


def telemetry_hourly_series(spark: SparkSession, source: str) -> DataFrame:
    """Resample each well's telemetry hourly, interpolating gaps of up to six hours."""
    return telemetry.resample_hourly(read_table(spark, source, "well_telemetry"))


def approx_cleaning_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the medians and outlier fences used to clean production data.

    Runs in a single pass, with a relative rank error of at most 0.1% for each quartile.
    """
    return cleaning.estimated_thresholds(read_table(spark, source, "production"))


def approx_reporting_wells(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct wells that sent telemetry per day, per month and overall."""
    return telemetry.reporting_wells(read_table(spark, source, "well_telemetry"))


def _read_reports_and_wells(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "production", "wells")


def _load_trimmed_reports_and_wells(
    spark: SparkSession, source: str
) -> list[DataFrame]:
    reports_df, wells_df = _read_reports_and_wells(spark, source)
    return [cleaning.trim_production(reports_df, wells_df), wells_df]


def _load_producing_reports(spark: SparkSession, source: str) -> DataFrame:
    return production.filter_producing_reports(*_read_reports_and_wells(spark, source))
