"""End-to-end tests for the data lake export, marts and reports."""

import shutil

import pytest

from fieldmart.plans import (
    logistics,
    marts_sql,
    production,
    pumps,
)
from fieldmart.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, table


class Stop(Exception):
    pass


def stop(*_):
    raise Stop


@pytest.mark.parametrize(
    ("study", "folder", "jobs"),
    [
        (
            production.production_exploration_report,
            "production_exploration",
            [production.well_kpi_explore],
        ),
        (
            production.production_analysis_report,
            "production_analysis",
            [
                production.best_worst_wells,
                production.production_correlation,
                production.pressure_temperature_pivot,
            ],
        ),
        (
            logistics.logistics_report,
            "logistics",
            [
                logistics.delay_by_weather,
                logistics.delay_by_driver,
                logistics.delay_box_stats,
                logistics.distance_delay_correlation,
                logistics.cost_per_km_summary,
                logistics.cost_distance_points,
                logistics.best_routes,
            ],
        ),
    ],
)
def test_report_writes_all_output_tables(
    spark, small_source, tmp_path, study, folder, jobs
):
    study(spark, small_source, tmp_path)
    for job in jobs:
        written_df = spark.read.parquet(f"{tmp_path}/reports/{folder}/{job.__name__}")
        assert_same_rows(written_df, job(spark, small_source))


def test_additional_report_tables_match_reference_results(
    spark, small_source, tmp_path
):
    pumps.pump_health_report(spark, small_source, tmp_path)
    production.production_analysis_report(spark, small_source, tmp_path)
    profiles = run_sql(small_source, marts_sql.PRE_FAILURE_PROFILES)
    for table_path, expected in {
        "pump_health/pre_failure": profiles.drop_columns("avg_vibration"),
        "pump_health/vibration_series": pumps.vibration_series(spark, small_source),
        "production_analysis/daily_oil": run_sql(small_source, marts_sql.DAILY_OIL),
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/reports/{table_path}"), expected
        )
