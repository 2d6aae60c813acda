"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from fieldmart.operators.failures import pre_failure_profiles
from fieldmart.plans import flow, logistics, production, pumps
from fieldmart.sources.partitioned import write_by_date
from fieldmart.sources.tables import read_table, read_tables
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def pre_failure(spark, source):
    return pre_failure_profiles(
        *read_tables(spark, source, "pump_sensors", "pump_failures")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = get_physical_plan(production.view_daily_production(spark, small_source))
    assert "GreaterThan(oil_ton,0.00)" in plan
    assert "ReadSchema: struct<date:date,oil_ton:decimal(10,2)>" in plan


def test_reading_by_date_prunes_partitions(spark, awkward_source, tmp_path):
    partitioned_table = write_by_date(
        read_table(spark, awkward_source, "production"), str(tmp_path)
    )
    files = partitioned_table.read(["2024-03-01", "1999-01-01"]).inputFiles()
    assert {file.split("/")[-2] for file in files} == {"date=2024-03-01"}


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (pumps.sensor_zscore_flags, 0),
        (pumps.sensors_standardized, 0),
        (logistics.route_kpi, 1),
        (production.well_decline_rates, 1),
        (pumps.approx_pump_sensor_quantiles, 1),
        (production.telemetry_hourly_series, 2),
        (production.view_well_kpi, 2),
        (production.well_outages, 2),
        (production.telemetry_production_reconciliation, 2),
        (flow.flow_features, 4),
    ],
)
def test_plan_has_no_unnecessary_shuffles(spark, small_source, job, shuffles):
    plan = get_physical_plan(job(spark, small_source))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Broadcast|Python|Coalesce", plan)


@pytest.mark.parametrize(
    "job",
    [
        pre_failure,
        pumps.failure_warning_lead,
        pumps.vibration_series,
        pumps.sensor_trailing_anomalies,
        pumps.anomaly_episodes,
        pumps.pump_wellhead_readings,
    ],
)
def test_plan_partitions_windows_by_range_and_avoids_cross_joins(
    spark, small_source, job
):
    plan = get_physical_plan(job(spark, small_source))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)

    assert windows and all("_range" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)
