"""Example-based tests for cleaning, binning, outage detection and feature engineering."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from fieldmart.operators import statistics, wells
from fieldmart.operators.features import build_flow_features
from tests.support import column, table


def create_production_df(spark, **columns):
    rows = [
        {"prod_id": prod_id, "well_id": 1, "date": "2024-03-01"}
        | dict(zip(columns, values))
        for prod_id, values in enumerate(zip(*columns.values()))
    ]
    return table(spark, "production", rows)


@pytest.fixture
def one_well(spark):
    return table(spark, "wells", [{"well_id": 1, "name": "one"}])


@pytest.fixture
def with_an_outlier(spark):
    """Producing days have Q1 = 11 and Q3 = 13, so the IQR outlier bounds are 8 and 16."""
    return create_production_df(
        spark,
        oil_ton=[8, 11, 12, 13, 16.01, 0, None],
        temperature=[None, 60, 61.01, None, None, 10, None],
    )


@pytest.mark.parametrize(
    "values", [[0, 2, 4, 5, 10], [7, 7], [0], [-3, -3], [-9.5, 1.25, 88]]
)
def test_histogram_bins_match_pandas(spark, values):
    histogram_df = statistics.compute_histograms(
        create_production_df(spark, pressure=values), ["pressure", "temperature"], 5
    )

    codes, edges = pd.cut(np.array(values, float), 5, labels=False, retbins=True)
    assert (
        column(histogram_df, "row_count", "bin_index")
        == np.bincount(codes, minlength=5).tolist()
    )
    assert column(histogram_df, "lower_edge", "bin_index") == pytest.approx(edges[:-1])
    assert column(histogram_df, "upper_edge", "bin_index") == pytest.approx(edges[1:])


def test_equal_means_tie_despite_floating_point_error(spark):
    wells_df = table(spark, "wells", [{"well_id": n, "name": "twin"} for n in (1, 2)])
    kpi_df = wells.compute_output_kpi(
        create_production_df(spark, well_id=[1, 1, 1, 2], oil_ton=[0.1] * 4), wells_df
    )

    assert column(wells.rank_by_oil(kpi_df), "well_id", "oil_rank") == [1, 2]
    assert {
        row.well_id
        for row in wells.get_top_and_bottom_wells(kpi_df, places=1).collect()
    } == {1}


def test_missing_daily_report_ends_outage(spark):
    days = [date(2024, 3, day) for day in (1, 2, 4, 5, 5, 6)]
    outages_df = wells.find_outages(
        create_production_df(spark, date=days, oil_ton=[0, None, -1, 0, 3, 0])
    )

    assert sorted(outages_df.collect()) == [
        (1, days[0], days[1], 2, days[3]),
        (1, days[2], days[2], 1, days[3]),
        (1, days[5], days[5], 1, None),
    ]


def test_decline_fit_recovers_known_curve(spark):
    days = [date(2024, 3, day) for day in (1, 2, 4)]
    fitted = wells.fit_decline_curves(
        create_production_df(spark, date=days, oil_ton=[80, 40, 10])
    ).first()
    assert (fitted.daily_factor, fitted.next_day_oil_ton) == pytest.approx((0.5, 5))


@pytest.mark.parametrize(
    ("clock_hours", "expected"), [(False, [12, 0]), (True, [2, 19])]
)
def test_pump_hours_with_duplicates_and_missing_telemetry(spark, clock_hours, expected):
    targets_df = table(
        spark,
        "well_targets",
        [{"well_id": 1, "date": f"2024-03-0{day}"} for day in (1, 1, 2)],
    )
    timestamps = ["2024-03-01T00:00", "2024-03-01T00:30", "2024-03-01T23:59:59.999999"]
    telemetry_df = table(
        spark, "well_telemetry", [{"well_id": 1, "timestamp": ts} for ts in timestamps]
    )
    production_df = create_production_df(
        spark, date=["2024-03-01", "2024-03-01", "2024-03-02"], downtime_hours=[0, 0, 5]
    )

    features_df = build_flow_features(
        targets_df, telemetry_df, production_df, clock_hours
    )
    assert column(features_df, "pump_hours", "date") == expected
