"""Test that approximate quantiles and distinct counts stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col, lit

from fieldmart.operators.statistics import estimate_quantiles_by_group
from fieldmart.operators.telemetry import reporting_wells
from fieldmart.plans import logistics, production, pumps
from fieldmart.plans.logistics_sql import COST_PER_KM_CTE
from fieldmart.sources.schemas import PUMP_MEASURES
from tests.support import assert_same_rows, run_sql

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


@pytest.fixture(params=["medium_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(row, values, probabilities, relative_error):
    sorted_values, count = sorted(values), len(values)
    assert row.value_count == count
    for name, probability in probabilities.items():
        if not count:
            assert row[name] is None
            continue
        min_rank = max(math.floor((probability - relative_error) * count), 1)
        max_rank = min(math.ceil((probability + relative_error) * count + 1), count)
        assert sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]


def test_cleaning_thresholds(spark, source):
    producing_pdf = run_sql(source, "FROM production WHERE oil_ton > 0").to_pandas()
    thresholds_df = production.approx_cleaning_thresholds(spark, source)
    rows_by_measure = {row.measure: row for row in thresholds_df.collect()}

    assert set(rows_by_measure) == {"oil_ton", "temperature", "pressure"}
    for measure, row in rows_by_measure.items():
        assert_within_rank_error(
            row, producing_pdf[measure].dropna().astype(float), QUARTILES, 0.001
        )
        if measure == "oil_ton" and row.value_count:
            assert row.high_fence - row.low_fence == pytest.approx(
                4 * (row.q3 - row.q1)
            )
        else:
            assert row.low_fence is row.high_fence is None


def test_cost_summary(spark, source):
    sql = f"WITH {COST_PER_KM_CTE} SELECT product_type, list(cost_per_km) FROM costed"
    grouped_costs = run_sql(source, sql + " WHERE cost_per_km IS NOT NULL GROUP BY 1")
    costs_by_product = dict(tuple(row.values()) for row in grouped_costs.to_pylist())
    rows = logistics.approx_cost_per_km_summary(spark, source).collect()

    assert {row.product_type for row in rows} == set(costs_by_product)
    for row in rows:
        values = costs_by_product[row.product_type]
        assert_within_rank_error(row, values, QUARTILES, 0.005)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean_value == pytest.approx(sum(values) / len(values))


def test_pump_sensor_quantiles(spark, source):
    readings_pdf = run_sql(source, "FROM pump_sensors").to_pandas()
    unpivoted_pdf = (
        readings_pdf.melt("pump_id", list(PUMP_MEASURES))
        .dropna()
        .astype({"value": float})
    )
    groups = dict(list(unpivoted_pdf.groupby(["pump_id", "variable"])["value"]))
    rows = pumps.approx_pump_sensor_quantiles(spark, source).collect()

    assert {(row.pump_id, row.measure) for row in rows} == set(groups)
    for row in rows:
        probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
        assert_within_rank_error(
            row, groups[row.pump_id, row.measure], probabilities, 0.01
        )


def test_error_bound_holds_after_merging_many_sketches(spark):
    num_rows = 400_009
    permuted_df = spark.range(0, num_rows, numPartitions=64).withColumn(
        "x", col("id") * 7919 % num_rows
    )
    row = estimate_quantiles_by_group(permuted_df, [], ["x"], QUARTILES, 0.01).first()
    assert_within_rank_error(row, range(num_rows), QUARTILES, 0.01)


def test_reporting_well_count_is_exact_at_low_cardinality(spark, source):
    expected_sql = """
        SELECT ['day', 'month', 'all'][grouping(day) + grouping(month) + 1] AS grain,
               coalesce(day, month) AS period_start, count(*) AS readings,
               count(DISTINCT well_id) AS reporting_wells
        FROM (SELECT well_id, timestamp::DATE AS day, date_trunc('month', day)::DATE AS month
              FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL)
        GROUP BY ROLLUP (month, day)
    """
    assert_same_rows(
        production.approx_reporting_wells(spark, source), run_sql(source, expected_sql)
    )


def test_high_cardinality_well_estimate_ignores_duplicates_and_partitioning(spark):
    noon = lit("2024-03-01 12:00").cast("timestamp_ntz")
    readings_df = spark.range(300_000).select(
        col("id").alias("well_id"), noon.alias("timestamp")
    )

    estimates = {
        row.reporting_wells
        for variant_df in (
            readings_df,
            readings_df.coalesce(1),
            readings_df.union(readings_df).repartition(13),
        )
        for row in reporting_wells(variant_df).collect()
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(300_000, rel=0.03)
