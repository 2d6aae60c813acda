import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from fieldmart.models.failure_risk import failure_probabilities
from fieldmart.models.isolation_forest import IsolationForest, _upper_quantile
from fieldmart.models.regimes import operating_regimes
from fieldmart.operators.anomalies import trailing_anomalies
from fieldmart.plans import pumps, pumps_sql
from fieldmart.runtime import materialize_table
from fieldmart.sources.schemas import PUMP_MEASURES
from fieldmart.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, column, run_sql, scanned_paths, table

MEASURES = list(PUMP_MEASURES)


@pytest.fixture(params=["small_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df, index_col="record_id"):
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def load_readings(source):
    pdf = run_sql(source, "FROM pump_sensors ORDER BY record_id").to_pandas()
    return pdf.set_index("record_id").astype(dict.fromkeys(MEASURES, float))


def load_feature_matrix(source):
    pdf = run_sql(
        source, pumps_sql.STANDARDIZED_READINGS + "ORDER BY record_id"
    ).to_pandas()
    return pdf[[f"z_{name}" for name in MEASURES]].fillna(0).to_numpy()


def flag_zscore_outliers(pdf):
    non_constant = pdf.loc[:, pdf.nunique() > 1]
    return (
        ((non_constant - non_constant.mean()) / non_constant.std()).abs().max(axis=1)
        > 2.5
    ).astype(int)


def test_isolation_forest_flags_top_decile_including_extreme_readings(
    spark, medium_source
):
    scored_pdf = to_indexed_pandas(pumps.sensor_isolation_scores(spark, medium_source))
    squared_norms = (load_feature_matrix(medium_source) ** 2).sum(axis=1)

    assert scored_pdf.anomaly_score.between(0, 1, inclusive="right").all()
    assert (
        scored_pdf.iso_anomaly
        == (scored_pdf.anomaly_score > scored_pdf.anomaly_score.quantile(0.9))
    ).all()
    assert (
        scored_pdf.iso_anomaly[squared_norms > np.quantile(squared_norms, 0.99)].mean()
        >= 0.9
    )


def test_upper_quantile_scans_large_input_twice(spark):
    count = 400_000
    uniform_score = (0.4 + 0.1 * col("id") / count).alias("anomaly_score")
    scored_df = materialize_table(spark.range(count + 1).select(uniform_score))

    with scanned_paths(spark) as scans:
        assert _upper_quantile(scored_df, 0.1) == 0.4 + 0.1 * 360_000 / count
    assert len(scans) == 2


@pytest.mark.parametrize(
    ("scores", "threshold"), [([], 0.5), ([None], 0.5), ([0.7] * 20 + [None, 1.0], 0.7)]
)
def test_upper_quantile_handles_missing_and_duplicate_scores(spark, scores, threshold):
    scored_df = spark.createDataFrame(
        [(score,) for score in scores], "anomaly_score double"
    )
    assert _upper_quantile(scored_df, 0.1) == threshold


def test_scores_depend_only_on_measures_and_match_after_model_reload(
    spark, awkward_source, tmp_path
):
    sensors_df = read_table(spark, awkward_source, "pump_sensors")
    _, scored_df = IsolationForest.fit_and_score(sensors_df)
    forest, _ = IsolationForest.fit_and_score(sensors_df.repartition(7, "vibration"))
    forest.save(spark, str(tmp_path))

    scored_pdf = to_indexed_pandas(scored_df)
    rescored_pdf = to_indexed_pandas(
        IsolationForest.load(spark, str(tmp_path)).score(sensors_df)
    )
    pd.testing.assert_frame_equal(scored_pdf, rescored_pdf, check_exact=True)
    assert scored_pdf.groupby(MEASURES, dropna=False).anomaly_score.nunique().max() == 1


@pytest.mark.parametrize(
    ("tables", "count"), [("minimal_source", 1), ("empty_source", 0)]
)
def test_insufficient_training_data_does_not_raise(spark, request, tables, count):
    def collect_last_two_columns(job):
        return [
            row[-2:] for row in job(spark, request.getfixturevalue(tables)).collect()
        ]

    assert collect_last_two_columns(pumps.sensor_isolation_scores) == [(0.5, 0)] * count
    assert collect_last_two_columns(pumps.pump_operating_regimes) == [(0, 0)] * count
    assert (
        collect_last_two_columns(pumps.pump_failure_prediction) == [(False, 0)] * count
    )
    assert collect_last_two_columns(pumps.pump_health_report) == [(None, 1)] * count


def test_pump_health_report_matches_pandas_given_isolation_forest_flags(
    spark, source, tmp_path
):
    ranking_pdf = to_indexed_pandas(
        pumps.pump_health_report(spark, source, tmp_path), "pump_id"
    )
    pdf = load_readings(source)
    pdf["z"] = flag_zscore_outliers(pdf[MEASURES])
    pdf["iso"] = to_indexed_pandas(
        pumps.sensor_isolation_scores(spark, source)
    ).iso_anomaly
    pdf["either"], pdf["one"] = pdf.z | pdf.iso, 1
    by_pump = pdf.groupby("pump_id")
    anomaly_rate = by_pump.either.mean()
    max_vibration = by_pump.vibration.max()
    score = (0.6 * anomaly_rate + 0.4 * max_vibration / max_vibration.max()).round(3)
    rank = score.rank(method="first", ascending=False, na_option="bottom")

    expected = [
        by_pump.size(),
        by_pump.z.mean(),
        anomaly_rate,
        max_vibration,
        score,
        rank,
    ]
    np.testing.assert_allclose(ranking_pdf, np.column_stack(expected))
    daily_df = pumps.anomalies_per_day(spark, source)
    expected_daily = pdf.groupby(pdf.timestamp.dt.date)[
        ["one", "z", "iso", "either"]
    ].sum()
    np.testing.assert_array_equal(to_indexed_pandas(daily_df, "date"), expected_daily)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/pump_health/anomalies_per_day"),
        daily_df,
    )


def test_sigma_clipping_matches_pandas_loop(spark, source):
    baseline_pdf = to_indexed_pandas(
        pumps.sensor_clipped_baseline(spark, source), "measure"
    )

    for measure, values in load_readings(source)[MEASURES].items():
        inliers, iterations = values.dropna(), 0
        while (is_outlier := flag_zscore_outliers(inliers.to_frame()) == 1).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        counts = [iterations, len(inliers), values.count() - len(inliers)]
        expected = [*counts, *inliers.agg(["mean", "std", "min", "max"])]
        np.testing.assert_allclose(baseline_pdf.loc[measure], expected, atol=1e-9)


def test_reading_exactly_at_trailing_threshold_is_not_flagged(spark):
    """The baseline has mean 0.2 and standard deviation 0.1, so the threshold is 0.45."""
    values = [("00", 0.1), ("01", 0.2), ("02", 0.3), ("03", 0.45), ("03", 0.46)]
    readings = [
        {
            "record_id": n,
            "pump_id": 1,
            "timestamp": f"2024-03-01T{hour}:00",
            "vibration": value,
        }
        for n, (hour, value) in enumerate(values)
    ]
    flagged_df = trailing_anomalies(table(spark, "pump_sensors", readings))
    assert column(flagged_df, "is_anomaly", "record_id") == [0, 0, 0, 0, 1]


def test_regime_clustering_converges(spark, source):
    regimes_pdf = to_indexed_pandas(pumps.pump_operating_regimes(spark, source))
    points = load_feature_matrix(source)
    centroids = np.stack(
        [points[regimes_pdf.regime == regime].mean(axis=0) for regime in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assigned_distances = distances[np.arange(len(points)), regimes_pdf.regime]
    np.testing.assert_allclose(
        regimes_pdf.centre_distance, assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.99
    assert (assigned_distances**2).sum() < 0.75 * (points**2).sum()
    assert regimes_pdf.regime.value_counts().sort_index().is_monotonic_decreasing

    repartitioned_df = read_table(spark, source, "pump_sensors").repartition(5)
    pd.testing.assert_frame_equal(
        to_indexed_pandas(operating_regimes(repartitioned_df)), regimes_pdf
    )


def test_rare_points_missed_by_initialization_get_their_own_regimes(spark):
    vibration = when(col("id") < 5, col("id")).otherwise(0)
    measures = dict.fromkeys(MEASURES, lit(1)) | {"vibration": vibration}
    sensors_df = spark.range(100_000).select(
        col("id").alias("record_id"),
        lit(1).alias("pump_id"),
        *[value.cast("decimal(5,2)").alias(name) for name, value in measures.items()],
    )
    cluster_sizes_df = operating_regimes(sensors_df).groupBy("regime").count()
    assert column(cluster_sizes_df, "count", "regime") == [99_996, 1, 1, 1, 1]


def test_predicts_failures_in_holdout_period(spark, medium_source):
    predictions_df = pumps.pump_failure_prediction(spark, medium_source)
    labels_sql = f"""
        SELECT record_id, pump_id, timestamp, ({pumps_sql.FAILS_WITHIN_24H})::INT AS fails_soon,
               4 * epoch_us(timestamp) > epoch_us(min(timestamp) OVER ())
                   + 3 * epoch_us(max(timestamp) OVER ()) AS is_test
        FROM pump_sensors s WHERE pump_id IS NOT NULL AND timestamp IS NOT NULL
    """
    assert_same_rows(
        predictions_df.drop("failure_probability"), run_sql(medium_source, labels_sql)
    )

    pdf = to_indexed_pandas(predictions_df)
    assert pdf.failure_probability.between(0, 1).all()
    positive_probs, negative_probs = (
        pdf.failure_probability[pdf.is_test & (pdf.fails_soon == label)].to_numpy()
        for label in (1, 0)
    )
    assert np.mean(positive_probs[:, None] > negative_probs) > 0.8


def test_future_data_does_not_leak_into_failure_probabilities(spark, medium_source):
    sensors_df, failures_df = read_tables(
        spark, medium_source, "pump_sensors", "pump_failures"
    )
    before_cutoff = "timestamp < TIMESTAMP_NTZ '2024-04-20 12:00'"
    perturbed_sensors_df = sensors_df.withColumn(
        "vibration", expr(f"if({before_cutoff}, vibration, 99)")
    )
    early_failures_df = failures_df.where("failure_date < TIMESTAMP_NTZ '2024-04-09'")

    baseline_df, perturbed_df = (
        failure_probabilities(*inputs).where(before_cutoff).drop("fails_soon")
        for inputs in (
            (sensors_df, failures_df),
            (perturbed_sensors_df.repartition(3), early_failures_df),
        )
    )
    assert_same_rows(baseline_df, perturbed_df)
