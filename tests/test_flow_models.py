import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fieldmart.models.ensemble import TreeEnsemble, read_trees
from fieldmart.models.flow import (
    FOREST,
    LINEAR,
    FlowModelSelection,
    FlowDataset,
    FlowModel,
)
from fieldmart.models.least_squares import LinearModel
from fieldmart.models.random_forest import ForestSettings, RandomForest
from fieldmart.operators.features import EXAMPLE_KEY, FEATURES, LABEL, holdout_split
from fieldmart.plans import flow, flow_sql
from fieldmart.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, scanned_paths


def to_pandas(df):
    return df.toPandas().astype({LABEL: float})


def r_squared(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def predict_least_squares(train_pdf, scoring_pdf):
    def design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[FEATURES]])

    return (
        design_matrix(scoring_pdf)
        @ np.linalg.lstsq(design_matrix(train_pdf), train_pdf[LABEL], rcond=None)[0]
    )


def generate_labeled_data(spark, label_fn, count=1500):
    """Generate synthetic rows with uniform random features and labels computed by `label_fn`."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.uniform(0, 10, (count, 4)), columns=FEATURES)
    pdf = pdf.assign(well_id=range(count), **{LABEL: label_fn(pdf)})
    typed_cols = {
        LABEL: col(LABEL).cast("decimal(10,2)"),
        "date": lit("2024-03-01").cast("date"),
    }
    return spark.createDataFrame(pdf).withColumns(typed_cols).checkpoint()


def test_holdout_is_an_exact_and_evenly_distributed_quarter(spark, medium_source):
    split_pdf = to_pandas(flow.flow_holdout_split(spark, medium_source))

    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 4)
    for key_col in EXAMPLE_KEY:
        for half in np.array_split(
            split_pdf.sort_values(key_col).is_test.to_numpy(), 2
        ):
            assert 0.19 < half.mean() < 0.31


def test_holdout_split_ignores_row_order_and_unlabeled_rows(spark, awkward_source):
    targets_df = (
        read_table(spark, awkward_source, "well_targets").distinct().repartition(5)
    )
    split_df = holdout_split(targets_df)

    assert split_df.where(col(LABEL).isNull() & col("is_test")).isEmpty()
    assert_same_rows(
        split_df.dropna(subset=[LABEL]), flow.flow_holdout_split(spark, awkward_source)
    )


@pytest.mark.parametrize("tables", ["small_source", "awkward_source"])
def test_linear_predictions_match_numpy_on_median_imputed_features(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    predictions_df = flow.flow_linear_predictions(spark, source)
    impute_sql = ", ".join(
        f"coalesce({x}, median({x}) OVER ()) AS {x}" for x in FEATURES[:3]
    )
    imputed = run_sql(
        source, f"SELECT * REPLACE ({impute_sql}) FROM ({flow_sql.FLOW_FEATURES})"
    )
    assert_same_rows(predictions_df.select(imputed.column_names), imputed)

    pdf = to_pandas(predictions_df)
    expected = predict_least_squares(pdf[pdf[LABEL].notna() & ~pdf.is_test], pdf)
    np.testing.assert_allclose(pdf.predicted_oil_ton, expected, atol=1e-8)
    np.testing.assert_allclose(pdf.error, pdf[LABEL] - expected, atol=1e-8)


def test_least_squares_handles_constant_and_collinear_features(spark):
    labeled_df = generate_labeled_data(
        spark, lambda x: 3 * x.power_kw.round(2) + 7, count=50
    ).withColumns(
        {
            "power_kw": F.round("power_kw", 2),
            "avg_pressure": F.round("power_kw", 2) * 0.1,
            "pump_hours": lit(0.1),
        }
    )
    model = LinearModel.fit(labeled_df.repartition(7), FEATURES, LABEL)

    errors_df = labeled_df.select(
        F.abs(model.prediction(list(map(col, FEATURES))) - col(LABEL))
    )
    assert max(errors_df.collect())[0] < 1e-9
    assert model.coefficients[3] == 0


@pytest.mark.parametrize("tables", ["medium_source", "awkward_source"])
def test_backtest_matches_monthly_refit(spark, request, tables):
    source = request.getfixturevalue(tables)
    pdf = to_pandas(flow.flow_features(spark, source)).dropna(
        subset=["date", LABEL, *FEATURES]
    )
    months = pdf.date.map(lambda day: day.replace(day=1))
    backtest_rows = sorted(flow.flow_monthly_backtest(spark, source).collect())

    assert [row.month_start for row in backtest_rows] == sorted(set(months))[1:]
    for month, *metrics in backtest_rows:
        train_pdf = pdf[months < month]
        test_pdf = pdf[months == month]
        errors = test_pdf[LABEL] - predict_least_squares(train_pdf, test_pdf)
        expected = [
            len(train_pdf),
            len(test_pdf),
            errors.abs().mean(),
            np.sqrt(np.mean(errors**2)),
        ]
        assert metrics == pytest.approx(expected)


def test_forest_is_accurate_on_holdout_set(spark, medium_source):
    pdf = to_pandas(flow.flow_forest_predictions(spark, medium_source))
    train_pdf = pdf[~pdf.is_test]
    test_pdf = pdf[pdf.is_test]

    assert r_squared(test_pdf[LABEL], test_pdf.predicted_oil_ton) > 0.8
    assert pdf.predicted_oil_ton.between(
        train_pdf[LABEL].min(), train_pdf[LABEL].max()
    ).all()
    assert pdf.groupby(FEATURES).predicted_oil_ton.nunique().max() == 1


def test_forest_matches_mllib_accuracy_and_is_independent_of_partitioning(spark):
    labeled_df = generate_labeled_data(
        spark, lambda x: 20 * np.sin(x.power_kw) + x.pump_hours**2
    )
    train_df = labeled_df.where("well_id >= 300")
    test_df = labeled_df.where("well_id < 300")
    settings = ForestSettings(bins=[32] * 4, trees=10, max_depth=8)
    for prediction_col, df in {
        "ours": train_df,
        "shuffled": train_df.repartition(9),
    }.items():
        forest = RandomForest.fit(df, ["well_id"], FEATURES, LABEL, settings)
        test_df = forest.predict(test_df, list(map(col, FEATURES)), prediction_col)
    assemble_features = VectorAssembler(
        inputCols=FEATURES, outputCol="features"
    ).transform
    mllib_model = RandomForestRegressor(
        labelCol=LABEL, numTrees=10, maxDepth=8, featureSubsetStrategy="all", seed=1
    ).fit(assemble_features(train_df))

    df = to_pandas(mllib_model.transform(assemble_features(test_df)).drop("features"))
    assert (df.ours == df.shuffled).all()
    assert r_squared(df[LABEL], df.ours) > r_squared(df[LABEL], df.prediction) - 0.005


def test_forest_settings_reject_bin_grid_too_large_for_one_task():
    with pytest.raises(ValueError, match="at most"):
        ForestSettings(bins=[256] * 4)


def test_trees_reach_max_depth_and_batched_scoring_matches_unbatched(spark):
    labeled_df = generate_labeled_data(spark, lambda x: x.prod(axis=1), count=120_000)
    settings = ForestSettings(bins=[32] * 4, trees=2, max_depth=20)
    forest = RandomForest.fit(labeled_df, ["well_id"], FEATURES, LABEL, settings)

    for (left_children,) in forest.trees.select("left").collect():
        depths = np.zeros(len(left_children), int)
        for node, child in enumerate(left_children):
            if child != node:
                depths[child : child + 2] = depths[node] + 1
        assert depths.max() == 20 and len(left_children) > 100_000

    feature_cols = list(map(col, FEATURES))
    unbatched_df = forest.predict(
        labeled_df.where("well_id < 500"), feature_cols, "at_once"
    )
    pdf = to_pandas(
        replace(forest, nodes_at_once=1000).predict(
            unbatched_df, feature_cols, "in_groups"
        )
    )
    np.testing.assert_allclose(pdf.in_groups, pdf.at_once)


def test_batched_forest_scans_trees_only_on_first_use(spark):
    labeled_df = generate_labeled_data(spark, lambda x: x.prod(axis=1), count=300)
    settings = ForestSettings(bins=[8] * 4, trees=3)
    forest = RandomForest.fit(labeled_df, ["well_id"], FEATURES, LABEL, settings)
    batched_forest = replace(forest, nodes_at_once=1)
    feature_cols = list(map(col, FEATURES))
    first_result = batched_forest.predict(labeled_df, feature_cols, "oil").toArrow()

    with scanned_paths(spark) as scans:
        assert_same_rows(
            batched_forest.predict(labeled_df, feature_cols, "oil"), first_result
        )
    trees_dir = Path(forest.trees.inputFiles()[0]).parent.name
    assert scans and not any(path.endswith(trees_dir) for path in scans)


@pytest.mark.parametrize("chosen", ["tree > 0", "tree < 0"])
def test_ensemble_saves_filtered_or_empty_tree_set(spark, tmp_path, chosen):
    labeled_df = generate_labeled_data(spark, lambda x: x.prod(axis=1), count=300)
    settings = ForestSettings(bins=[8] * 4, trees=3)
    trees_df = RandomForest.fit(
        labeled_df, ["well_id"], FEATURES, LABEL, settings
    ).trees.where(chosen)

    TreeEnsemble(trees_df).save(f"{tmp_path}/trees")
    saved_df = read_trees(spark, f"{tmp_path}/trees")
    assert (
        saved_df.exceptAll(trees_df).isEmpty() and saved_df.count() == trees_df.count()
    )


def test_forest_fits_tail_of_skewed_feature(spark):
    skewed_df = generate_labeled_data(
        spark, lambda x: np.exp(x.avg_pressure / 4 + x.power_kw / 2), 8000
    )
    labeled_df = skewed_df.withColumn("avg_pressure", col(LABEL).cast("double") ** 2)
    labeled_df = labeled_df.withColumn(LABEL, col("avg_pressure").cast("decimal(10,2)"))
    settings = ForestSettings(bins=[32], trees=5)
    train_df = labeled_df.where("well_id >= 2000")
    test_df = labeled_df.where("well_id < 2000")
    forest = RandomForest.fit(train_df, ["well_id"], ["avg_pressure"], LABEL, settings)

    pdf = to_pandas(forest.predict(test_df, [col("avg_pressure")], "predicted"))
    assert r_squared(pdf[LABEL], pdf.predicted) > 0.98


@pytest.mark.parametrize(
    ("label", "winner"),
    [
        (lambda x: x.sum(axis=1), LINEAR),
        (lambda x: (x.power_kw - 5) ** 2, FOREST),
        (lambda x: 8.0, FOREST),
    ],
    ids=["linear", "curved", "tie"],
)
def test_best_model_is_selected_and_round_trips(spark, tmp_path, label, winner):
    labeled_df = generate_labeled_data(spark, label, count=200)
    with_nulls_df = labeled_df.withColumn(
        "avg_pressure", expr("if(well_id = 3, NULL, avg_pressure)")
    )
    selection = FlowModelSelection(FlowDataset(with_nulls_df))
    selection.winner.save(spark, str(tmp_path))
    loaded_model = FlowModel.load(spark, str(tmp_path))

    assert (
        loaded_model.metrics == selection.winner.metrics
        and loaded_model.metrics.model == winner
    )
    pdf = to_pandas(loaded_model.predict(selection.predictions(), "again"))
    assert (pdf.again == pdf.predicted_oil_ton).all()


def test_loaded_model_matches_fitted_predictions_and_metrics(spark, small_source):
    pdf = to_pandas(flow.flow_saved_model_scoring(spark, small_source))
    errors = (pdf[LABEL] - pdf.loaded_prediction)[pdf.is_test]

    assert (
        len(pdf) == read_table(spark, small_source, "well_targets").distinct().count()
    )
    assert (pdf.loaded_prediction == pdf.fitted_prediction).all()
    assert pdf.fitted_prediction.nunique() > len(pdf) / 2
    np.testing.assert_allclose(pdf.mae, errors.abs().mean())


@pytest.mark.parametrize(
    ("tables", "rows"), [("minimal_source", 1), ("empty_source", 0)]
)
def test_insufficient_training_data_does_not_raise(spark, request, tables, rows):
    source = request.getfixturevalue(tables)
    scored_rows = flow.flow_saved_model_scoring(spark, source).collect()

    assert [(row.fitted_prediction, row.loaded_prediction) for row in scored_rows] == [
        (0, 0)
    ] * rows
    assert flow.flow_monthly_backtest(spark, source).isEmpty()
