"""Jobs that train, evaluate, save and apply the daily oil flow models.

Jobs that train the random forest take its hyperparameters (tree count, depth, bins) as ``forest``.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldmart.functions.exact import double_literal
from fieldmart.models import flow
from fieldmart.models.flow import (
    DEFAULT_FOREST,
    FlowModelSelection,
    FlowDataset,
    FlowModel,
)
from fieldmart.models.random_forest import ForestSettings
from fieldmart.operators import features
from fieldmart.operators.features import EXAMPLE_KEY, LABEL
from fieldmart.sources.tables import read_table, read_tables
from fieldmart.sources.target import Target

FLOW_MODEL = "flow_model"
FLOW_INPUTS = ("well_targets", "well_telemetry", "production")


def flow_features(spark: SparkSession, source: str) -> DataFrame:
    """Build features for each target well-day from telemetry, falling back to production reports."""
    return features.build_flow_features(*read_tables(spark, source, *FLOW_INPUTS))


def flow_features_corrected(spark: SparkSession, source: str) -> DataFrame:
    """Build flow features with ``pump_hours`` in clock hours, so duplicates do not inflate it."""
    return features.build_flow_features(
        *read_tables(spark, source, *FLOW_INPUTS), clock_hours=True
    )


def flow_holdout_split(spark: SparkSession, source: str) -> DataFrame:
    """Split the labelled well-days deterministically, marking exactly 25% as the test set."""
    labelled = read_table(spark, source, "well_targets").filter(col(LABEL).isNotNull())
    return features.holdout_split(labelled.distinct())


def flow_linear_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return the linear model's prediction and error for every target well-day."""
    predictions = FlowDataset(flow_features(spark, source)).predictions(flow.LINEAR)
    return predictions.withColumn("error", col(LABEL) - col("predicted_oil_ton"))


def flow_forest_predictions(
    spark: SparkSession, source: str, forest: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return the random forest's prediction for every target well-day."""
    return _build_examples(spark, source, forest).predictions(flow.FOREST)


def flow_model_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Evaluate both models on the same holdout set, then write and return their metrics.

    Also writes the best model's predictions, actual vs. predicted oil, and MAE by date.
    """
    selection = FlowModelSelection(_build_examples(spark, source, forest), by_r2=True)
    predictions = selection.predictions()
    tables = {
        "models": selection.report(),
        "predictions": predictions,
        "actual_vs_predicted": flow.parity_points(predictions),
        "mae_by_date": flow.errors_by_date(predictions),
    }
    return Target(spark, target).replace("reports/flow_models", tables)["models"]


def flow_mae_by_date(
    spark: SparkSession, source: str, forest: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute the best model's mean absolute error for each date."""
    return flow.errors_by_date(
        FlowModelSelection(_build_examples(spark, source, forest)).predictions()
    )


def flow_actual_vs_predicted(
    spark: SparkSession, source: str, forest: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return actual vs. predicted oil for the best model's parity plot, with a shared axis limit."""
    return flow.parity_points(
        FlowModelSelection(_build_examples(spark, source, forest)).predictions()
    )


def flow_monthly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the linear model on each month, training only on earlier months."""
    return flow.monthly_backtest(flow_features(spark, source))


def flow_saved_model_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train, save and reload the best model, returning both sets of predictions for comparison."""
    output = Target(spark, target)
    selection = FlowModelSelection(_build_examples(spark, source, forest))
    with output.marts.release() as release:
        selection.winner.save(spark, release.folder(FLOW_MODEL))

    loaded_model = load_flow_model(spark, output.root)
    metrics = asdict(loaded_model.metrics)
    return loaded_model.predict(selection.predictions(), "loaded_prediction").select(
        *EXAMPLE_KEY,
        "is_test",
        col("predicted_oil_ton").alias("fitted_prediction"),
        "loaded_prediction",
        lit(metrics.pop("model")).alias("model"),
        *[double_literal(value).alias(name) for name, value in metrics.items()],
    )


def load_flow_model(spark: SparkSession, target: str) -> FlowModel:
    """Load the latest published flow model from ``target``."""
    return FlowModel.load(spark, Target(spark, target).marts.folder(FLOW_MODEL))


def flow_scores(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Score the source's target well-days with the saved model, without retraining."""
    return load_flow_model(spark, target).predict(flow_features(spark, source))


def _build_examples(
    spark: SparkSession, source: str, forest: ForestSettings
) -> FlowDataset:
    return FlowDataset(flow_features(spark, source), forest)
