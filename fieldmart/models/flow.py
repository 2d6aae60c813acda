"""Predict a well's daily oil production from its pressure, temperature, power and pump hours.

A linear model and a random forest are trained and evaluated on the same train/test split. The
metrics are optimistic: the test set is also used for model selection, and a random split puts
adjacent days of a well in both sets. :func:`monthly_backtest` gives a more realistic estimate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fieldmart.functions.exact import mean
from fieldmart.functions.times import month_start
from fieldmart.models.least_squares import LinearModel, ScatterStats
from fieldmart.models.random_forest import ForestSettings, RandomForest
from fieldmart.operators.distributions import compute_quantiles, build_unit_weight_table
from fieldmart.operators.features import EXAMPLE_KEY, FEATURES, LABEL, holdout_split
from fieldmart.operators.reshape import aggregate_to_rows, create_literal_df
from fieldmart.runtime import run_concurrently, materialize_table, ensure_parallelism
from fieldmart.sources.files import create_record, read_record

LINEAR = "linear_regression"
FOREST = "random_forest"

Regressor = LinearModel | RandomForest

_REGRESSORS = {LINEAR: LinearModel, FOREST: RandomForest}

# Bin counts are in feature order. Power is reported on two scales and needs the most bins,
# while pump hours is a small count.
DEFAULT_FOREST = ForestSettings(bins=(32, 32, 128, 16))


@dataclass(frozen=True)
class Metrics:
    """A model's test set metrics, which are None if the test set is empty."""

    model: str
    mae: float | None
    rmse: float | None
    r2: float | None


@dataclass(frozen=True)
class FlowModel:
    """A selected regressor with its metrics and imputation values for missing features."""

    regressor: Regressor
    fills: Mapping[str, float]
    metrics: Metrics

    def predict(
        self, df: DataFrame, output_col: str = "predicted_oil_ton"
    ) -> DataFrame:
        """Add a non-null oil prediction to a DataFrame that has the feature columns."""
        return self.regressor.predict(
            df, list(_impute_features(self.fills).values()), output_col
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.regressor.save(spark, folder)
        create_record(spark, f"{folder}/fills.json", dict(self.fills))
        create_record(spark, f"{folder}/metrics.json", asdict(self.metrics))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FlowModel:
        metrics = Metrics(**read_record(spark, f"{folder}/metrics.json"))
        regressor = _REGRESSORS[metrics.model].load(spark, folder)
        return cls(regressor, read_record(spark, f"{folder}/fills.json"), metrics)


def _impute_features(fill_values: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: coalesce(col(name).cast("double"), lit(fill_values[name]))
        for name in FEATURES
    }


class FlowDataset:
    """Well-day features, computed once, with a train/test split and medians for imputation."""

    def __init__(
        self,
        features: DataFrame,
        forest_settings: ForestSettings = DEFAULT_FOREST,
        test_fraction: float = 0.25,
        seed: int = 42,
    ) -> None:
        self.rows = holdout_split(features, test_fraction, seed)
        medians = compute_quantiles(build_unit_weight_table(self.rows, FEATURES), [0.5])
        self.fills = {name: float(medians.get(name, [0])[0]) for name in FEATURES}
        self._forest, self._seed = forest_settings, seed

    def fit(self, model: str) -> Regressor:
        """Train the named model on the labelled rows that are not held out."""
        train_df = self.rows.filter(col(LABEL).isNotNull() & ~col("is_test"))
        train_df = train_df.withColumns(_impute_features(self.fills))
        if model == LINEAR:
            return LinearModel.fit(train_df, FEATURES, LABEL)
        return RandomForest.fit(
            train_df, EXAMPLE_KEY, FEATURES, LABEL, self._forest, self._seed
        )

    def predict(
        self, regressor: Regressor, df: DataFrame, output_col: str
    ) -> DataFrame:
        return regressor.predict(
            df, list(_impute_features(self.fills).values()), output_col
        )

    def predictions(self, model: str) -> DataFrame:
        """Fit the model and return all rows with imputed features and ``predicted_oil_ton``."""
        df = ensure_parallelism(self.rows) if model == FOREST else self.rows
        return self.predict(self.fit(model), df, "predicted_oil_ton").fillna(self.fills)


class FlowModelSelection:
    """Train both models and select the one with the lower test RMSE. Ties go to the forest.

    With ``by_r2``, select by higher R-squared instead. The result is the same unless all test
    labels are equal, in which case any two imperfect fits tie.
    """

    def __init__(self, dataset: FlowDataset, by_r2: bool = False) -> None:
        spark = dataset.rows.sparkSession
        regressors = dict(
            zip(_REGRESSORS, run_concurrently(spark, dataset.fit, _REGRESSORS))
        )
        test_df = ensure_parallelism(dataset.rows.filter("is_test"))
        for model, regressor in regressors.items():
            test_df = dataset.predict(regressor, test_df, model)
        self._tested = materialize_table(test_df)
        self._untested = dataset.rows.filter("NOT is_test")
        self._grades = aggregate_to_rows(
            self._tested, map(_aggregate_errors, _REGRESSORS)
        )

        def ranking_key(metrics_row: Row) -> tuple[float, bool]:
            loss = -(metrics_row.r2 or 0) if by_r2 else metrics_row.rmse or 0
            return loss, metrics_row.model != FOREST

        best = min(self._grades.collect(), key=ranking_key)
        metrics = Metrics(best.model, best.mae, best.rmse, best.r2)
        self.winner = FlowModel(regressors[best.model], dataset.fills, metrics)

    def report(self) -> DataFrame:
        """Return one row per model with its test metrics and a ``selected`` flag."""
        train_rows = self._untested.agg(count(LABEL)).scalar().alias("train_rows")
        selected = (col("model") == self.winner.metrics.model).alias("selected")
        return self._grades.select(
            "model", train_rows, *self._grades.columns[1:], selected
        )

    def predictions(self) -> DataFrame:
        """Return the selected model's prediction and error per row, preserving null features."""
        model = self.winner.metrics.model
        error = col(LABEL) - col(model)
        return self._scored.select(
            *EXAMPLE_KEY,
            *FEATURES,
            col(model).alias("predicted_oil_ton"),
            error.alias("error"),
            F.abs(error).alias("abs_error"),
            "is_test",
            lit(model).alias("model"),
        )

    @cached_property
    def _scored(self) -> DataFrame:
        """All rows scored by the selected model, reusing the existing test set predictions."""
        train_predictions = self.winner.predict(
            ensure_parallelism(self._untested), self.winner.metrics.model
        )
        return self._tested.select(train_predictions.columns).union(
            materialize_table(train_predictions)
        )


def _aggregate_errors(model: str) -> Column:
    """Aggregate error metrics for the prediction column named ``model``."""
    actual = col(LABEL).cast("double")
    variance = when(F.min(actual) == F.max(actual), 0.0).otherwise(var_pop(actual))
    error = actual - col(model)
    mse = avg(error * error)
    # R-squared is undefined for constant labels: use 1 for a perfect fit and 0 otherwise.
    r2 = coalesce(1 - try_divide(mse, variance), (mse == 0).cast("double"))
    return struct(
        lit(model).alias("model"),
        count(actual).alias("test_rows"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        variance.alias("label_variance"),
        r2.alias("r2"),
    )


def errors_by_date(predictions: DataFrame) -> DataFrame:
    """Compute mean actual oil, mean predicted oil and MAE over each date's labelled rows."""
    predicted = when(col(LABEL).isNotNull(), col("predicted_oil_ton"))
    return (
        predictions.filter(col("date").isNotNull())
        .groupBy("date")
        .agg(
            count(LABEL).alias("labelled_rows"),
            mean(LABEL).alias("mean_actual"),
            avg(predicted).alias("mean_predicted"),
            avg("abs_error").alias("mae"),
        )
    )


def parity_points(predictions: DataFrame) -> DataFrame:
    """Return actual and predicted oil for a parity plot, with the axis limit ``axis_max``."""
    points = predictions.select(
        *EXAMPLE_KEY, col("predicted_oil_ton").alias("predicted")
    )
    axis_max = points.agg(F.max(greatest(col(LABEL).cast("double"), "predicted")))
    return points.withColumn("axis_max", axis_max.scalar())


def monthly_backtest(features: DataFrame, min_train_rows: int = 5) -> DataFrame:
    """Evaluate the linear model on each month, training on an expanding window of earlier months.

    This takes two passes over the complete examples, regardless of the number of months. Only one
    summary row per calendar month is collected to the driver.
    """
    complete_df = features.dropna(subset=["date", LABEL, *FEATURES])
    examples = materialize_table(
        complete_df.select(month_start("date").alias("month_start"), *FEATURES, LABEL)
    )
    summaries = examples.groupBy("month_start").agg(
        ScatterStats.aggregate([*FEATURES, LABEL])
    )
    monthly_stats = sorted(summaries.collect())
    cumulative_stats = accumulate(
        ScatterStats.of(summary) for _, summary in monthly_stats
    )
    model_rows = [
        {
            "month_start": month,
            "train_rows": train_stats.count,
            **asdict(train_stats.fit()),
        }
        for (month, _), train_stats in zip(monthly_stats[1:], cumulative_stats)
        if train_stats.count >= min_train_rows
    ]
    schema = "month_start date, train_rows long, intercept double, coefficients array<double>"
    models = create_literal_df(features.sparkSession, model_rows, schema)
    terms = (
        col("coefficients")[index] * col(name) for index, name in enumerate(FEATURES)
    )
    error = col(LABEL) - sum(terms, col("intercept"))
    return (
        examples.join(broadcast(models), "month_start")
        .groupBy("month_start", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
