"""Linear regression from means and covariances.

A single aggregation computes the sufficient statistics, which can be merged across groups of
rows. Fitting a model for every month of a backtest therefore takes only one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, struct

from fieldmart.sources.files import create_record, read_record

# Relative variation below this tolerance is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel:
        """Fit ordinary least squares with an intercept. Features and label must be non-null."""
        summary = train_df.agg(ScatterStats.aggregate([*features, label])).first()[0]
        return ScatterStats.of(summary).fit()

    def prediction(self, features: Sequence[Column]) -> Column:
        terms = (
            weight * feature for weight, feature in zip(self.coefficients, features)
        )
        return sum(terms, lit(self.intercept))

    def predict(
        self, df: DataFrame, features: Sequence[Column], output_col: str
    ) -> DataFrame:
        return df.withColumn(output_col, self.prediction(features))

    def save(self, spark: SparkSession, folder: str) -> None:
        create_record(spark, f"{folder}/coefficients.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        return cls(**read_record(spark, f"{folder}/coefficients.json"))


@dataclass(frozen=True)
class ScatterStats:
    """The row count, means and scatter matrix of the features and label, with the label last."""

    count: int
    means: np.ndarray
    products: np.ndarray

    @staticmethod
    def aggregate(columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result is parsed by :meth:`of`."""
        values = [col(name).cast("double") for name in columns]
        pairs = combinations_with_replacement(values, 2)
        return struct(
            F.count("*"),
            array(*map(avg, values)),
            array(*[covar_pop(*pair) for pair in pairs]),
        )

    @classmethod
    def of(cls, summary: Row) -> ScatterStats:
        count, means, covariances = summary
        scatter = np.zeros((len(means), len(means)))
        if not count:
            return cls(0, np.zeros(len(means)), scatter)
        upper_indices = np.triu_indices(len(means))
        scatter[upper_indices] = scatter.T[upper_indices] = np.multiply(
            covariances, count
        )
        return cls(count, np.array(means), scatter)

    def __add__(self, other: ScatterStats) -> ScatterStats:
        count = self.count + other.count
        mean_delta = other.means - self.means
        between_scatter = (
            np.outer(mean_delta, mean_delta) * self.count * other.count / count
        )
        means = self.means + mean_delta * other.count / count
        return ScatterStats(
            count, means, self.products + other.products + between_scatter
        )

    def fit(self) -> LinearModel:
        """Solve the normal equations.

        Constant features get a zero coefficient, and duplicate features split theirs evenly.
        """
        feature_means = self.means[:-1]
        scatter = self.products[:-1]
        norms = np.sqrt(np.diag(scatter))
        has_variance = norms > _NUMERICAL_TOLERANCE * np.abs(feature_means) * np.sqrt(
            self.count
        )
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=has_variance)
        correlations = scatter[:, :-1] * np.outer(scale, scale)
        weights = (
            scale
            * np.linalg.lstsq(
                correlations, scatter[:, -1] * scale, rcond=_NUMERICAL_TOLERANCE
            )[0]
        )
        return LinearModel(
            float(self.means[-1] - weights @ feature_means), weights.tolist()
        )
