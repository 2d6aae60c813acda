"""Logistic regression fitted with MLlib and applied as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, lit

from fieldmart.functions.exact import coalesce_zero
from fieldmart.models.least_squares import LinearModel

# Floating-point sums depend on task completion order, so round coefficients for reproducibility.
_COEFFICIENT_DIGITS = 6


def fit_logistic_probability(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the probability that the binary ``label`` is 1.

    If the training data contains only one class, return that class as a constant.
    """
    positive_rate = train_df.agg(coalesce_zero(avg(label))).first()[0]
    if positive_rate in (0.0, 1.0):
        return lit(positive_rate)
    vectors = train_df.select(
        label, array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(labelCol=label, regParam=1e-3, tol=1e-4).fit(vectors)
    weights = (model.intercept, *model.coefficients)
    intercept, *coefficients = (
        float(f"{weight:.{_COEFFICIENT_DIGITS}g}") for weight in weights
    )
    log_odds = LinearModel(intercept, coefficients).prediction(list(map(col, features)))
    return 1 / (1 + exp(-log_odds))
