"""Deterministic arithmetic on decimal measures, independent of row order and partitioning.

Measures are summed as decimals and cast to double only at the end. Spark's built-in ``avg`` would
limit the mean to six decimal places, and summing doubles is not reproducible across runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    from_json,
    lit,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def total(column: ColumnOrName) -> Column:
    """Return the exact sum, or null if there are no non-null values.

    Low-precision decimals are first widened to precision 8. The sum can then hold trillions of
    readings while Spark still accumulates it in a 64-bit integer.
    """
    return F.sum(coalesce(column, lit(None).cast(DecimalType(8, 2))))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return the exact sum as a double, or 0 if there are no non-null values."""
    return coalesce(total(column).cast("double"), lit(0.0))


def coalesce_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null on division by zero."""
    return try_divide(as_column(dividend).cast("double"), divisor)


def mean(column: ColumnOrName) -> Column:
    """Return the mean of the non-null values as a double, or null if there are none."""
    return safe_divide(total(column), F.count(column))


def exact_ratio(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a sum by its count, returning a decimal with scale 20 for ranking and rounding.

    Unlike floating-point division, this guarantees that equal means compare equal, preserving ties.
    """
    return try_divide(as_column(amount).cast(DecimalType(22, 4)), count)


def percent_half_even(fraction: Column) -> Column:
    """Convert an exact fraction to a percentage, rounded half to even to two decimal places."""
    return (bround(fraction, 4) * 100).cast("double")


def round_score(score: Column, decimals: int) -> Column:
    """Round a double half to even after scaling it, matching NumPy and pandas."""
    return rint(score * 10**decimals) / 10**decimals


def to_hundredths(column: ColumnOrName) -> Column:
    """Convert a measure with two decimal places to an integer number of hundredths."""
    return (as_column(column) * 100).cast("long")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def double_literal(value: Fraction | float | None) -> Column:
    return lit(None).cast("double") if value is None else lit(float(value))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding one call per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the output type for published measures."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
