"""Fleet-wide baseline statistics for each pump measure."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from fieldmart.functions.exact import double_literal, coalesce_zero
from fieldmart.operators.distributions import (
    Moments,
    compute_column_moments,
    build_frequency_table,
    compute_moments,
    compute_quantiles,
)
from fieldmart.runtime import materialize
from fieldmart.sources.files import Record
from fieldmart.sources.schemas import PUMP_MEASURES

Z_THRESHOLD = 2.5


@dataclass(frozen=True)
class Baseline:
    """Fleet-wide mean and standard deviation of each measure, with optional imputation values.

    A fitted baseline is a small set of constants, so applying it needs no join or shuffle and
    also works on streams. Measures with no values are omitted from ``observed``.
    """

    observed: Mapping[str, Moments]
    fills: Mapping[str, Fraction] = field(default_factory=dict)

    @classmethod
    def fit(cls, sensors: DataFrame) -> Baseline:
        """Fit a baseline, ignoring missing values."""
        return cls(compute_column_moments(sensors, PUMP_MEASURES))

    @classmethod
    def fit_filled(cls, sensors: DataFrame) -> Baseline:
        """Fit a baseline that imputes missing values with each measure's median."""
        freq_table = materialize(build_frequency_table(sensors, PUMP_MEASURES))
        medians = {
            measure: median
            for measure, (median,) in compute_quantiles(freq_table, [0.5]).items()
        }
        return cls(compute_moments(freq_table), medians)

    @property
    def readings(self) -> int | None:
        """The number of readings used for fitting, or None if none of them had a value."""
        return next(
            (moments.count + moments.missing for moments in self.observed.values()),
            None,
        )

    def without_filling(self) -> Baseline:
        return Baseline(self.observed)

    def flag(self, readings: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
        """Add ``max_abs_z``, the largest absolute z-score, and the 0/1 ``zscore_anomaly`` flag."""
        return readings.withColumns(
            {
                "max_abs_z": greatest(*map(self.abs_z, PUMP_MEASURES)),
                "zscore_anomaly": self.exceeds(threshold).cast("int"),
            }
        )

    def exceeds(self, threshold: float = Z_THRESHOLD) -> Column:
        """Return whether any absolute z-score is strictly above ``threshold``. Never null."""
        outlier_conditions = [
            ~self._value(measure).between(*self._moments(measure).limits(threshold))
            for measure in PUMP_MEASURES
            if self._varies(measure)
        ]
        return coalesce(reduce(or_, outlier_conditions, lit(False)), lit(False))

    def abs_z(self, measure: str) -> Column:
        """Return the absolute z-score (sample standard deviation); null for a constant measure."""
        if not self._varies(measure):
            return double_literal(None)
        return F.abs(self._deviation(measure)) / double_literal(
            self._moments(measure).sample_std
        )

    def strangest_measure(self) -> Column:
        """Return the name of the first measure that matches a flagged row's ``max_abs_z``."""
        return coalesce(
            *[
                when(self.abs_z(name) == col("max_abs_z"), name)
                for name in PUMP_MEASURES
            ]
        )

    def standardized(self, measure: str) -> Column:
        """Scale the measure to mean 0 and population variance 1.

        Returns 0 for a constant measure and null for a measure with no observed values.
        """
        if not self._varies(measure):
            return double_literal(Fraction(0) if measure in self.observed else None)
        return self._deviation(measure) / double_literal(
            self._moments(measure).population_std
        )

    def point(self) -> list[Column]:
        """Return the model feature columns: the standardized measures, with nulls replaced by 0."""
        return [
            coalesce_zero(self.standardized(measure)).alias(measure)
            for measure in PUMP_MEASURES
        ]

    def to_record(self) -> Record:
        return {
            "observed": {
                measure: [str(value) for value in astuple(moments)]
                for measure, moments in self.observed.items()
            },
            "fills": {measure: str(fill) for measure, fill in self.fills.items()},
        }

    @classmethod
    def from_record(cls, record: Record) -> Baseline:
        observed = {
            measure: Moments(int(count), int(missing), *map(Fraction, stats))
            for measure, (count, missing, *stats) in record["observed"].items()
        }
        return cls(
            observed,
            {measure: Fraction(fill) for measure, fill in record["fills"].items()},
        )

    def _varies(self, measure: str) -> bool:
        return measure in self.observed and self.observed[measure].varies

    def _moments(self, measure: str) -> Moments:
        observed = self.observed[measure]
        return (
            observed.filled_with(self.fills[measure])
            if measure in self.fills
            else observed
        )

    def _value(self, measure: str) -> Column:
        return coalesce(
            col(measure).cast("double"), double_literal(self.fills.get(measure))
        )

    def _deviation(self, measure: str) -> Column:
        return self._value(measure) - double_literal(self._moments(measure).mean)
