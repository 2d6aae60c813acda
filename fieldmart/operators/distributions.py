"""Exact column quantiles and moments that scale to any row count or cardinality.

Both use a frequency table with the columns ``measure``, ``value`` and ``weight``. For measures
with two decimal places it is much smaller than the source data, so a single scan supports any
number of statistics.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum, struct, when

_BINS_PER_LOG_UNIT = 128
_BINS_PER_REFINEMENT = 2048
_SQRT_DIGITS = 40


def build_frequency_table(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Count the occurrences of each value per measure, including nulls."""
    unpivoted_df = df.unpivot([], list(measures), "measure", "value")
    return unpivoted_df.groupBy("measure", "value").agg(F.count("*").alias("weight"))


def build_unit_weight_table(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Build an unaggregated frequency table (weight 1 per row) for high-cardinality measures."""
    return df.unpivot([], list(measures), "measure", "value").withColumn(
        "weight", lit(1)
    )


@dataclass(frozen=True)
class Moments:
    """Exact summary statistics for a measure with at least one non-null value."""

    count: int
    missing: int
    total: Fraction
    squares: Fraction
    lowest: Fraction
    highest: Fraction

    @property
    def mean(self) -> Fraction:
        return self.total / self.count

    @property
    def varies(self) -> bool:
        return self.lowest < self.highest

    @property
    def population_std(self) -> Fraction:
        return _square_root(self._scatter / self.count)

    @property
    def sample_std(self) -> Fraction | None:
        return (
            _square_root(self._scatter / (self.count - 1)) if self.count > 1 else None
        )

    def limits(self, num_std: float) -> tuple[float, float]:
        """Return the bounds ``num_std`` sample standard deviations below and above the mean.

        Bounds are rounded only once, so a value exactly on a bound compares equal to it.
        """
        margin = Fraction(str(num_std)) * (self.sample_std or 0)
        return float(self.mean - margin), float(self.mean + margin)

    def filled_with(self, value: Fraction) -> Moments:
        """Return the moments after imputing nulls with ``value``, which must be within min/max."""
        return replace(
            self,
            count=self.count + self.missing,
            missing=0,
            total=self.total + self.missing * value,
            squares=self.squares + self.missing * value**2,
        )

    @property
    def _scatter(self) -> Fraction:
        return self.squares - self.total**2 / self.count


def compute_moments(frequency_df: DataFrame) -> dict[str, Moments]:
    """Compute per-measure moments from a decimal frequency table, omitting all-null measures."""
    sums_df = frequency_df.groupBy("measure").agg(
        _moment_sums(col("value"), col("weight"))
    )
    return _as_moments(sums_df.collect())


def compute_column_moments(
    df: DataFrame, measures: Collection[str]
) -> dict[str, Moments]:
    """Compute moments directly from decimal columns in a single global aggregation."""
    unit_weight = lit(1).cast("long")
    sums_df = df.agg(*[_moment_sums(col(measure), unit_weight) for measure in measures])
    return _as_moments(zip(measures, sums_df.first()))


def _moment_sums(value: Column, weight: Column) -> Column:
    return struct(
        F.sum(when(value.isNotNull(), weight).otherwise(0)),
        F.sum(when(value.isNull(), weight).otherwise(0)),
        F.sum(value * weight),
        F.sum(value * value * weight),
        F.min(value),
        F.max(value),
    )


def _as_moments(sums: Iterable[tuple[str, Sequence]]) -> dict[str, Moments]:
    return {
        measure: Moments(count, null_count, *map(Fraction, decimals))
        for measure, (count, null_count, *decimals) in sums
        if count
    }


def _square_root(value: Fraction) -> Fraction:
    scale = value.denominator * 10**_SQRT_DIGITS
    return Fraction(math.isqrt(int(value * scale**2)), scale)


class _Bin(NamedTuple):
    """A histogram bin covering a measure's zero-based ranks ``first`` through ``last``."""

    measure: str
    first: int
    last: int
    lowest: float
    highest: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bin's bounds do not determine it."""
        if rank == self.first or self.lowest == self.highest:
            return self.lowest
        return self.highest if rank == self.last else None


def compute_quantiles(
    frequency_df: DataFrame,
    probabilities: Sequence[float],
    bins_per_log_unit: int = _BINS_PER_LOG_UNIT,
) -> dict[str, list[Fraction]]:
    """Compute exact, linearly interpolated quantiles per measure, omitting all-null measures.

    Spark's ``percentile`` collects all distinct values in one task. This instead builds a coarse
    histogram and recursively refines the bins that contain a target rank. That takes two to four
    passes, each returning a bounded number of bins, so ``frequency_df`` should be cheap to
    rescan. Values must be finite and may appear in multiple rows.

    ``bins_per_log_unit`` sets the resolution of the first pass and does not affect the result.
    Values known to lie in a narrow range can use more bins, which reduces the number of passes.
    """
    value = col("value")
    values_df = frequency_df.withColumn("value", value.cast("double")).filter(
        value.isNotNull()
    )
    log_scaled = signum(value) * log1p(F.abs(value)) * bins_per_log_unit
    bins = _count_bins(values_df, _bin_key(0, log_scaled))

    last_ranks = {bin_.measure: bin_.last for bin_ in bins}
    positions_by_measure = {
        measure: [
            Fraction(str(probability)) * last_rank for probability in probabilities
        ]
        for measure, last_rank in last_ranks.items()
    }
    target_ranks = {
        (measure, rank)
        for measure, positions in positions_by_measure.items()
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }
    value_by_rank = _values_at_ranks(values_df, bins, target_ranks)

    def interpolate(measure: str, position: Fraction) -> Fraction:
        lower = value_by_rank[measure, math.floor(position)]
        return lower + (value_by_rank[measure, math.ceil(position)] - lower) * (
            position % 1
        )

    return {
        measure: [interpolate(measure, position) for position in positions]
        for measure, positions in positions_by_measure.items()
    }


def _values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], target_ranks: Iterable[tuple[str, int]]
) -> dict[tuple[str, int], Fraction]:
    """Return the value for each (measure, rank) pair, given sorted bins that cover those ranks."""
    resolved, unresolved = {}, {}
    for measure, rank in target_ranks:
        bin_ = bins[bisect_right(bins, (measure, rank), key=lambda b: b[:2]) - 1]
        value = bin_.value_at(rank)
        if value is None:
            unresolved[measure, rank] = bin_
        else:
            # The double's shortest round-trip representation recovers the original decimal.
            resolved[measure, rank] = Fraction(repr(value))
    if not unresolved:
        return resolved
    refined_bins = _count_bins(
        values_df, coalesce(*[_refine_bin(bin_) for bin_ in set(unresolved.values())])
    )
    return resolved | _values_at_ranks(values_df, refined_bins, unresolved)


def _refine_bin(bin_: _Bin) -> Column:
    """Return a finer bin key for values within ``bin_``, and null for all other values."""
    value = col("value")
    normalized = (value - bin_.lowest) / (bin_.highest - bin_.lowest)
    in_bin = (col("measure") == bin_.measure) & value.between(bin_.lowest, bin_.highest)
    return when(in_bin, _bin_key(bin_.first, normalized * _BINS_PER_REFINEMENT))


def _bin_key(first_rank: int, scaled_value: Column) -> Column:
    """Build a bin key from the parent range's first rank and an order-preserving scaled value."""
    return struct(
        lit(first_rank).cast("long").alias("start"), floor(scaled_value).alias("step")
    )


def _count_bins(values_df: DataFrame, bin_key: Column) -> list[_Bin]:
    histogram_df = (
        values_df.withColumn("bin", bin_key)
        .filter(col("bin").isNotNull())
        .groupBy("measure", "bin.start", "bin.step")
        .agg(F.sum("weight"), F.min("value"), F.max("value"))
    )
    bins, next_rank = [], {}
    for measure, start, _, weight, min_value, max_value in sorted(
        histogram_df.collect()
    ):
        first_rank = next_rank.get((measure, start), start)
        next_rank[measure, start] = first_rank + weight
        bins.append(
            _Bin(measure, first_rank, first_rank + weight - 1, min_value, max_value)
        )
    return bins
