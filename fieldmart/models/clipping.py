"""Estimate the normal range of each pump measure by sigma clipping.

Outliers inflate the standard deviation used to detect them. Removing them iteratively until none
remain gives a baseline that reflects only normal operation.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldmart.models.baseline import Z_THRESHOLD
from fieldmart.operators.distributions import (
    Moments,
    build_frequency_table,
    compute_moments,
)
from fieldmart.operators.reshape import create_literal_df
from fieldmart.runtime import materialize
from fieldmart.sources.schemas import PUMP_MEASURES

_SCHEMA = (
    "measure string, rounds int, kept_values long, removed_values long, mean_value double,"
    " std_value double, min_value double, max_value double"
)


def sigma_clipped_ranges(
    sensors: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return one summary row per measure after iteratively clipping at ``threshold`` sigma.

    The readings are scanned once. A measure's remaining values always form a contiguous range, so
    each iteration only filters the frequency table and the query plan never grows.
    """
    if threshold < 1:
        raise ValueError("a threshold below 1 could remove every value")
    freq_table = materialize(build_frequency_table(sensors, PUMP_MEASURES))
    initial_moments = compute_moments(freq_table)
    clipped_moments, iterations = dict(initial_moments), Counter()
    while new_limits := {
        measure: limits
        for measure, moments in clipped_moments.items()
        if (limits := _narrow_range(moments, threshold))
    }:
        range_filters = (
            (col("measure") == measure) & col("value").cast("double").between(*limits)
            for measure, limits in new_limits.items()
        )
        clipped_moments |= compute_moments(
            freq_table.filter(reduce(or_, range_filters))
        )
        iterations.update(new_limits.keys())

    def build_summary_row(measure: str) -> dict:
        row = {
            "measure": measure,
            "rounds": iterations[measure],
            "kept_values": 0,
            "removed_values": 0,
        }
        if moments := clipped_moments.get(measure):
            row.update(
                kept_values=moments.count,
                removed_values=initial_moments[measure].count - moments.count,
                mean_value=float(moments.mean),
                std_value=float(moments.sample_std) if moments.count > 1 else None,
                min_value=float(moments.lowest),
                max_value=float(moments.highest),
            )
        return row

    return create_literal_df(
        sensors.sparkSession, map(build_summary_row, PUMP_MEASURES), _SCHEMA
    )


def _narrow_range(moments: Moments, threshold: float) -> tuple[float, float] | None:
    """Clip a measure's range to its sigma limits, or return None if it is already within them."""
    low, high = moments.limits(threshold)
    full_range = float(moments.lowest), float(moments.highest)
    clipped_range = max(low, full_range[0]), min(high, full_range[1])
    return None if clipped_range == full_range else clipped_range
