"""Candidate split thresholds for decision trees, computed from histograms of all examples."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, count, expr, floor, when

from fieldmart.operators.distributions import compute_quantiles, build_unit_weight_table

_STEPS_PER_BIN = 8


def compute_bin_edges(
    examples: DataFrame, max_bins: Mapping[str, int]
) -> list[list[float]]:
    """Return ascending edges that divide each feature into at most ``max_bins[feature]`` bins.

    Half of the bins are equal-frequency. The rest come from repeatedly bisecting the bin with the
    highest loss, which resolves long tails that quantiles alone would merge into one bin.
    """
    values = build_unit_weight_table(examples, max_bins)
    fine_bin_exprs = [
        when(
            col("measure") == feature,
            _fine_bin_index(max_bins[feature], *map(float, quantiles)),
        )
        for feature, quantiles in compute_quantiles(
            values, [0, 0.25, 0.5, 0.75, 1]
        ).items()
    ]
    if not fine_bin_exprs:
        return [[] for _ in max_bins]
    fine_bins = values.groupBy("measure", coalesce(*fine_bin_exprs)).agg(
        count("*"), F.min("value"), F.max("value")
    )
    histograms = {
        feature: np.array([row[2:] for row in rows], float).T
        for feature, rows in groupby(
            sorted(fine_bins.collect()), key=lambda row: row.measure
        )
    }
    return [
        _edges(*histograms[feature], num_bins) for feature, num_bins in max_bins.items()
    ]


def bin_index(feature: str, edges: Sequence[float]) -> Column:
    """Return the feature's bin index, the number of ``edges`` below its value."""
    return expr(_binary_search_sql(feature, edges, 0))


def _fine_bin_index(
    max_bins: int,
    min_value: float,
    q1: float,
    median: float,
    q3: float,
    max_value: float,
) -> Column:
    """Bin on an asinh scale (linear near the median, log in the tails) to limit the bin count."""
    spread = (q3 - q1) or (max_value - min_value) / 1000 or 1
    return floor(asinh((col("value") - median) / spread) * max_bins * _STEPS_PER_BIN)


def _edges(
    counts: np.ndarray, mins: np.ndarray, maxs: np.ndarray, max_bins: int
) -> list[float]:
    def make_heap_entry(start: int, stop: int) -> tuple[float, int, int]:
        loss = counts[start:stop].sum() * (mins[stop - 1] - mins[start]) ** 2
        return -loss, start, stop

    quantile_bins = (counts.cumsum() - counts) * (max_bins // 2) // counts.sum()
    starts = np.flatnonzero(np.diff(quantile_bins, prepend=-1)).tolist()
    heap = sorted(map(make_heap_entry, starts, [*starts[1:], len(counts)]))
    while len(heap) < max_bins and heap[0][0] < 0:
        _, start, stop = heapq.heappop(heap)
        mid = max(
            int(np.searchsorted(mins, (mins[start] + mins[stop - 1]) / 2)), start + 1
        )
        heapq.heappush(heap, make_heap_entry(start, mid))
        heapq.heappush(heap, make_heap_entry(mid, stop))
    return sorted(
        float(maxs[start - 1] + mins[start]) / 2 for _, start, _ in heap if start
    )


def _binary_search_sql(feature: str, edges: Sequence[float], first_bin: int) -> str:
    if not edges:
        return str(first_bin)
    mid = len(edges) // 2
    left_sql = _binary_search_sql(feature, edges[:mid], first_bin)
    right_sql = _binary_search_sql(feature, edges[mid + 1 :], first_bin + mid + 1)
    return f"if(`{feature}` <= {edges[mid]!r}D, {left_sql}, {right_sql})"
