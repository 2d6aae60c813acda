"""Descriptive statistics: correlations, equal-width bins, summaries and box plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from fieldmart.functions.exact import (
    cast_decimals_to_double,
    double_literal,
    flag,
    to_hundredths,
    coalesce_zero,
    safe_divide,
)
from fieldmart.operators.distributions import (
    build_frequency_table,
    compute_moments,
    compute_quantiles,
)
from fieldmart.operators.reshape import aggregate_to_rows
from fieldmart.runtime import coalesce_for_sketches, materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Bins exclude their lower edge, so the first edge is lowered by this fraction of the range.
_EDGE_MARGIN = Fraction(1, 1000)


def compute_tukey_fences(q1, q3, iqr_multiplier=IQR_MULTIPLIER):
    """Return Tukey's lower and upper outlier fences. The quartiles may be numbers or columns."""
    return q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate rows where both columns are non-null into ``pair_count`` and Pearson's ``r``.

    ``r`` is null if either column is constant over those rows, whereas Spark's ``corr`` raises.
    """
    both_non_null = col(x_col).isNotNull() & col(y_col).isNotNull()
    x, y = (when(both_non_null, col(name)) for name in (x_col, y_col))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    if x_col == y_col:
        r = lit(1.0)
    else:
        r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clipped_r = greatest(least(r, lit(1.0)), lit(-1.0))
    return struct(
        count(x).alias("pair_count"), when(has_variance, clipped_r).alias("r")
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of ``columns`` in a single pass."""

    def get_pair_alias(pair: Sequence[str]) -> str:
        return "__".join(sorted(pair))

    unique_pairs = combinations_with_replacement(columns, 2)
    correlations = cast_decimals_to_double(df).agg(
        *[correlation(*pair).alias(get_pair_alias(pair)) for pair in unique_pairs]
    )
    pair_structs = [
        struct(
            lit(a).alias("col_a"),
            lit(b).alias("col_b"),
            col(get_pair_alias((a, b))).alias("of"),
        )
        for a, b in product(columns, repeat=2)
    ]
    return correlations.select(inline(array(*pair_structs))).select(
        "col_a", "col_b", "of.*"
    )


def compute_equal_width_edges(
    df: DataFrame, measures: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Compute equal-width bin edges for each measure, or an empty list if it has no values.

    A constant measure gets a narrow range around its value.
    """
    ranges = df.agg(*[array(F.min(name), F.max(name)) for name in measures]).first()
    return {
        name: [] if low is None else _edges(Fraction(low), Fraction(high), num_bins)
        for name, (low, high) in zip(measures, ranges)
    }


def _edges(low: Fraction, high: Fraction, num_bins: int) -> list[float]:
    margin = (high - low) * _EDGE_MARGIN
    if low == high:
        padding = (abs(low) or 1) * _EDGE_MARGIN
        low, high = low - padding, high + padding
    upper_edges = [
        low + (high - low) * step / num_bins for step in range(1, num_bins + 1)
    ]
    return [float(edge) for edge in (low - margin, *upper_edges)]


def with_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add a 0-based ``<measure>_bin`` index for each measure. Bins include their upper edge."""

    def build_bin_index(measure: str) -> Column:
        value = col(f"{measure}_bin")
        above_edge_flags = (flag(value > edge) for edge in edges[measure][1:-1])
        return when(value.isNotNull(), sum(above_edge_flags, lit(0)))

    converted = df.withColumns(
        {f"{name}_bin": col(name).cast("double") for name in edges}
    )
    return converted.withColumns(
        {f"{name}_bin": build_bin_index(name) for name in edges}
    )


def compute_histograms(
    df: DataFrame, measures: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute the edges and row counts of each measure's equal-width bins, including empty bins."""
    edges = compute_equal_width_edges(df, measures, num_bins)
    bin_structs = [
        struct(
            lit(measure).alias("measure"),
            lit(index).alias("bin_index"),
            double_literal(lower).alias("lower_edge"),
            double_literal(upper).alias("upper_edge"),
            count_if(col(f"{measure}_bin") == index).alias("row_count"),
        )
        for measure in measures
        for index, (lower, upper) in enumerate(
            pairwise(edges[measure] or [None] * (num_bins + 1))
        )
    ]
    bin_counts = aggregate_to_rows(with_bins(df, edges), bin_structs)
    return bin_counts.filter(col("upper_edge").isNotNull())


def describe(df: DataFrame, measure: str) -> DataFrame:
    """Return one row with a decimal column's count, mean, stddev, min, max and exact quartiles."""
    frequencies = materialize(build_frequency_table(df, [measure]))
    moments = compute_moments(frequencies).get(measure)
    quartiles = compute_quantiles(frequencies, list(QUARTILES.values())).get(
        measure, [None] * len(QUARTILES)
    )
    non_null = frequencies.filter(col("value").isNotNull())
    return non_null.agg(
        coalesce_zero(F.sum("weight")).alias("value_count"),
        safe_divide(F.sum(col("value") * col("weight")), F.sum("weight")).alias(
            "mean_value"
        ),
        double_literal(moments and moments.sample_std).alias("std_value"),
        F.min("value").cast("double").alias("min_value"),
        *[
            double_literal(quartile).alias(name)
            for name, quartile in zip(QUARTILES, quartiles)
        ],
        F.max("value").cast("double").alias("max_value"),
    )


def compute_box_stats(df: DataFrame, group_col: str, measure: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group for a low-precision decimal.

    Rows are pre-aggregated to value counts, so group size is bounded by the cardinality of the
    measure's type. Scaling to hundredths makes the quartiles and fences exact as doubles.
    """
    value, weight = col("value"), col("weight")
    value_counts = (
        df.dropna(subset=[group_col, measure])
        .groupBy(group_col, to_hundredths(measure).alias("value"))
        .agg(count("*").alias("weight"))
    )
    quartiles = value_counts.groupBy(group_col).agg(
        percentile(value, list(QUARTILES.values()), weight).alias("box")
    )
    q1, median, q3 = (col("box")[index] for index in range(len(QUARTILES)))
    within_fences = value.between(*compute_tukey_fences(q1, q3))
    return (
        value_counts.join(quartiles, group_col)
        .groupBy(group_col)
        .agg(
            F.sum(weight).alias("value_count"),
            (F.max(q1) / 100).alias("q1"),
            (F.max(median) / 100).alias("median_value"),
            (F.max(q3) / 100).alias("q3"),
            (F.min(least(when(within_fences, value), q1)) / 100).alias("whisker_low"),
            (F.max(greatest(when(within_fences, value), q3)) / 100).alias(
                "whisker_high"
            ),
            F.sum(when(within_fences, 0).otherwise(weight)).alias("outliers"),
        )
    )


def estimate_quantiles(
    measure: str, probabilities: Mapping[str, float], rank_error: float
) -> Column:
    """Aggregate a measure into a struct of named quantiles, each within ``rank_error`` in rank.

    Each task shuffles a small sketch instead of raw values. Merging sketches loses some accuracy,
    so they are built with a safety margin.
    """
    accuracy = round(4 / rank_error)
    estimates = percentile_approx(
        col(measure).cast("double"), list(probabilities.values()), accuracy
    )
    return struct(
        *[estimates[index].alias(name) for index, name in enumerate(probabilities)]
    )


def estimate_quantiles_by_group(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return the exact ``value_count`` and approximate quantiles for each group and measure."""
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            estimate_quantiles(measure, probabilities, rank_error).alias("estimates"),
        )
        for measure in measures
    ]
    # Skip coalescing when grouped: sketches merge in parallel, and fewer input tasks would overload.
    estimates = aggregate_to_rows(
        df if keys else coalesce_for_sketches(df), measure_structs, keys
    )
    return estimates.select(*keys, "measure", "value_count", "estimates.*")
