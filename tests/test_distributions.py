import statistics
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from fieldmart.operators.distributions import (
    build_frequency_table,
    compute_moments,
    compute_quantiles,
    build_unit_weight_table,
)

QUANTILE_PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.9, 1]


def build_decimal_frequencies(spark, *values):
    rows = [(None if value is None else Decimal(value),) for value in values]
    return build_frequency_table(spark.createDataFrame(rows, "x decimal(8,2)"), ["x"])


def test_quantiles_match_numpy_for_edge_case_distributions(spark):
    rng, num_rows = np.random.default_rng(3), 6001
    samples_pdf = pd.DataFrame(
        {
            "normal": rng.normal(size=num_rows),
            "overlapping": rng.normal(size=num_rows),
            "far_flung": rng.choice([-1, 1], num_rows)
            * 10 ** rng.uniform(-200, 200, num_rows),
            "crowded": 1 + rng.integers(0, 10**6, num_rows) * 2.0**-52,
            "mostly_zero": np.where(
                rng.random(num_rows) < 0.7, 0, rng.exponential(size=num_rows)
            ),
            "constant": np.full(num_rows, 4.2),
        }
    )
    weight_table = build_unit_weight_table(
        spark.createDataFrame(samples_pdf).checkpoint(), samples_pdf
    )

    actual = compute_quantiles(weight_table, QUANTILE_PROBABILITIES)
    for name, values in samples_pdf.items():
        expected = np.quantile(values, QUANTILE_PROBABILITIES)
        assert list(map(float, actual[name])) == pytest.approx(
            expected, rel=1e-15, abs=0
        )


def test_quantiles_of_decimals_are_exact_and_interpolated(spark):
    frequencies = build_decimal_frequencies(
        spark, "0.1", "0.2", "0.2", "0.31", "0.4", "10", None
    )
    assert compute_quantiles(frequencies, [0.5, 0.75]) == {
        "x": [Fraction("0.255"), Fraction("0.3775")]
    }


def test_all_null_measure_has_no_statistics(spark):
    frequencies = build_decimal_frequencies(spark, None)
    assert compute_quantiles(frequencies, [0.5]) == compute_moments(frequencies) == {}


def test_moments_account_for_imputed_nulls(spark):
    moments = compute_moments(
        build_decimal_frequencies(spark, "1.5", "1.5", "4", None, None)
    )["x"]
    imputed_moments = moments.filled_with(Fraction(2))

    assert float(moments.sample_std) == statistics.stdev([1.5, 1.5, 4])
    assert float(imputed_moments.mean) == statistics.mean([1.5, 1.5, 4, 2, 2])
    assert float(imputed_moments.population_std) == statistics.pstdev(
        [1.5, 1.5, 4, 2, 2]
    )


def test_limits_match_boundary_values_exactly(spark):
    moments = compute_moments(build_decimal_frequencies(spark, "0.1", "0.2", "0.3"))[
        "x"
    ]
    assert moments.limits(1) == (0.1, 0.3)
