"""Deterministic sampling from a row key and a seed, independent of row order and partitioning."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fieldmart.functions.exact import ColumnOrName

# A Poisson(1) variable exceeds this about once in 10^14 draws.
_MAX_BOOTSTRAP_WEIGHT = 15


def uniform_draw(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of a hash of the seed and key."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / 2**53


def bootstrap_weight(draw: Column) -> Column:
    """Convert a uniform ``draw`` to a Poisson(1) bootstrap weight using the inverse CDF."""
    cdf = accumulate(
        1 / (math.e * math.factorial(k)) for k in range(_MAX_BOOTSTRAP_WEIGHT)
    )
    cases = [when(draw < cumulative_prob, k) for k, cumulative_prob in enumerate(cdf)]
    return coalesce(*cases, lit(_MAX_BOOTSTRAP_WEIGHT))


def explode_tree_ids(num_trees: int) -> Column:
    """Explode each row into one row per tree ID."""
    return explode(sequence(lit(0), lit(num_trees - 1)))
