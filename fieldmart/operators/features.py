"""Well-day feature engineering and train/test splitting for daily oil prediction."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    lit,
    shiftright,
    when,
    xxhash64,
)

from fieldmart.functions.exact import mean, coalesce_zero
from fieldmart.functions.measures import HOURS_PER_DAY, clipped_downtime_hours
from fieldmart.operators.telemetry import WELL_DAY_KEY, get_dated_readings
from fieldmart.runtime import materialize_table

LABEL = "daily_oil_ton"
EXAMPLE_KEY = [*WELL_DAY_KEY, LABEL]
FEATURES = ["avg_pressure", "avg_temperature", "power_kw", "pump_hours"]


def get_telemetry_aggregates() -> dict[str, Column]:
    """Return the well-day telemetry aggregate expressions used to build the features."""
    return {
        "metered_pressure": mean("pressure_out"),
        "metered_temperature": mean("temperature"),
        "metered_power": mean(col("pump_current") * col("pressure_out")) / 1000,
        "readings": F.count("*"),
        "metered_hours": bit_count(bit_or(F.expr("shiftleft(1, hour(timestamp))"))),
    }


def build_flow_features(
    targets_df: DataFrame,
    telemetry_df: DataFrame,
    production_df: DataFrame,
    clock_hours: bool = False,
    daily_telemetry_df: DataFrame | None = None,
) -> DataFrame:
    """Build one feature row per distinct target from telemetry, falling back to production reports.

    The two sources of ``power_kw`` are on different scales: telemetry gives current times
    pressure, while a report gives metered energy.

    By default ``pump_hours`` matches the marts: the day's reading count times the target's row
    count times the report count (at least 1), so it is 0 without telemetry. With ``clock_hours``
    it is the number of distinct hours with a reading, falling back to 24 minus reported downtime.

    Each table is aggregated to well-days before joining, so duplicates increase counts without
    join fan-out. To avoid rescanning ``telemetry_df``, pass precomputed well-day results of
    :func:`get_telemetry_aggregates` as ``daily_telemetry_df``.
    """
    examples_df = targets_df.groupBy(EXAMPLE_KEY).agg(F.count("*").alias("copies"))
    if daily_telemetry_df is None:
        agg_exprs = [
            expr.alias(name) for name, expr in get_telemetry_aggregates().items()
        ]
        daily_telemetry_df = (
            get_dated_readings(telemetry_df).groupBy(WELL_DAY_KEY).agg(*agg_exprs)
        )
    daily_production_df = production_df.groupBy(WELL_DAY_KEY).agg(
        F.max("pressure").cast("double").alias("reported_pressure"),
        F.max("temperature").cast("double").alias("reported_temperature"),
        (F.max("energy_kwh").cast("double") / HOURS_PER_DAY).alias("reported_power"),
        F.max("downtime_hours").alias("downtime_hours"),
        F.count("*").alias("reports"),
    )
    if clock_hours:
        pump_hours = coalesce(
            "metered_hours", HOURS_PER_DAY - clipped_downtime_hours()
        ).cast("double")
    else:
        pump_hours = (
            coalesce_zero("readings") * col("copies") * coalesce("reports", lit(1))
        )
    return (
        examples_df.join(daily_telemetry_df, WELL_DAY_KEY, "left")
        .join(daily_production_df, WELL_DAY_KEY, "left")
        .select(
            *EXAMPLE_KEY,
            coalesce("metered_pressure", "reported_pressure").alias("avg_pressure"),
            coalesce("metered_temperature", "reported_temperature").alias(
                "avg_temperature"
            ),
            coalesce("metered_power", "reported_power").alias("power_kw"),
            pump_hours.alias("pump_hours"),
        )
    )


def holdout_split(
    examples_df: DataFrame, test_fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_fraction`` of the labelled examples, rounded up.

    Test rows are those with the lowest seeded key hashes. Unlike ``randomSplit``, this gives an
    exact fraction and is deterministic regardless of row order or partitioning. The examples are
    materialized to avoid recomputation.
    """
    materialized_df = materialize_table(examples_df)
    key_hash = when(col(LABEL).isNotNull(), xxhash64(lit(seed), *EXAMPLE_KEY))
    cutoff = _find_hash_cutoff(
        materialized_df.select(key_hash.alias("draw")).dropna(), test_fraction
    )
    return materialized_df.withColumn(
        "is_test", coalesce(key_hash <= lit(cutoff), lit(False))
    )


def _find_hash_cutoff(hashes_df: DataFrame, fraction: float) -> int | None:
    """Find the largest hash in the lowest ``fraction`` by 12-bit radix select, avoiding a sort."""
    target_rank = None
    for shift in (52, 40, 28, 16, 4, 0):
        prefix = shiftright("draw", shift)
        bins = sorted(
            hashes_df.groupBy(prefix).agg(F.count("*"), F.max("draw")).collect()
        )
        if target_rank is None:
            target_rank = math.ceil(
                Fraction(str(fraction)) * sum(count for _, count, _ in bins)
            )
        if not target_rank:
            return None
        for bin_prefix, count, max_hash in bins:
            if target_rank <= count:
                break
            target_rank -= count
        if target_rank == count:
            break
        hashes_df = hashes_df.filter(prefix == bin_prefix)
    return max_hash
