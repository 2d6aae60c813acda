"""Daily aggregations and completeness checks for wellhead telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from fieldmart.functions.exact import mean, coalesce_zero, safe_divide, total
from fieldmart.functions.measures import HOURS_PER_DAY
from fieldmart.functions.times import (
    MICROS_PER_HOUR,
    time_bucket_start,
    calendar_day,
    hours_interval,
    epoch_micros,
    hours_between,
    month_start,
)
from fieldmart.runtime import coalesce_for_sketches

WELL_DAY_KEY = ["well_id", "date"]

# Maps each output mean column to its source telemetry column.
_MEAN_SOURCE_COLUMNS = {
    "avg_pressure_in": "pressure_in",
    "avg_pressure_out": "pressure_out",
    "avg_temperature": "temperature",
    "avg_pump_speed": "pump_speed_rpm",
    "avg_pump_current": "pump_current",
    "avg_vibration": "vibration",
    "avg_oil_flow_rate": "oil_flow_rate",
}

DAILY_COLUMNS = [
    *WELL_DAY_KEY,
    "avg_pressure_in",
    "avg_pressure_out",
    "avg_temperature",
    "avg_pump_speed",
    "avg_pump_current",
    "pump_hours",
    "avg_vibration",
    "avg_oil_flow_rate",
    "avg_pressure",
    "power_kw",
]

_ADDITIVE_COLUMNS = [
    "pump_hours",
    *(
        f"{source_col}_{suffix}"
        for source_col in _MEAN_SOURCE_COLUMNS.values()
        for suffix in ("sum", "count")
    ),
]

# A sketch keeps 2^14 hashes: it is exact up to that many wells and has 0.8% error beyond.
_SKETCH_SIZE_LOG2 = 14


def get_dated_readings(telemetry: DataFrame) -> DataFrame:
    """Drop readings with a null well ID or timestamp and add a ``date`` column."""
    valid_readings = telemetry.filter(
        col("well_id").isNotNull() & col("timestamp").isNotNull()
    )
    return valid_readings.withColumn("date", calendar_day("timestamp"))


def aggregate_daily_telemetry(telemetry: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Average readings per well and day.

    ``pump_hours`` is the reading count, since readings arrive roughly hourly. Each keyword argument
    adds a named aggregate, computed in the same pass.
    """
    return aggregate_daily_sums(telemetry, **extra_aggs).select(
        *DAILY_COLUMNS, *extra_aggs
    )


def aggregate_daily_sums(telemetry: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate like :func:`aggregate_daily_telemetry`, keeping exact sums and counts.

    The sums and counts allow later readings to be merged incrementally.
    """
    sums = (
        get_dated_readings(telemetry)
        .groupBy(WELL_DAY_KEY)
        .agg(
            count("*").alias("pump_hours"),
            *[
                total(source_col).alias(f"{source_col}_sum")
                for source_col in _MEAN_SOURCE_COLUMNS.values()
            ],
            *[
                count(source_col).alias(f"{source_col}_count")
                for source_col in _MEAN_SOURCE_COLUMNS.values()
            ],
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )
    return _with_means(sums)


def merge_daily_sums(existing_sums: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Merge two results of :func:`aggregate_daily_sums` and recompute the means."""
    grouped = existing_sums.unionByName(new_sums).groupBy(WELL_DAY_KEY)
    return _with_means(
        grouped.agg(*[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS])
    )


def _with_means(sums: DataFrame) -> DataFrame:
    means = {
        name: safe_divide(f"{source_col}_sum", f"{source_col}_count")
        for name, source_col in _MEAN_SOURCE_COLUMNS.items()
    }
    return sums.withColumns(means).withColumns(
        {
            "avg_pressure": (col("avg_pressure_in") + col("avg_pressure_out")) / 2,
            "power_kw": col("avg_pump_current") * col("avg_pressure_out") / 1000,
        }
    )


def reconcile_with_production(telemetry: DataFrame, production: DataFrame) -> DataFrame:
    """Compare metered oil with the latest reported oil for every well-day in either input."""
    metered = (
        get_dated_readings(telemetry)
        .groupBy(WELL_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            (mean("oil_flow_rate") * HOURS_PER_DAY).alias("metered_oil_ton"),
        )
    )
    reported = (
        production.filter(col("well_id").isNotNull())
        .groupBy(WELL_DAY_KEY)
        .agg(
            count("*").alias("reports"),
            max_by("oil_ton", "prod_id").cast("double").alias("reported_oil_ton"),
        )
    )
    metered_ratio = when(
        col("reported_oil_ton") > 0, safe_divide("metered_oil_ton", "reported_oil_ton")
    )
    return metered.join(reported, WELL_DAY_KEY, "full").select(
        *WELL_DAY_KEY,
        coalesce_zero("readings").alias("readings"),
        coalesce_zero("reports").alias("reports"),
        "metered_oil_ton",
        "reported_oil_ton",
        metered_ratio.alias("metered_ratio"),
    )


def find_telemetry_gaps(telemetry: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` after each well's first reading.

    An ongoing gap has a null ``resumed_at`` and is measured up to the table's latest reading.

    Readings are grouped into buckets of ``threshold_hours``. A qualifying gap cannot fit inside one
    bucket, so only each bucket's first and last timestamps are needed. This bounds the size of each
    window partition by the time range.
    """
    buckets = (
        get_dated_readings(telemetry)
        .withColumn("block", time_bucket_start("timestamp", threshold_hours))
        .groupBy("well_id", "block")
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_heard_at"),
        )
    )
    next_reading_at = lead("first_at").over(
        Window.partitionBy("well_id").orderBy("block")
    )
    gap_end = coalesce("resumed_at", telemetry.agg(F.max("timestamp")).scalar())
    return (
        buckets.select("well_id", "last_heard_at", next_reading_at.alias("resumed_at"))
        .withColumn("silent_hours", hours_between("last_heard_at", gap_end))
        .filter(col("silent_hours") > threshold_hours)
    )


def resample_hourly(telemetry: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each well's readings to hourly means, filling gaps of up to ``max_gap_hours``.

    Missing values are linearly interpolated between the nearest non-null hours, if those are at most
    ``max_gap_hours`` apart. Aggregating by hour first bounds the size of each window partition by
    the time range.
    """
    measure_cols = telemetry.drop("record_id", "well_id", "timestamp").columns
    hourly_means = (
        get_dated_readings(telemetry)
        .withColumn("hour_start", time_bucket_start("timestamp", 1))
        .groupBy("well_id", "hour_start")
        .agg(
            count("*").alias("readings"),
            *[mean(name).alias(name) for name in measure_cols],
        )
        .withColumn("hour", (epoch_micros("hour_start") / MICROS_PER_HOUR).cast("long"))
    )
    hour, step = col("hour"), col("step")
    well_window = Window.partitionBy("well_id").orderBy("hour")
    lookback = well_window.rowsBetween(-max_gap_hours, 0)
    lookahead = well_window.rowsBetween(1, max_gap_hours)
    neighbour_cols = {"gap": lead("hour").over(well_window) - hour}
    for name in measure_cols:
        observation = when(
            col(name).isNotNull(), struct("hour", col(name).alias("value"))
        )
        neighbour_cols[f"{name}_before"] = last(observation, ignorenulls=True).over(
            lookback
        )
        neighbour_cols[f"{name}_after"] = first(observation, ignorenulls=True).over(
            lookahead
        )

    def interpolate(name: str) -> Column:
        before = col(f"{name}_before")
        after = col(f"{name}_after")
        span = after["hour"] - before["hour"]
        elapsed = hour + step - before["hour"]
        interpolated = (
            before["value"] + (after["value"] - before["value"]) * elapsed / span
        )
        return (
            when(elapsed == 0, before["value"])
            .when(span <= max_gap_hours, interpolated)
            .alias(name)
        )

    hours_to_fill = when(col("gap") <= max_gap_hours, col("gap") - 1).otherwise(0)
    return (
        hourly_means.withColumns(neighbour_cols)
        .withColumn("step", explode(sequence(lit(0), hours_to_fill.cast("int"))))
        .select(
            "well_id",
            (col("hour_start") + hours_interval(step)).alias("hour_start"),
            when(step == 0, col("readings")).otherwise(0).alias("readings"),
            *map(interpolate, measure_cols),
        )
    )


def reporting_wells(telemetry: DataFrame) -> DataFrame:
    """Count readings and estimate distinct reporting wells per day, per month and overall.

    Theta sketches are built once per day and merged for the coarser grains. A sketch depends only
    on the set of wells, so duplicates and row order do not affect the estimates.
    """
    daily_sketches = (
        coalesce_for_sketches(get_dated_readings(telemetry))
        .groupBy("date")
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg("well_id", _SKETCH_SIZE_LOG2).alias("wells"),
        )
    )
    period_starts = {
        "day": col("date"),
        "month": month_start("date"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    # Ensure the overall row exists even when there are no readings.
    overall = telemetry.sparkSession.range(1).select(lit("all").alias("grain"))
    merged_sketch = theta_union_agg("wells", _SKETCH_SIZE_LOG2)
    return (
        daily_sketches.select(inline(array(*periods)), "readings", "wells")
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            coalesce_zero(F.sum("readings")).alias("readings"),
            theta_sketch_estimate(merged_sketch).alias("reporting_wells"),
        )
    )
