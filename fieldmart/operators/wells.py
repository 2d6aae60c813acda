"""Well performance metrics: KPIs, rankings, outages and decline curves.

Reports are aggregated per well before joining to the wells table, so wells with many reports
do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    max_by,
    regr_slope,
    unix_date,
    when,
)

from fieldmart.functions.exact import (
    exact_ratio,
    mean,
    coalesce_zero,
    percent_half_even,
    safe_divide,
    total,
    sum_or_zero,
)
from fieldmart.functions.measures import (
    HOURS_PER_DAY,
    clipped_downtime_hours,
    is_producing,
    rounded_downtime_ratio,
)
from fieldmart.functions.times import month_start
from fieldmart.operators.ordered import get_top_n, with_global_row_number


def with_well_name(
    well_metrics: DataFrame, wells: DataFrame, name_col: str = "well_name"
) -> DataFrame:
    """Add the well name after ``well_id``, dropping rows with no match in ``wells``."""
    well_names = wells.select("well_id", col("name").alias(name_col))
    metric_cols = well_metrics.drop("well_id").columns
    return well_metrics.join(well_names, "well_id").select(
        "well_id", name_col, *metric_cols
    )


def aggregate_dashboard_metrics(production: DataFrame) -> DataFrame:
    """Aggregate dashboard KPIs per well over producing days. ``production`` may be a stream.

    ``avg_downtime_pct`` is a fraction despite its name; ``downtime_pct`` is the percentage.
    """
    downtime = rounded_downtime_ratio()
    return _aggregate_producing_wells(
        production,
        avg_oil_ton=mean("oil_ton"),
        total_oil_ton=sum_or_zero("oil_ton"),
        avg_downtime_pct=mean(downtime),
        avg_pressure=mean("pressure"),
        avg_temperature=mean("temperature"),
        downtime_pct=percent_half_even(exact_ratio(total(downtime), count(downtime))),
    )


def compute_dashboard_kpi(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Compute dashboard KPIs for every well in ``wells`` that has produced oil."""
    return with_well_name(aggregate_dashboard_metrics(production), wells)


def compute_unrounded_kpi(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Average oil, downtime and conditions over producing days, without rounding or clipping."""
    metrics = _aggregate_producing_wells(
        production,
        avg_oil_ton=mean("oil_ton"),
        downtime_pct=_percent_of_day(col("downtime_hours")),
        avg_pressure=mean("pressure"),
        avg_temperature=mean("temperature"),
    )
    return with_well_name(metrics, wells)


def compute_trimmed_kpi(trimmed_production: DataFrame, wells: DataFrame) -> DataFrame:
    """Average oil and downtime over the producing days retained by the analysts' cleaning rules."""
    metrics = _aggregate_producing_wells(
        trimmed_production,
        avg_oil=mean("oil_ton"),
        downtime_pct=_percent_of_day(clipped_downtime_hours()),
    )
    return with_well_name(metrics, wells, "name")


def compute_availability_kpi(
    repaired_production: DataFrame, wells: DataFrame
) -> DataFrame:
    """Compute KPIs from the lake's reports, including idle days in downtime to capture outages."""
    metrics = repaired_production.groupBy("well_id").agg(
        count("*").alias("report_rows"),
        count_if(is_producing()).alias("active_rows"),
        *[
            avg(when(is_producing(), col(name))).alias(f"avg_{name}")
            for name in ("oil_ton", "pressure", "temperature")
        ],
        (avg("downtime_ratio") * 100).alias("downtime_pct"),
    )
    return with_well_name(metrics, wells)


def compute_output_kpi(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Compute mean oil and rounded downtime over producing days, plus ``exact_oil`` for ranking."""
    hours_reported = count("downtime_hours") * HOURS_PER_DAY
    metrics = _aggregate_producing_wells(
        production,
        avg_oil_ton=mean("oil_ton"),
        downtime_pct=percent_half_even(
            exact_ratio(total("downtime_hours"), hours_reported)
        ),
        exact_oil=exact_ratio(total("oil_ton"), count("oil_ton")),
    )
    return with_well_name(metrics, wells, "name")


def rank_by_oil(output_kpi: DataFrame) -> DataFrame:
    """Rank :func:`compute_output_kpi` rows by descending mean oil, breaking ties by well ID."""
    return with_global_row_number(
        output_kpi, [desc("exact_oil"), "well_id"], "oil_rank"
    ).drop("exact_oil")


def get_top_and_bottom_wells(output_kpi: DataFrame, places: int = 2) -> DataFrame:
    """Return the :func:`compute_output_kpi` rows with the highest and lowest mean oil.

    Ties are broken by well ID.
    """

    def select_ranked_wells(label: str, sort_order: Column) -> DataFrame:
        ranked_wells = get_top_n(output_kpi, [sort_order, "well_id"], places)
        return ranked_wells.select(
            lit(label).alias("side"), "place", "well_id", "name", "avg_oil_ton"
        )

    return select_ranked_wells("best", desc("exact_oil")).unionByName(
        select_ranked_wells("worst", asc("exact_oil"))
    )


def find_outages(production: DataFrame) -> DataFrame:
    """Find each well's runs of consecutive reported days without oil, and when production resumed.

    Aggregating to one row per well-day bounds the size of each window partition by the date range.
    """
    daily_status = (
        production.dropna(subset=["well_id"])
        .groupBy("well_id", "date")
        .agg((count_if(is_producing()) == 0).alias("idle"))
    )
    is_idle = col("idle")
    remaining_days_window = (
        Window.partitionBy("well_id")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days_with_run_id = daily_status.withColumns(
        {
            # Gaps and islands: the date plus the remaining idle-day count is constant within a run.
            "run": unix_date("date") + count_if(is_idle).over(remaining_days_window),
            "resumed_date": F.min(when(~is_idle, col("date"))).over(
                remaining_days_window
            ),
        }
    )
    return (
        days_with_run_id.filter(is_idle)
        .groupBy("well_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("idle_days"),
            F.min("resumed_date").alias("resumed_date"),
        )
        .drop("run")
    )


def fit_decline_curves(production: DataFrame) -> DataFrame:
    """Fit an exponential decline curve to each well's producing days and forecast the next day."""
    day = unix_date("date")
    log_oil = log("oil_ton")
    regressions = _aggregate_producing_wells(
        production,
        fitted_rows=count("*"),
        first_date=F.min("date"),
        last_date=F.max("date"),
        slope=regr_slope(log_oil, day),
        centre_day=avg(day),
        centre_log_oil=avg(log_oil),
    )
    days_from_centre = unix_date("last_date") + 1 - col("centre_day")
    return regressions.filter(col("first_date") < col("last_date")).select(
        "well_id",
        "fitted_rows",
        "first_date",
        "last_date",
        exp("slope").alias("daily_factor"),
        exp(col("centre_log_oil") + col("slope") * days_from_centre).alias(
            "next_day_oil_ton"
        ),
    )


def compute_deferred_oil(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Estimate the oil each producing well lost to downtime from its output per running hour.

    Reports are deduplicated to the latest per well-day to avoid double-counting downtime. The rate
    uses only days with non-null oil, while downtime is summed over all days.
    """
    clipped_oil = when(col("oil_ton") < 0, 0).otherwise(col("oil_ton"))
    latest_reports = production.groupBy("well_id", "date").agg(
        max_by(clipped_oil, "prod_id").alias("oil"),
        max_by(clipped_downtime_hours(), "prod_id").alias("down"),
    )
    total_downtime = total("down")
    running_hours = when(col("oil").isNotNull(), HOURS_PER_DAY - col("down"))
    hourly_rate = safe_divide(total("oil"), total(running_hours))
    metrics = latest_reports.groupBy("well_id").agg(
        sum_or_zero("oil").alias("total_oil_ton"),
        total_downtime.cast("double").alias("downtime_hours"),
        hourly_rate.alias("oil_ton_per_hour"),
        (hourly_rate * total_downtime).alias("deferred_oil_ton"),
    )
    return with_well_name(metrics.filter(col("total_oil_ton") > 0), wells)


def compute_lifting_ratios(production: DataFrame) -> DataFrame:
    """Compute water, gas and energy per ton of oil for each well and month.

    These ratios rise as a well ages. Each uses only producing reports where its measure is non-null.
    """

    def compute_ratio_per_ton(measure: str) -> Column:
        oil = when(col(measure).isNotNull(), col("oil_ton"))
        return safe_divide(total(measure), total(oil)).alias(f"{measure}_per_ton")

    return (
        production.filter(is_producing() & col("well_id").isNotNull())
        .groupBy("well_id", month_start("date").alias("month_start"))
        .agg(
            sum_or_zero("oil_ton").alias("total_oil_ton"),
            *map(compute_ratio_per_ton, ("water_m3", "gas_m3", "energy_kwh")),
        )
    )


def build_health_overview(
    wells: DataFrame,
    production: DataFrame,
    telemetry: DataFrame,
    pumps: DataFrame,
    flagged_readings: DataFrame,
    failures: DataFrame,
) -> DataFrame:
    """Build one row per well with its output, latest telemetry time, pumps, failures and alert rate.

    Each table is aggregated to one row per pump or well first to avoid join fan-out.
    """
    oil_totals = _aggregate_producing_wells(
        production, total_oil_ton=sum_or_zero("oil_ton")
    )
    latest_telemetry = telemetry.groupBy("well_id").agg(
        F.max("timestamp").alias("last_telemetry_at")
    )
    pump_readings = flagged_readings.groupBy("pump_id").agg(
        count("*").alias("sensor_readings"), F.sum("zscore_anomaly").alias("alerts")
    )
    pump_failures = failures.groupBy("pump_id").agg(count("*").alias("failures"))
    equipment_metrics = (
        pumps.join(pump_readings, "pump_id", "left")
        .join(pump_failures, "pump_id", "left")
        .groupBy("well_id")
        .agg(
            count("*").alias("pump_count"),
            *[
                F.sum(name).alias(name)
                for name in ("failures", "sensor_readings", "alerts")
            ],
        )
    )
    return (
        wells.join(oil_totals, "well_id", "left")
        .join(latest_telemetry, "well_id", "left")
        .join(equipment_metrics, "well_id", "left")
        .select(
            "well_id",
            col("name").alias("well_name"),
            coalesce_zero("total_oil_ton").alias("total_oil_ton"),
            "last_telemetry_at",
            *[
                coalesce_zero(name).alias(name)
                for name in ("pump_count", "failures", "sensor_readings")
            ],
            safe_divide("alerts", "sensor_readings").alias("alert_rate"),
        )
    )


def _aggregate_producing_wells(production: DataFrame, **aggs: Column) -> DataFrame:
    producing = production.filter(is_producing() & col("well_id").isNotNull())
    return producing.groupBy("well_id").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def _percent_of_day(hours: Column) -> Column:
    return mean(hours) * 100 / HOURS_PER_DAY
