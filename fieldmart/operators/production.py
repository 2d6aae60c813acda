"""Production aggregates by day, field and operating conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, grouping, when

from fieldmart.functions.exact import cast_decimals_to_double, mean, total, sum_or_zero
from fieldmart.functions.measures import (
    HOURS_PER_DAY,
    clipped_downtime_hours,
    is_producing,
    rounded_downtime_ratio,
)
from fieldmart.functions.times import month_start
from fieldmart.operators.cleaning import DERIVED_COLUMNS
from fieldmart.operators.joins import lookup_join, filter_known_keys
from fieldmart.operators.statistics import compute_equal_width_edges, with_bins

CONDITIONS = ("pressure", "temperature")
CONDITION_BINS = 5


def filter_producing_reports(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Return the reports that show oil production and belong to a known well."""
    return filter_known_keys(
        production.filter(is_producing()), wells, "well_id", deal_by="prod_id"
    )


def with_well_attributes(cleaned_reports: DataFrame, wells: DataFrame) -> DataFrame:
    """Join all well columns to the cleaned reports, keeping the derived columns last."""
    joined = lookup_join(cleaned_reports, wells, "well_id", "inner", deal_by="prod_id")
    return cast_decimals_to_double(
        joined.select(*joined.drop(*DERIVED_COLUMNS).columns, *DERIVED_COLUMNS)
    )


def build_production_detail(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Return the producing reports of known wells, enriched with well name and status."""
    well_lookup = wells.select("well_id", col("name").alias("well_name"), "status")
    producing = production.filter(is_producing())
    detail = lookup_join(
        producing, well_lookup, "well_id", "inner", deal_by="prod_id"
    ).select(
        "prod_id",
        "date",
        "well_id",
        "well_name",
        "status",
        "oil_ton",
        "downtime_hours",
        "temperature",
        "pressure",
        "energy_kwh",
        rounded_downtime_ratio().alias("downtime_ratio"),
    )
    return cast_decimals_to_double(detail)


def aggregate_daily_oil(reports: DataFrame) -> DataFrame:
    """Sum oil output per date over the producing reports."""
    producing = reports.filter(is_producing())
    return producing.groupBy("date").agg(sum_or_zero("oil_ton").alias("total_oil_ton"))


def aggregate_daily_oil_for_known_wells(
    production: DataFrame, wells: DataFrame
) -> DataFrame:
    """Apply :func:`aggregate_daily_oil`, excluding reports with a null or unknown well ID."""
    return aggregate_daily_oil(filter_producing_reports(production, wells))


def aggregate_daily_totals(cleaned_reports: DataFrame) -> DataFrame:
    """Compute daily totals and mean operating conditions, including idle wells."""
    return cleaned_reports.groupBy("date").agg(
        sum_or_zero("oil_ton").alias("total_oil_ton"),
        sum_or_zero("gas_m3").alias("total_gas_m3"),
        mean("pressure").alias("avg_pressure"),
        mean("temperature").alias("avg_temperature"),
        (mean(clipped_downtime_hours()) / HOURS_PER_DAY).alias("avg_downtime_ratio"),
    )


def build_field_rollup(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Roll up monthly totals of producing wells to field, region and company level.

    Reports are pre-aggregated to one row per well and month, so the row count is the well count.
    """
    volume_cols = ("oil_ton", "gas_m3", "water_m3")
    monthly_well_totals = (
        production.filter(is_producing())
        .groupBy("well_id", month_start("date").alias("month_start"))
        .agg(*[total(name).alias(name) for name in volume_cols])
    )
    group_cols = ["month_start", "region", "field_name"]
    grain = (
        when(grouping("region") == 1, "company")
        .when(grouping("field_name") == 1, "region")
        .otherwise("field")
    )
    totals = (
        monthly_well_totals.join(wells, "well_id")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.alias("grain"),
            count("*").alias("producing_wells"),
            *[sum_or_zero(name).alias(f"total_{name}") for name in volume_cols],
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def pivot_oil_by_conditions(
    reports: DataFrame, num_bins: int = CONDITION_BINS
) -> DataFrame:
    """Pivot mean oil output into one row per pressure bin and one column per temperature bin."""
    complete_reports = reports.dropna(subset=list(CONDITIONS))
    binned = with_bins(
        complete_reports, compute_equal_width_edges(reports, CONDITIONS, num_bins)
    )
    pivot_exprs = [
        mean(when(col("temperature_bin") == index, col("oil_ton"))).alias(
            f"temp_bin_{index}"
        )
        for index in range(num_bins)
    ]
    return binned.groupBy("pressure_bin").agg(*pivot_exprs)
