"""Cost and delay metrics for truck deliveries, by trip, driver, weather, route and vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnan,
    when,
)

from fieldmart.functions.exact import (
    cast_decimals_to_double,
    exact_ratio,
    mean,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from fieldmart.functions.measures import cost_per_km, is_delayed
from fieldmart.operators.joins import lookup_join
from fieldmart.operators.ordered import get_top_n, with_global_row_number
from fieldmart.operators.reshape import aggregate_to_rows
from fieldmart.operators.statistics import (
    QUARTILES,
    compute_box_stats,
    correlation,
    describe,
    estimate_quantiles,
)
from fieldmart.runtime import coalesce_for_sketches


def enrich_deliveries(
    deliveries: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add driver details, plate number, cost per km and a delay flag, keeping unmatched rows."""
    driver_lookup = drivers.select(
        "driver_id", col("name").alias("driver_name"), "experience_years"
    )
    vehicle_lookup = vehicles.select("vehicle_id", "plate_number")
    trips = lookup_join(deliveries, driver_lookup, "driver_id", deal_by="delivery_id")
    trips = lookup_join(trips, vehicle_lookup, "vehicle_id", deal_by="delivery_id")
    return cast_decimals_to_double(
        trips.withColumns({"cost_per_km": cost_per_km(), "is_delayed": is_delayed()})
    )


def aggregate_driver_totals(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute exact trip totals per driver name, merging same-name drivers and dropping unknown ones.

    Trips are pre-aggregated to one row per driver ID to avoid skew in the join.
    """
    agg_exprs = _get_trip_aggregates()
    per_id = deliveries.groupBy("driver_id").agg(
        *[agg_exprs[name].alias(name) for name in agg_exprs]
    )
    driver_names = drivers.select(
        "driver_id", col("name").alias("driver_name")
    ).dropna()
    per_name = per_id.join(driver_names, "driver_id").groupBy("driver_name")
    return per_name.agg(*[F.sum(name).alias(name) for name in agg_exprs])


def compute_driver_kpi(driver_totals: DataFrame) -> DataFrame:
    """Compute trip count, mean delay and mean cost per km from :func:`aggregate_driver_totals`."""
    return driver_totals.select(
        "driver_name",
        "deliveries",
        safe_divide("delay_sum", "delay_count").alias("avg_delay"),
        safe_divide("cost_sum", "cost_count").alias("avg_cost_km"),
    )


def rank_drivers_by_delay(driver_totals: DataFrame) -> DataFrame:
    """Rank the driver names from :func:`aggregate_driver_totals` by descending mean delay."""
    return _rank_by_delay(driver_totals, "driver_name")


def rank_weather_by_delay(deliveries: DataFrame) -> DataFrame:
    """Rank weather conditions by descending mean delay."""
    grouped = deliveries.dropna(subset=["weather_conditions"]).groupBy(
        "weather_conditions"
    )
    totals = grouped.agg(
        *[expr.alias(name) for name, expr in _get_trip_aggregates().items()]
    )
    return _rank_by_delay(totals, "weather_conditions")


def _get_trip_aggregates() -> dict[str, Column]:
    return {
        "deliveries": count("*"),
        "delay_sum": total("delay_hours"),
        "delay_count": count("delay_hours"),
        "cost_sum": total(cost_per_km()),
        "cost_count": count(cost_per_km()),
    }


def _rank_by_delay(totals: DataFrame, group_col: str) -> DataFrame:
    mean_delays = totals.select(
        group_col,
        safe_divide("delay_sum", "delay_count").alias("avg_delay"),
        exact_ratio("delay_sum", "delay_count").alias("exact_delay"),
    )
    order_by = [desc_nulls_last("exact_delay"), group_col]
    return with_global_row_number(mean_delays, order_by, "delay_rank").drop(
        "exact_delay"
    )


def compute_delay_box_stats(deliveries: DataFrame) -> DataFrame:
    """Compute box plot statistics of delay for each weather condition."""
    box_stats = compute_box_stats(deliveries, "weather_conditions", "delay_hours")
    return box_stats.withColumnsRenamed(
        {"value_count": "deliveries", "median_value": "median_delay"}
    )


def compute_distance_delay_correlation(deliveries: DataFrame) -> DataFrame:
    """Return the Pearson correlation between trip distance and delay as a single row."""
    return aggregate_to_rows(
        cast_decimals_to_double(deliveries), [correlation("distance_km", "delay_hours")]
    )


def select_cost_distance_points(deliveries: DataFrame) -> DataFrame:
    """Select the points for a scatter plot of cost against distance, coloured by delay."""
    return cast_decimals_to_double(
        deliveries.select("delivery_id", "distance_km", "cost_usd", "delay_hours")
    )


def summarize_cost(deliveries: DataFrame) -> DataFrame:
    """Return exact summary statistics of cost per km as a single row."""
    return describe(
        deliveries.select(cost_per_km().alias("cost_per_km")), "cost_per_km"
    )


def estimate_cost_summary(
    deliveries: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Summarize cost per km by product in one pass. Only the quartiles are approximate."""
    costs = deliveries.select("product_type", cost_per_km().alias("cost")).dropna(
        subset=["cost"]
    )
    summary = (
        coalesce_for_sketches(costs)
        .groupBy("product_type")
        .agg(
            count("*").alias("value_count"),
            mean("cost").alias("mean_value"),
            F.min("cost").alias("min_value"),
            estimate_quantiles("cost", QUARTILES, rank_error).alias("quartiles"),
            F.max("cost").alias("max_value"),
        )
    )
    return cast_decimals_to_double(summary).select(
        "product_type",
        "value_count",
        "mean_value",
        "min_value",
        "quartiles.*",
        "max_value",
    )


def get_cheapest_on_time_trips(deliveries: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` cheapest trips per km with a delay of exactly 0, breaking ties by ID."""
    on_time_trips = deliveries.filter(col("delay_hours") == 0).select(
        "delivery_id",
        "source",
        "destination",
        cost_per_km().alias("cost_per_km"),
        "distance_km",
    )
    order_by = [asc_nulls_last("cost_per_km"), "delivery_id"]
    return cast_decimals_to_double(get_top_n(on_time_trips, order_by, n))


def route_kpi(deliveries: DataFrame) -> DataFrame:
    """Compute volume, delay and cost metrics for each source-destination pair."""
    return (
        deliveries.dropna(subset=["source", "destination"])
        .groupBy("source", "destination")
        .agg(
            count("*").alias("deliveries"),
            sum_or_zero("volume_ton").alias("total_volume_ton"),
            avg(is_delayed()).alias("delayed_share"),
            mean("delay_hours").alias("avg_delay"),
            mean(cost_per_km()).alias("avg_cost_km"),
        )
    )


def compute_vehicle_utilization(
    vehicles: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute usage and load factor for each vehicle, including idle ones."""
    capacity = when(col("capacity_ton") > 0, col("capacity_ton"))
    capacities = vehicles.select("vehicle_id", capacity.alias("capacity"))
    usage = (
        lookup_join(
            deliveries, capacities, "vehicle_id", "inner", deal_by="delivery_id"
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("date").alias("days_used"),
            sum_or_zero("distance_km").alias("total_km"),
            safe_divide(mean("volume_ton"), F.max("capacity")).alias("avg_load"),
            count_if(col("volume_ton") > col("capacity")).alias("overloaded_trips"),
        )
    )
    fleet = vehicles.select("vehicle_id", "plate_number").join(
        usage, "vehicle_id", "left"
    )
    zero_fill_cols = ("deliveries", "days_used", "total_km", "overloaded_trips")
    return fleet.withColumns({name: coalesce_zero(name) for name in zero_fill_cols})


def compute_station_supply(
    stations: DataFrame, deliveries: DataFrame, delivery_stations: DataFrame
) -> DataFrame:
    """Compute each station's delivery totals and days of supply at its daily flow rate.

    ``delivery_stations`` maps deliveries to station IDs, so destination spelling does not matter.
    """
    trips = deliveries.join(delivery_stations, "delivery_id")
    station_totals = trips.groupBy("station_id").agg(
        count("*").alias("deliveries"),
        sum_or_zero("volume_ton").alias("delivered_ton"),
        F.max("date").alias("last_delivery_date"),
        mean("delay_hours").alias("avg_delay"),
    )
    flow = col("oil_flow_per_day")
    delivered = coalesce_zero("delivered_ton")
    return stations.join(station_totals, "station_id", "left").select(
        "station_id",
        "station_name",
        coalesce_zero("deliveries").alias("deliveries"),
        delivered.alias("delivered_ton"),
        "last_delivery_date",
        "avg_delay",
        when((flow > 0) & ~isnan(flow), delivered / flow).alias("days_of_flow"),
    )
