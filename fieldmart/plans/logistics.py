"""Analysis and reporting jobs for delivery cost and on-time performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmart.models.delay_risk import delay_probabilities
from fieldmart.operators import logistics
from fieldmart.operators.paths import find_cheapest_paths
from fieldmart.runtime import materialize
from fieldmart.sources.tables import read_table, read_tables
from fieldmart.sources.target import Target


def logistics_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the logistics report and return trip count, delay and cost per km by driver name.

    Also writes the delay rankings, box plot statistics, correlation, cost summary and best routes.
    """
    deliveries = _read_deliveries(spark, source)
    driver_totals = materialize(_load_driver_totals(spark, source))
    tables = {
        "driver_kpi": lambda: logistics.compute_driver_kpi(driver_totals),
        "delay_by_driver": lambda: logistics.rank_drivers_by_delay(driver_totals),
        "delay_by_weather": lambda: logistics.rank_weather_by_delay(deliveries),
        "delay_box_stats": lambda: logistics.compute_delay_box_stats(deliveries),
        "distance_delay_correlation": lambda: logistics.compute_distance_delay_correlation(
            deliveries
        ),
        "cost_per_km_summary": lambda: logistics.summarize_cost(deliveries),
        "cost_distance_points": lambda: logistics.select_cost_distance_points(
            deliveries
        ),
        "best_routes": lambda: logistics.get_cheapest_on_time_trips(deliveries),
    }
    return Target(spark, target).replace("reports/logistics", tables)["driver_kpi"]


def delay_by_weather(spark: SparkSession, source: str) -> DataFrame:
    """Rank weather conditions by mean delivery delay."""
    return logistics.rank_weather_by_delay(_read_deliveries(spark, source))


def delay_by_driver(spark: SparkSession, source: str) -> DataFrame:
    """Rank driver names by mean delivery delay.

    Drivers with the same name are grouped together. Trips with an unknown driver or a null driver
    name are excluded. Early arrivals count as negative delay.
    """
    return logistics.rank_drivers_by_delay(_load_driver_totals(spark, source))


def delay_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute delay quartiles, whiskers and outlier counts for each weather condition.

    Most trips are on time and a few are days late, so these are more informative than the mean.
    """
    return logistics.compute_delay_box_stats(_read_deliveries(spark, source))


def distance_delay_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between trip distance and delay."""
    return logistics.compute_distance_delay_correlation(_read_deliveries(spark, source))


def cost_per_km_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of cost per km."""
    return logistics.summarize_cost(_read_deliveries(spark, source))


def approx_cost_per_km_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize cost per km for each product, using approximate quartiles."""
    return logistics.estimate_cost_summary(_read_deliveries(spark, source))


def cost_distance_points(spark: SparkSession, source: str) -> DataFrame:
    """Return the cost, distance and delay of every delivery."""
    return logistics.select_cost_distance_points(_read_deliveries(spark, source))


def best_routes(spark: SparkSession, source: str) -> DataFrame:
    """Return the five on-time deliveries with the lowest cost per km.

    On time means a delay of exactly 0. Rows are individual trips, so a route can appear more than
    once; ``route_kpi`` compares routes across all their trips.
    """
    return logistics.get_cheapest_on_time_trips(_read_deliveries(spark, source))


def route_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Compute volume, cost per km and delay metrics for each route."""
    return logistics.route_kpi(_read_deliveries(spark, source))


def vehicle_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Compute usage and load factor for each vehicle.

    Returns one row per vehicle, including idle ones. Load factor requires a positive capacity.
    """
    return logistics.compute_vehicle_utilization(
        *read_tables(spark, source, "vehicles", "deliveries")
    )


def station_supply(spark: SparkSession, source: str) -> DataFrame:
    """Compare the volume delivered to each oil station with its daily flow."""
    tables = read_tables(
        spark, source, "oil_stations", "deliveries", "delivery_stations"
    )
    return logistics.compute_station_supply(*tables)


def cheapest_delivery_paths(spark: SparkSession, source: str) -> DataFrame:
    """Find the lowest cost per ton from the busiest origin to every reachable destination.

    Paths consist of existing routes, each weighted by its total cost divided by its total volume.
    The result shows where a multi-leg delivery is cheaper than a direct trip.
    """
    return find_cheapest_paths(_read_deliveries(spark, source))


def delivery_delay_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict each delivery's delay probability from weather, distance, load and driver experience.

    The model is trained on the first 75% of the time range, so evaluate it on the test rows.
    """
    return delay_probabilities(*read_tables(spark, source, "deliveries", "drivers"))


def _read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "deliveries")


def _load_driver_totals(spark: SparkSession, source: str) -> DataFrame:
    return logistics.aggregate_driver_totals(
        *read_tables(spark, source, "deliveries", "drivers")
    )
