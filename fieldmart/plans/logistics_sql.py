"""DuckDB reference queries for the logistics jobs with deterministic results."""

from fieldmart.plans.production_sql import exact_mean, divide_half_up

COST_PER_KM_CTE = f"""
costed AS (
    SELECT *, {divide_half_up("cost_usd * 10000", "distance_km * 100")} / 100 AS cost_per_km
    FROM deliveries
)"""

_DRIVER_DELIVERIES_CTE = f"""
{COST_PER_KM_CTE},
named AS (
    SELECT costed.*, name AS driver_name FROM costed JOIN drivers USING (driver_id)
    WHERE name IS NOT NULL
)"""

DRIVER_KPI = f"""
WITH {_DRIVER_DELIVERIES_CTE}
SELECT driver_name, count(*) AS deliveries, avg(delay_hours) AS avg_delay,
       avg(cost_per_km) AS avg_cost_km
FROM named GROUP BY ALL
"""

DELAY_BY_DRIVER = f"""
WITH {_DRIVER_DELIVERIES_CTE}
SELECT driver_name, {exact_mean("delay_hours")} AS avg_delay,
       row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, driver_name) AS delay_rank
FROM named GROUP BY driver_name
"""

DELAY_BY_WEATHER = f"""
SELECT weather_conditions, {exact_mean("delay_hours")} AS avg_delay,
       row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, weather_conditions) AS delay_rank
FROM deliveries WHERE weather_conditions IS NOT NULL GROUP BY weather_conditions
"""

DELAY_BOX_STATS = """
WITH delays AS (
    SELECT weather_conditions, (delay_hours * 100)::DOUBLE AS x,
           quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY weather_conditions) AS q,
           x < q[1] - 1.5 * (q[3] - q[1]) AS too_low, x > q[3] + 1.5 * (q[3] - q[1]) AS too_high
    FROM deliveries WHERE weather_conditions IS NOT NULL AND delay_hours IS NOT NULL
)
SELECT weather_conditions, count(*) AS deliveries,
       q[1] / 100 AS q1, q[2] / 100 AS median_delay, q[3] / 100 AS q3,
       least(min(x) FILTER (NOT too_low), q[1]) / 100 AS whisker_low,
       greatest(max(x) FILTER (NOT too_high), q[3]) / 100 AS whisker_high,
       count(*) FILTER (too_low OR too_high) AS outliers
FROM delays GROUP BY weather_conditions, q
"""

DISTANCE_DELAY_CORRELATION = """
SELECT count(*) AS pair_count,
       CASE WHEN min(distance_km) < max(distance_km) AND min(delay_hours) < max(delay_hours)
            THEN corr(distance_km, delay_hours) END AS r
FROM deliveries WHERE distance_km IS NOT NULL AND delay_hours IS NOT NULL
"""

COST_SUMMARY = f"""
WITH {COST_PER_KM_CTE}
SELECT count(cost_per_km) AS value_count, avg(cost_per_km) AS mean_value,
       stddev_samp(cost_per_km) AS std_value, min(cost_per_km) AS min_value,
       quantile_cont(cost_per_km, 0.25) AS q1, median(cost_per_km) AS median_value,
       quantile_cont(cost_per_km, 0.75) AS q3, max(cost_per_km) AS max_value
FROM costed
"""

COST_DISTANCE_POINTS = """
SELECT delivery_id, distance_km::DOUBLE AS distance_km, cost_usd::DOUBLE AS cost_usd,
       delay_hours::DOUBLE AS delay_hours
FROM deliveries
"""

CHEAPEST_ON_TIME_TRIPS = f"""
WITH {COST_PER_KM_CTE}
SELECT (row_number() OVER (ORDER BY cost_per_km NULLS LAST, delivery_id))::INT AS place,
       delivery_id, source, destination, cost_per_km, distance_km::DOUBLE AS distance_km
FROM costed WHERE delay_hours = 0 QUALIFY place <= 5
"""

ROUTE_KPI = f"""
WITH {COST_PER_KM_CTE}
SELECT source, destination, count(*) AS deliveries,
       coalesce(sum(volume_ton), 0)::DOUBLE AS total_volume_ton,
       count(*) FILTER (delay_hours > 0) / count(*) AS delayed_share,
       avg(delay_hours) AS avg_delay, avg(cost_per_km) AS avg_cost_km
FROM costed WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
"""

VEHICLE_UTILIZATION = """
SELECT vehicle_id, plate_number, count(delivery_id) AS deliveries,
       count(DISTINCT date) AS days_used, coalesce(sum(distance_km), 0)::DOUBLE AS total_km,
       avg(volume_ton / capacity_ton) FILTER (capacity_ton > 0) AS avg_load,
       count(*) FILTER (capacity_ton > 0 AND volume_ton > capacity_ton) AS overloaded_trips
FROM vehicles LEFT JOIN deliveries USING (vehicle_id) GROUP BY ALL
"""

CHEAPEST_PATHS = f"""
WITH RECURSIVE priced AS (
    SELECT source, destination, count(*) AS trips,
           {divide_half_up("sum(cost_usd) * 10000", "sum(volume_ton) * 100")}::BIGINT AS price
    FROM deliveries WHERE source <> destination AND cost_usd > 0 AND volume_ton > 0 GROUP BY ALL
),
busiest AS (SELECT source FROM priced GROUP BY source ORDER BY sum(trips) DESC, source LIMIT 1),
reached(place, cents, legs) USING KEY (place) AS (
    SELECT source, 0::BIGINT, 0 FROM busiest
    UNION ALL
    (
        SELECT DISTINCT ON (leg.destination) leg.destination, r.cents + leg.price, r.legs + 1
        FROM reached r
        JOIN priced leg ON leg.source = r.place
        LEFT JOIN recurring.reached known ON known.place = leg.destination
        WHERE known.place IS NULL OR [r.cents + leg.price, r.legs + 1] < [known.cents, known.legs]
        ORDER BY 1, 2, 3
    )
)
SELECT source AS origin, place, (cents * 0.01)::DECIMAL(20, 2) AS cost_per_ton, legs
FROM reached, busiest
"""

STATION_SUPPLY = """
SELECT station_id, station_name, count(delivery_id) AS deliveries,
       coalesce(sum(volume_ton), 0)::DOUBLE AS delivered_ton, max(date) AS last_delivery_date,
       avg(delay_hours) AS avg_delay,
       CASE WHEN oil_flow_per_day > 0 AND NOT isnan(oil_flow_per_day)
            THEN delivered_ton / oil_flow_per_day END AS days_of_flow
FROM oil_stations
LEFT JOIN (deliveries JOIN delivery_stations USING (delivery_id)) USING (station_id)
GROUP BY station_id, station_name, oil_flow_per_day
"""
