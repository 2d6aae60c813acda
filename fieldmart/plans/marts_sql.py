"""DuckDB reference queries for the marts with deterministic contents."""

from fieldmart.plans.logistics_sql import COST_PER_KM_CTE
from fieldmart.plans.production_sql import (
    PRODUCING_CTE,
    divide_half_up,
    divide_half_even,
)
from fieldmart.plans.pumps_sql import IN_DAY_BEFORE_FAILURE

# Downtime ratio in integer basis points (1/10,000).
_DOWNTIME = divide_half_up("downtime_hours * 10000", "24")

WELL_KPI = f"""
WITH {PRODUCING_CTE}, reports AS (SELECT *, {_DOWNTIME} AS downtime FROM producing)
SELECT well_id, name AS well_name, avg(oil_ton) AS avg_oil_ton,
       sum(oil_ton)::DOUBLE AS total_oil_ton, avg(downtime) / 10000 AS avg_downtime_pct,
       avg(pressure) AS avg_pressure, avg(temperature) AS avg_temperature,
       {divide_half_even("sum(downtime)", "count(downtime)")} / 100 AS downtime_pct
FROM reports GROUP BY ALL
"""

DAILY_OIL = f"""
WITH {PRODUCING_CTE} SELECT date, sum(oil_ton)::DOUBLE AS total_oil_ton FROM producing GROUP BY ALL
"""

PRODUCTION_DETAIL = f"""
WITH {PRODUCING_CTE}
SELECT prod_id, date, well_id, name AS well_name, status, oil_ton::DOUBLE AS oil_ton,
       downtime_hours::DOUBLE AS downtime_hours, temperature::DOUBLE AS temperature,
       pressure::DOUBLE AS pressure, energy_kwh::DOUBLE AS energy_kwh,
       {_DOWNTIME} / 10000 AS downtime_ratio
FROM producing
"""

PRE_FAILURE_PROFILES = f"""
SELECT f.failure_id, f.pump_id, f.failure_date, f.failure_type, avg(vibration) AS avg_vibration,
       max(vibration)::DOUBLE AS max_vibration, avg(temperature) AS avg_temperature
FROM pump_failures f JOIN pump_sensors s ON {IN_DAY_BEFORE_FAILURE} GROUP BY ALL
"""

FAILURE_LOG = (
    "SELECT * REPLACE (downtime_hours::DOUBLE AS downtime_hours) FROM pump_failures"
)

ENRICHED_DELIVERIES = f"""
WITH {COST_PER_KM_CTE}
SELECT costed.* EXCLUDE (cost_per_km) REPLACE (
           volume_ton::DOUBLE AS volume_ton, cost_usd::DOUBLE AS cost_usd,
           delay_hours::DOUBLE AS delay_hours, distance_km::DOUBLE AS distance_km
       ),
       name AS driver_name, experience_years, plate_number, cost_per_km,
       coalesce(delay_hours > 0, false)::INT AS is_delayed
FROM costed LEFT JOIN drivers USING (driver_id) LEFT JOIN vehicles USING (vehicle_id)
"""

MART_SIZES = f"""
SELECT * FROM (VALUES
    ('mart_production', (SELECT count(*) FROM ({WELL_KPI})), true),
    ('mart_production_daily', (SELECT count(*) FROM ({DAILY_OIL})), true),
    ('mart_ml_predictions', (SELECT count(*) FROM (SELECT DISTINCT * FROM well_targets)), true),
    ('mart_pump_risk', (SELECT count(DISTINCT pump_id) FROM pump_sensors), true),
    ('mart_logistics', (SELECT count(*) FROM deliveries), true),
    ('mart_production_detail', (SELECT count(*) FROM ({PRODUCTION_DETAIL})), false),
    ('mart_pump_sensors', (SELECT count(*) FROM pump_sensors), false),
    ('mart_failures', (SELECT count(*) FROM pump_failures), false),
    ('mart_pre_failure', (SELECT count(*) FROM ({PRE_FAILURE_PROFILES})), false)
) sizes(mart, row_count, has_parquet_copy)
"""
