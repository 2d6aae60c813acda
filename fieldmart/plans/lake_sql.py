"""DuckDB reference queries for the data lake datasets."""

from fieldmart.plans.production_sql import CLIPPED_DOWNTIME, IS_OIL_OUTLIER, OIL_FENCES
from fieldmart.sources.schemas import SOURCE_TABLES

REPAIRED_PRODUCTION = f"""
WITH typical AS (
    SELECT {OIL_FENCES},
           median(oil_ton::DOUBLE) AS usual_oil, median(temperature::DOUBLE) AS usual_temperature,
           median(pressure::DOUBLE) AS usual_pressure
    FROM production WHERE oil_ton > 0
),
repaired AS (
    SELECT prod_id, well_id, date,
           CASE WHEN {IS_OIL_OUTLIER} THEN usual_oil ELSE oil_ton::DOUBLE END AS oil_ton,
           gas_m3::DOUBLE AS gas_m3, water_m3::DOUBLE AS water_m3,
           energy_kwh::DOUBLE AS energy_kwh, downtime_hours::DOUBLE AS downtime_hours,
           coalesce(temperature::DOUBLE, usual_temperature, 0) AS temperature,
           coalesce(pressure::DOUBLE, usual_pressure, 0) AS pressure,
           {CLIPPED_DOWNTIME} AS downtime_ratio
    FROM production, typical
)
SELECT *, pressure AS avg_pressure, temperature AS avg_temperature FROM repaired
"""

DAILY_TOTALS = f"""
SELECT date, coalesce(sum(oil_ton), 0) AS total_oil_ton, coalesce(sum(gas_m3), 0) AS total_gas_m3,
       avg(pressure) AS avg_pressure, avg(temperature) AS avg_temperature,
       avg(downtime_ratio) AS avg_downtime_ratio
FROM ({REPAIRED_PRODUCTION}) GROUP BY date
"""

AVAILABILITY_KPI = f"""
SELECT well_id, name AS well_name, count(*) AS report_rows,
       count(*) FILTER (oil_ton > 0) AS active_rows,
       avg(oil_ton) FILTER (oil_ton > 0) AS avg_oil_ton,
       avg(pressure) FILTER (oil_ton > 0) AS avg_pressure,
       avg(temperature) FILTER (oil_ton > 0) AS avg_temperature,
       100 * avg(downtime_ratio) AS downtime_pct
FROM ({REPAIRED_PRODUCTION}) JOIN wells USING (well_id) GROUP BY well_id, name
"""

DAILY_TELEMETRY = """
SELECT well_id, timestamp::DATE AS date, avg(pressure_in) AS avg_pressure_in,
       avg(pressure_out) AS avg_pressure_out, avg(temperature) AS avg_temperature,
       avg(pump_speed_rpm) AS avg_pump_speed, avg(pump_current) AS avg_pump_current,
       count(*) AS pump_hours, avg(vibration) AS avg_vibration,
       avg(oil_flow_rate) AS avg_oil_flow_rate,
       (avg_pressure_in + avg_pressure_out) / 2 AS avg_pressure,
       avg_pump_current * avg_pressure_out / 1000 AS power_kw
FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""

NULL_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ("{column}" IS NULL) AS null_count FROM {spec.name}"""
    for spec in SOURCE_TABLES
    for column in spec.schema.names
)

DATASET_SIZES = f"""
SELECT 'processed/production' AS dataset, count(*) AS row_count, count(DISTINCT date) AS day_folders
FROM production
UNION ALL
SELECT 'processed/telemetry_daily', count(*), count(DISTINCT date) FROM ({DAILY_TELEMETRY})
UNION ALL
SELECT 'processed/aggregates/daily_production', count(DISTINCT date), count(DISTINCT date)
FROM production
""" + "\n".join(
    f"UNION ALL SELECT 'raw/{spec.name}', count(*), 0 FROM {spec.name}"
    for spec in SOURCE_TABLES
)
