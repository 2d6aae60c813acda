"""DuckDB SQL equivalents of the deterministic pump jobs."""

from fieldmart.sources.schemas import PUMP_MEASURES

_Z_SCORES = ",".join(f"""
           CASE WHEN min({name}) OVER () < max({name}) OVER ()
                THEN abs({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()
           END AS z_{name}""" for name in PUMP_MEASURES)

FLAGGED_CTE = f"""
flagged AS (
    SELECT *, greatest({", ".join(f"z_{name}" for name in PUMP_MEASURES)}) AS max_abs_z,
           coalesce(max_abs_z > 2.5, false) AS alert
    FROM (SELECT *, {_Z_SCORES} FROM pump_sensors)
)"""

IN_DAY_BEFORE_FAILURE = """
s.pump_id = f.pump_id
    AND s.timestamp >= f.failure_date - INTERVAL 24 HOURS AND s.timestamp < f.failure_date"""

FAILS_WITHIN_24H = (
    f"EXISTS (SELECT 1 FROM pump_failures f WHERE {IN_DAY_BEFORE_FAILURE})"
)

ZSCORE_FLAGS = f"""
WITH {FLAGGED_CTE}
SELECT record_id, pump_id, timestamp, max_abs_z, alert::INT AS zscore_anomaly FROM flagged
"""

_IMPUTED_MEASURES = ", ".join(
    f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}"
    for name in PUMP_MEASURES
)

_STANDARDIZED_MEASURES = ",".join(
    f"""
       CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
            ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS z_{name}"""
    for name in PUMP_MEASURES
)

STANDARDIZED_READINGS = f"""
SELECT record_id, pump_id, timestamp, {_STANDARDIZED_MEASURES}
FROM (SELECT * REPLACE ({_IMPUTED_MEASURES}) FROM pump_sensors)
"""

VIBRATION_SERIES = """
SELECT record_id, pump_id,
       row_number() OVER (PARTITION BY pump_id ORDER BY timestamp NULLS LAST, record_id)
           AS point_number,
       timestamp, vibration::DOUBLE AS vibration
FROM pump_sensors WHERE pump_id IS NOT NULL
"""

TRAILING_ANOMALIES = """
WITH readings AS (
    SELECT record_id, pump_id, timestamp, vibration, (vibration * 100)::HUGEINT AS x
    FROM pump_sensors WHERE pump_id IS NOT NULL AND timestamp IS NOT NULL AND vibration IS NOT NULL
),
summed AS (
    SELECT *, count(*) OVER day AS n, sum(x) OVER day AS total, sum(x * x) OVER day AS squares,
           min(x) OVER day < max(x) OVER day AS varies
    FROM readings
    WINDOW day AS (
        PARTITION BY pump_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT record_id, pump_id, timestamp, vibration::DOUBLE AS vibration, n AS baseline_readings,
       total / (100 * n) AS baseline_mean,
       coalesce(
           varies AND 4 * (n * x - total) * (n * x - total) * (n - 1)
                      > 25 * n * (n * squares - total * total),
           false
       )::INT AS is_anomaly
FROM summed
"""

ANOMALY_EPISODES = f"""
WITH {FLAGGED_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY pump_id ORDER BY timestamp, record_id)
              - row_number() OVER (PARTITION BY pump_id, alert ORDER BY timestamp, record_id) AS run
    FROM flagged WHERE pump_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT pump_id, first(record_id ORDER BY timestamp, record_id) AS first_record_id,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       max(vibration)::DOUBLE AS max_vibration
FROM runs WHERE alert GROUP BY pump_id, run
"""

WARNING_LEAD_TIMES = f"""
WITH {FLAGGED_CTE}
SELECT f.failure_id, f.pump_id, f.failure_date, count(s.record_id) AS readings,
       count(*) FILTER (alert) AS alerts, min(s.timestamp) FILTER (alert) AS first_alert_at,
       (epoch_us(f.failure_date) - epoch_us(first_alert_at)) / 3.6e9 AS lead_hours
FROM pump_failures f LEFT JOIN flagged s ON {IN_DAY_BEFORE_FAILURE}
GROUP BY f.failure_id, f.pump_id, f.failure_date
"""

ALERT_PRECISION_RECALL = f"""
WITH {FLAGGED_CTE},
judged AS (
    SELECT coalesce(max_abs_z, 0) AS z, {FAILS_WITHIN_24H} AS fails_soon
    FROM flagged s WHERE pump_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT level::DECIMAL(3, 2) AS threshold, count(*) FILTER (z > level) AS alerts,
       count(*) FILTER (z > level AND fails_soon) AS hits,
       count(*) FILTER (z <= level AND fails_soon) AS misses,
       hits / nullif(alerts, 0) AS alert_precision, hits / nullif(hits + misses, 0) AS alert_recall
FROM (VALUES (2.0), (2.5), (3.0), (3.5), (4.0)) levels(level) LEFT JOIN judged ON true
GROUP BY level
"""

RELIABILITY_BY_MODEL = """
WITH distinct_failures AS (
    SELECT pump_id, failure_date, max(downtime_hours) AS repair
    FROM pump_failures WHERE failure_date IS NOT NULL GROUP BY ALL
),
spaced AS (
    SELECT *, epoch_us(failure_date)
              - lag(epoch_us(failure_date)) OVER (PARTITION BY pump_id ORDER BY failure_date) AS gap
    FROM distinct_failures
)
SELECT manufacturer, model, count(DISTINCT p.pump_id) AS pump_count,
       count(DISTINCT f.pump_id) AS failed_pumps, count(failure_date) AS failures,
       avg(repair) AS avg_repair_hours, avg(gap) / 3.6e9 AS avg_hours_between
FROM pumps p LEFT JOIN spaced f ON f.pump_id = p.pump_id GROUP BY ALL
"""

PRODUCTION_IMPACT = """
WITH daily AS (SELECT well_id, date, max(oil_ton) AS oil FROM production GROUP BY ALL),
located AS (
    SELECT failure_id, pump_id, well_id, failure_date::DATE AS failure_day
    FROM pump_failures JOIN pumps USING (pump_id)
    WHERE failure_date IS NOT NULL AND well_id IS NOT NULL
)
SELECT failure_id, pump_id, f.well_id, failure_day,
       count(oil) FILTER (date < failure_day) AS baseline_days,
       avg(oil) FILTER (date < failure_day) AS baseline_oil_ton,
       (max(oil) FILTER (date = failure_day))::DOUBLE AS failure_day_oil_ton,
       CASE WHEN baseline_oil_ton > 0 THEN failure_day_oil_ton / baseline_oil_ton END
           AS output_ratio
FROM located f
LEFT JOIN daily d ON d.well_id = f.well_id AND date BETWEEN failure_day - 7 AND failure_day
GROUP BY failure_id, pump_id, f.well_id, failure_day
"""

READINGS_WITH_WELLHEAD = """
SELECT s.record_id, s.pump_id, s.timestamp, s.vibration::DOUBLE AS vibration, p.well_id,
       t.record_id AS telemetry_record_id, t.pressure_in::DOUBLE AS pressure_in,
       t.pressure_out::DOUBLE AS pressure_out, t.oil_flow_rate::DOUBLE AS oil_flow_rate,
       (epoch_us(s.timestamp) - epoch_us(t.timestamp)) / 3.6e9 AS age_hours
FROM pump_sensors s LEFT JOIN pumps p USING (pump_id)
LEFT JOIN well_telemetry t ON t.well_id = p.well_id AND t.timestamp <= s.timestamp
QUALIFY row_number() OVER (PARTITION BY s.record_id ORDER BY t.timestamp DESC, t.record_id DESC) = 1
"""
