"""DuckDB SQL equivalents of the production jobs."""

from fieldmart.plans.pumps_sql import FLAGGED_CTE
from fieldmart.sources.schemas import SPECS

PRODUCING_CTE = """
producing AS (
    SELECT p.*, w.name, w.status, w.region, w.field_name
    FROM production p JOIN wells w USING (well_id) WHERE p.oil_ton > 0
)"""

CLIPPED_DOWNTIME = "least(greatest(coalesce(downtime_hours, 0)::DOUBLE / 24, 0), 1)"

# Scale to integer hundredths so the quartiles and IQR fences are exact as doubles.
OIL_FENCES = """
    quantile_cont((oil_ton * 100)::DOUBLE, 0.25) FILTER (oil_ton > 0) AS q1,
    quantile_cont((oil_ton * 100)::DOUBLE, 0.75) FILTER (oil_ton > 0) AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence"""

IS_OIL_OUTLIER = (
    "((oil_ton > 0 AND oil_ton * 100 NOT BETWEEN low_fence AND high_fence) IS TRUE)"
)


def divide_half_up(dividend: str, divisor: str) -> str:
    """Return SQL for integer division rounded half away from zero, or null if the divisor is 0."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif(({divisor})::HUGEINT, 0)"
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Return SQL that divides an integer by a count, rounding half to even."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif({divisor}, 0)"
    half_up = divide_half_up(dividend, divisor)
    return f"({half_up} - CASE WHEN 2 * (abs({a}) % {b}) = {b} THEN {half_up} % 2 ELSE 0 END)"


def exact_mean(column: str) -> str:
    """Return SQL that averages a scale-2 decimal with one division, so equal means compare equal."""
    return f"(sum({column} * 100)::DOUBLE / (100 * count({column})))"


_TRIMMED_CTE = f"""
known AS (SELECT p.*, w.* EXCLUDE (well_id) FROM production p JOIN wells w USING (well_id)),
typical AS (
    SELECT {OIL_FENCES},
           median(temperature::DOUBLE) AS usual_temperature,
           median(pressure::DOUBLE) AS usual_pressure
    FROM known
),
trimmed AS (
    SELECT known.* REPLACE (
               coalesce(temperature::DOUBLE, CASE WHEN oil_ton > 0 THEN usual_temperature END)
                   AS temperature,
               coalesce(pressure::DOUBLE, CASE WHEN oil_ton > 0 THEN usual_pressure END) AS pressure
           ),
           {CLIPPED_DOWNTIME} AS downtime_ratio
    FROM known, typical WHERE NOT {IS_OIL_OUTLIER}
)"""

_OUTPUT_KPI_CTE = f"""
{PRODUCING_CTE},
output AS (
    SELECT well_id, name, {exact_mean("oil_ton")} AS avg_oil_ton,
           {divide_half_even("sum(downtime_hours) * 10000", "24 * count(downtime_hours)")} / 100
               AS downtime_pct
    FROM producing GROUP BY ALL
)"""

_BINNED_CTE = f"""
{PRODUCING_CTE},
conditions AS (
    SELECT prod_id, oil_ton, measure, value,
           min(value) OVER (PARTITION BY measure) AS low,
           max(value) OVER (PARTITION BY measure) AS high
    FROM (UNPIVOT producing ON pressure, temperature INTO NAME measure VALUE value)
),
binned AS (
    SELECT *, CASE WHEN low = high THEN 2 ELSE (
        SELECT count(*) FROM range(1, 5) edges(edge) WHERE (value - low) * 5 > (high - low) * edge
    ) END::INT AS bin_index
    FROM conditions
)"""

DAILY_PRODUCTION_VIEW = """
SELECT date, sum(oil_ton)::DOUBLE AS total_oil_ton FROM production WHERE oil_ton > 0 GROUP BY ALL
"""

WELL_KPI_VIEW = f"""
WITH {PRODUCING_CTE}
SELECT well_id, name AS well_name, avg(oil_ton) AS avg_oil_ton,
       100 * avg(downtime_hours) / 24 AS downtime_pct,
       avg(pressure) AS avg_pressure, avg(temperature) AS avg_temperature
FROM producing GROUP BY ALL
"""

TRIMMED_PRODUCTION = f"""
WITH {_TRIMMED_CTE}
SELECT * REPLACE (
           oil_ton::DOUBLE AS oil_ton, gas_m3::DOUBLE AS gas_m3, water_m3::DOUBLE AS water_m3,
           energy_kwh::DOUBLE AS energy_kwh, downtime_hours::DOUBLE AS downtime_hours
       ),
       pressure AS avg_pressure, temperature AS avg_temperature
FROM trimmed
"""

TRIMMED_DAILY_TOTALS = f"""
WITH {_TRIMMED_CTE}
SELECT date, coalesce(sum(oil_ton), 0)::DOUBLE AS total_oil, avg(pressure) AS avg_pressure,
       avg(temperature) AS avg_temperature, avg(downtime_ratio) AS downtime_coef
FROM trimmed GROUP BY ALL
"""

TRIMMED_WELL_KPI = f"""
WITH {_TRIMMED_CTE}
SELECT well_id, name, avg(oil_ton) AS avg_oil, 100 * avg(downtime_ratio) AS downtime_pct
FROM trimmed WHERE oil_ton > 0 GROUP BY ALL
"""

WELL_RANKING = f"""
WITH {_OUTPUT_KPI_CTE}
SELECT *, row_number() OVER (ORDER BY avg_oil_ton DESC, well_id) AS oil_rank FROM output
"""

BEST_WORST_WELLS = f"""
WITH {_OUTPUT_KPI_CTE}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY way * avg_oil_ton, well_id))::INT
           AS place,
       well_id, name, avg_oil_ton
FROM output, (VALUES ('best', -1), ('worst', 1)) sides(side, way)
QUALIFY place <= 2
"""

CORRELATION_MATRIX = f"WITH {PRODUCING_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pair_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM producing WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for a in ("oil_ton", "temperature", "pressure")
    for b in ("oil_ton", "temperature", "pressure")
)

CONDITION_BINS = f"""
WITH {_BINNED_CTE},
ranges AS (
    SELECT DISTINCT measure, (high - low)::DOUBLE AS width,
           CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.001 ELSE abs(low)::DOUBLE / 1000 END
               AS margin,
           low - margin AS start, (width + 2 * margin) / 5 AS step
    FROM conditions
)
SELECT measure, bin::INT AS bin_index,
       start + step * bin - CASE WHEN bin = 0 THEN width / 1000 ELSE 0 END AS lower_edge,
       start + step * (bin + 1) AS upper_edge,
       (SELECT count(*) FROM binned b WHERE b.measure = ranges.measure AND b.bin_index = bin)
           AS row_count
FROM ranges, range(5) bins(bin)
"""

OIL_BY_CONDITIONS = f"""
WITH {_BINNED_CTE}
SELECT p.bin_index AS pressure_bin,
       {", ".join(f"avg(p.oil_ton) FILTER (t.bin_index = {n}) AS temp_bin_{n}" for n in range(5))}
FROM binned p JOIN binned t USING (prod_id)
WHERE p.measure = 'pressure' AND t.measure = 'temperature' GROUP BY ALL
"""

FIELD_ROLLUP = f"""
WITH {PRODUCING_CTE},
monthly AS (SELECT *, date_trunc('month', date)::DATE AS month_start FROM producing)
SELECT ['field', 'region', 'company'][grouping(region) + grouping(field_name) + 1] AS grain,
       month_start, region, field_name, count(DISTINCT well_id) AS producing_wells,
       coalesce(sum(oil_ton), 0)::DOUBLE AS total_oil_ton,
       coalesce(sum(gas_m3), 0)::DOUBLE AS total_gas_m3,
       coalesce(sum(water_m3), 0)::DOUBLE AS total_water_m3
FROM monthly GROUP BY month_start, ROLLUP (region, field_name)
"""

WELL_OUTAGES = """
WITH days AS (
    SELECT well_id, date, coalesce(bool_or(oil_ton > 0), false) AS produced
    FROM production WHERE well_id IS NOT NULL GROUP BY ALL
),
idle AS (
    SELECT *, date - (row_number() OVER (PARTITION BY well_id ORDER BY date))::INT AS run
    FROM days WHERE NOT produced
),
runs AS (
    SELECT well_id, min(date) AS first_date, max(date) AS last_date, count(*) AS idle_days
    FROM idle GROUP BY well_id, run
)
SELECT *, (
    SELECT min(date) FROM days d WHERE d.well_id = runs.well_id AND produced AND date > last_date
) AS resumed_date
FROM runs
"""

DECLINE_RATES = """
WITH points AS (
    SELECT well_id, date, ln(oil_ton) AS y, date - max(date) OVER (PARTITION BY well_id) - 1 AS x
    FROM production WHERE well_id IS NOT NULL AND oil_ton > 0
)
SELECT well_id, count(*) AS fitted_rows, min(date) AS first_date, max(date) AS last_date,
       exp(regr_slope(y, x)) AS daily_factor, exp(regr_intercept(y, x)) AS next_day_oil_ton
FROM points GROUP BY well_id HAVING count(DISTINCT date) > 1
"""

PRODUCTION_RECONCILIATION = """
WITH metered AS (
    SELECT well_id, timestamp::DATE AS date, count(*) AS n, 24 * avg(oil_flow_rate) AS oil
    FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
),
reported AS (
    SELECT well_id, date, count(*) OVER day AS n, oil_ton::DOUBLE AS oil
    FROM production WHERE well_id IS NOT NULL
    WINDOW day AS (PARTITION BY well_id, date) QUALIFY prod_id = max(prod_id) OVER day
)
SELECT well_id, date, coalesce(m.n, 0) AS readings, coalesce(r.n, 0) AS reports,
       m.oil AS metered_oil_ton, r.oil AS reported_oil_ton,
       CASE WHEN r.oil > 0 THEN m.oil / r.oil END AS metered_ratio
FROM metered m FULL JOIN reported r USING (well_id, date)
"""

DEFERRED_OIL = """
WITH days AS (
    SELECT well_id, if(oil_ton < 0, 0, oil_ton) AS oil,
           least(greatest(downtime_hours, 0), 24) AS down
    FROM production QUALIFY prod_id = max(prod_id) OVER (PARTITION BY well_id, date)
)
SELECT well_id, name AS well_name, sum(oil)::DOUBLE AS total_oil_ton,
       sum(down)::DOUBLE AS downtime_hours,
       sum(oil) / nullif(sum(24 - down) FILTER (oil IS NOT NULL), 0) AS oil_ton_per_hour,
       oil_ton_per_hour * downtime_hours AS deferred_oil_ton
FROM days JOIN wells USING (well_id) GROUP BY well_id, name HAVING sum(oil) > 0
"""

LIFTING_RATIOS = """
SELECT well_id, date_trunc('month', date)::DATE AS month_start,
       sum(oil_ton)::DOUBLE AS total_oil_ton,
       sum(water_m3) / sum(oil_ton) FILTER (water_m3 IS NOT NULL) AS water_m3_per_ton,
       sum(gas_m3) / sum(oil_ton) FILTER (gas_m3 IS NOT NULL) AS gas_m3_per_ton,
       sum(energy_kwh) / sum(oil_ton) FILTER (energy_kwh IS NOT NULL) AS energy_kwh_per_ton
FROM production WHERE oil_ton > 0 AND well_id IS NOT NULL GROUP BY ALL
"""

TELEMETRY_GAPS = """
SELECT well_id, timestamp AS last_heard_at,
       lead(timestamp) OVER (PARTITION BY well_id ORDER BY timestamp) AS resumed_at,
       (epoch_us(coalesce(resumed_at, (SELECT max(timestamp) FROM well_telemetry)))
           - epoch_us(last_heard_at)) / 3.6e9 AS silent_hours
FROM well_telemetry WHERE well_id IS NOT NULL QUALIFY silent_hours > 6
"""

_WELLHEAD_MEASURES = SPECS["well_telemetry"].schema.names[3:]


def _build_interpolation_sql(measure: str) -> str:
    return f"""
       coalesce(h.{measure}, (
           SELECT a.{measure} + (b.{measure} - a.{measure}) * (g.n - a.n) / (b.n - a.n)
           FROM hours a JOIN hours b ON a.well_id = b.well_id AND b.n - a.n BETWEEN 2 AND 6
           WHERE a.well_id = g.well_id AND a.n < g.n AND g.n < b.n
             AND a.{measure} IS NOT NULL AND b.{measure} IS NOT NULL
           ORDER BY b.n - a.n LIMIT 1
       )) AS {measure}"""


HOURLY_TELEMETRY = f"""
WITH hours AS MATERIALIZED (
    SELECT well_id, floor(epoch_us(timestamp) / 3.6e9)::BIGINT AS n, count(*) AS readings,
           {", ".join(f"avg({name}) AS {name}" for name in _WELLHEAD_MEASURES)}
    FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
),
grid AS MATERIALIZED (
    SELECT DISTINCT a.well_id, unnest(generate_series(a.n, b.n)) AS n
    FROM hours a JOIN hours b ON a.well_id = b.well_id AND b.n - a.n BETWEEN 0 AND 6
)
SELECT g.well_id, make_timestamp(g.n * 3600000000) AS hour_start,
       coalesce(readings, 0) AS readings, {",".join(map(_build_interpolation_sql, _WELLHEAD_MEASURES))}
FROM grid g LEFT JOIN hours h USING (well_id, n)
"""

WELL_HEALTH = f"""
WITH {FLAGGED_CTE},
readings AS (SELECT well_id, alert FROM flagged JOIN pumps USING (pump_id)),
logged AS (SELECT well_id FROM pump_failures JOIN pumps USING (pump_id))
SELECT well_id, name AS well_name,
       (SELECT coalesce(sum(oil_ton), 0)::DOUBLE FROM production t
        WHERE t.well_id = w.well_id AND oil_ton > 0) AS total_oil_ton,
       (SELECT max(timestamp) FROM well_telemetry t WHERE t.well_id = w.well_id)
           AS last_telemetry_at,
       (SELECT count(*) FROM pumps t WHERE t.well_id = w.well_id) AS pump_count,
       (SELECT count(*) FROM logged t WHERE t.well_id = w.well_id) AS failures,
       (SELECT count(*) FROM readings t WHERE t.well_id = w.well_id) AS sensor_readings,
       (SELECT avg(alert::INT) FROM readings t WHERE t.well_id = w.well_id) AS alert_rate
FROM wells w
"""
