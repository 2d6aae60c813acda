"""DuckDB reference queries for the flow prediction features."""

_READINGS_CLAUSE = (
    "FROM well_telemetry r WHERE r.well_id = e.well_id AND r.timestamp::DATE = e.date"
)
_REPORTS_CLAUSE = "FROM production r WHERE r.well_id = e.well_id AND r.date = e.date"


def _build_features_sql(pump_hours_expr: str) -> str:
    return f"""
SELECT well_id, date, daily_oil_ton,
       coalesce((SELECT avg(pressure_out) {_READINGS_CLAUSE}), (SELECT max(pressure) {_REPORTS_CLAUSE}))
           AS avg_pressure,
       coalesce((SELECT avg(temperature) {_READINGS_CLAUSE}), (SELECT max(temperature) {_REPORTS_CLAUSE}))
           AS avg_temperature,
       coalesce(
           (SELECT avg(pump_current * pressure_out) / 1000 {_READINGS_CLAUSE}),
           (SELECT max(energy_kwh) / 24 {_REPORTS_CLAUSE})
       ) AS power_kw,
       {pump_hours_expr} AS pump_hours
FROM (SELECT *, count(*) AS copies FROM well_targets GROUP BY ALL) e
"""


FLOW_FEATURES = _build_features_sql(
    f"copies * (SELECT count(*) {_READINGS_CLAUSE}) * (SELECT greatest(count(*), 1) {_REPORTS_CLAUSE})"
)

FLOW_FEATURES_WITH_CLOCK_HOURS = _build_features_sql(f"""coalesce(
           (SELECT nullif(count(DISTINCT hour(r.timestamp)), 0) {_READINGS_CLAUSE}),
           (SELECT least(greatest(24 - coalesce(max(downtime_hours), 0), 0), 24) {_REPORTS_CLAUSE})
       )::DOUBLE""")
