"""Synthetic test tables covering edge cases that are rare in real data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from fieldmart.sources.schemas import PRODUCTION_MEASURES

# Synthetic names that differ only in case, whitespace or Unicode form, or that are hard to quote.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Ridge",
    "ridge",
    " Ridge ",
    "Ridge\N{NO-BREAK SPACE}",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    'a, "b"\nc',
    "back\\slash\r\nend\r",
    "\\N",
    "null",
    "#first",
    '"',
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{OIL DRUM}",
]

# Synthetic raw feed values, most of them deliberately malformed.
_NUMBER_STRINGS = [
    "12.5",
    " 7 ",
    "+.5",
    "5.",
    "-1.005",
    "1.5e2",
    "999.995",
    "1e12",
    "12,5",
    "NaN",
    "",
]
_DATE_STRINGS = [
    " 2024-03-09 ",
    "2024-02-30",
    "2024-3-9",
    "09.03.2024",
    "2024-03-09 night",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, orphaned foreign keys and low-cardinality values.

    Low cardinality makes ties and exact boundary values common. Foreign keys are skewed: ID 1
    gets about a third of the rows. Timestamps include New York's March daylight saving gap.
    """
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def pick(*options):
        return maybe_null(rng.choice(options))

    def sample_foreign_key(max_known_id: int):
        return maybe_null(
            1 if rng.random() < 1 / 3 else rng.randint(2, max_known_id + 2)
        )

    def sample_string():
        return pick(*EDGE_CASE_STRINGS)

    def sample_date():
        return date(2024, 2, 26) + timedelta(days=rng.randint(0, 14))

    def sample_timestamp():
        start = rng.choice([datetime(2024, 3, 8)] * 9 + [datetime(1969, 12, 30)])
        jitter = rng.choice([0, 0, 0, 1, -1])
        return maybe_null(
            start + timedelta(hours=2 * rng.randint(0, 48), microseconds=jitter)
        )

    def sample_measure(baseline: float):
        spike = rng.choice([-20, 30]) if rng.random() < 0.05 else 0
        return maybe_null(baseline + rng.randint(-6, 6) / 4 + spike)

    def generate_rows(num_rows: int, key_col: str | None, **generators) -> list[dict]:
        rows = [
            {name: generate() for name, generate in generators.items()}
            for _ in range(num_rows)
        ]
        return (
            [row | {key_col: row_id} for row_id, row in enumerate(rows, 1)]
            if key_col
            else rows
        )

    feed_rows = generate_rows(
        120,
        "line_id",
        received_at=lambda: datetime(2024, 3, 12, rng.randint(0, 2)),
        prod_id=lambda: maybe_null(rng.randint(180, 215)),
        well_id=lambda: sample_foreign_key(12),
        date=lambda: pick(
            *_DATE_STRINGS,
            *(sample_date().isoformat() for _ in range(12)),
            "2024-03-20",
        ),
        **dict.fromkeys(PRODUCTION_MEASURES, lambda: pick(*_NUMBER_STRINGS)),
    )
    target_rows = generate_rows(
        150,
        None,
        well_id=lambda: sample_foreign_key(12),
        date=lambda: maybe_null(sample_date()),
        daily_oil_ton=lambda: sample_measure(40),
    )
    return {
        "wells": generate_rows(
            12,
            "well_id",
            name=lambda: rng.choice(EDGE_CASE_STRINGS),
            field_name=sample_string,
            region=lambda: pick("north", "North", ""),
            start_date=lambda: maybe_null(sample_date()),
            operator=sample_string,
            status=sample_string,
        ),
        "production": generate_rows(
            200,
            "prod_id",
            well_id=lambda: sample_foreign_key(12),
            date=sample_date,
            oil_ton=lambda: pick(
                0, 0, -1, 8, 10, 11, 11, 12, 12, 13, 13, 16, 16.01, 500
            ),
            gas_m3=lambda: sample_measure(900),
            water_m3=lambda: sample_measure(50),
            energy_kwh=lambda: sample_measure(700),
            downtime_hours=lambda: pick(0, 0, 0.03, -0.03, 0.09, 1.5, 24, 30),
            temperature=lambda: pick(50, 52, 54, 55, 56.01, 60),
            pressure=lambda: sample_measure(100),
        ),
        "production_feed": feed_rows + feed_rows[:20],
        "well_telemetry": generate_rows(
            300,
            "record_id",
            well_id=lambda: sample_foreign_key(12),
            timestamp=sample_timestamp,
            pump_speed_rpm=lambda: sample_measure(1400),
            pump_current=lambda: sample_measure(50),
            pressure_in=lambda: sample_measure(80),
            pressure_out=lambda: sample_measure(110),
            temperature=lambda: sample_measure(70),
            vibration=lambda: sample_measure(3),
            oil_flow_rate=lambda: sample_measure(1),
        ),
        "well_targets": target_rows + target_rows[:25],
        "pumps": generate_rows(
            8,
            "pump_id",
            well_id=lambda: sample_foreign_key(12),
            manufacturer=lambda: pick("Acme", "acme"),
            model=lambda: pick("A", ""),
        ),
        "pump_sensors": generate_rows(
            600,
            "record_id",
            pump_id=lambda: sample_foreign_key(8),
            timestamp=sample_timestamp,
            temperature=lambda: sample_measure(70),
            vibration=lambda: sample_measure(3),
            current=lambda: sample_measure(50),
            rpm=lambda: maybe_null(1450.1),
            pressure=lambda: None,
        ),
        "pump_failures": generate_rows(
            70,
            "failure_id",
            pump_id=lambda: sample_foreign_key(10),
            failure_date=sample_timestamp,
            failure_type=sample_string,
            downtime_hours=lambda: sample_measure(5),
        ),
        "deliveries": generate_rows(
            260,
            "delivery_id",
            date=lambda: maybe_null(sample_date()),
            source=sample_string,
            destination=sample_string,
            product_type=lambda: pick("crude", "Crude", ""),
            volume_ton=lambda: pick(0, 10, 20, 20.01, 9000),
            cost_usd=lambda: pick(201, -201, 0.01, 500, 1234.56),
            delay_hours=lambda: pick(0, 0, 0, -0.5, 0.1, 0.2, 0.3, 48),
            distance_km=lambda: pick(0, 200, 200, 3, 70.5),
            weather_conditions=sample_string,
            driver_id=lambda: sample_foreign_key(30),
            vehicle_id=lambda: sample_foreign_key(5),
        ),
        "drivers": generate_rows(
            30, "driver_id", name=sample_string, experience_years=lambda: pick(0, 12)
        ),
        "vehicles": generate_rows(
            9,
            "vehicle_id",
            plate_number=sample_string,
            capacity_ton=lambda: pick(0, 20, 35),
        ),
        "oil_stations": generate_rows(
            12,
            "station_id",
            station_name=sample_string,
            latitude=lambda: pick(61.1, float("nan")),
            oil_flow_per_day=lambda: pick(0.0, 1e3 / 3),
        ),
        "delivery_stations": generate_rows(
            400, "delivery_id", station_id=lambda: sample_foreign_key(12)
        )[::3],
    }


def generate_minimal_tables() -> dict[str, list[dict]]:
    """Generate one row per table, so every column is either constant or entirely null."""
    noon = "2024-03-01T12:00"
    return {
        "wells": [{"well_id": 1, "name": "only"}],
        "production": [
            {
                "prod_id": 1,
                "well_id": 1,
                "date": "2024-03-01",
                "oil_ton": 5,
                "pressure": 0,
            }
        ],
        "production_feed": [{"line_id": 1, "received_at": noon}],
        "well_telemetry": [{"record_id": 1, "well_id": 1, "timestamp": noon}],
        "well_targets": [{"well_id": 1, "date": "2024-03-01", "daily_oil_ton": 5}],
        "pumps": [{"pump_id": 1, "well_id": 1}],
        "pump_sensors": [
            {"record_id": 1, "pump_id": 1, "timestamp": noon, "vibration": 0}
        ],
        "pump_failures": [
            {"failure_id": 1, "pump_id": 1, "failure_date": "2024-03-02T12:00"}
        ],
        "deliveries": [
            {
                "delivery_id": 1,
                "cost_usd": 9,
                "distance_km": 2,
                "delay_hours": 0,
                "driver_id": 1,
            }
        ],
        "drivers": [{"driver_id": 1, "name": "only"}],
        "vehicles": [{"vehicle_id": 1}],
        "oil_stations": [{"station_id": 1}],
        "delivery_stations": [{"delivery_id": 1, "station_id": 1}],
    }
