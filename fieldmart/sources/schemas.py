"""Schemas and constraints of the operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLOAT = DoubleType()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. ``foreign_keys`` maps columns to referenced tables."""

    name: str
    schema: StructType
    primary_key: str | None = None
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to their declared types."""
        return df.select(
            [
                col(column.name).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
        )


def _build_schema(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def _decimal_type(precision: int) -> DecimalType:
    return DecimalType(precision, 2)


PRODUCTION_MEASURES = {
    "oil_ton": _decimal_type(10),
    "gas_m3": _decimal_type(12),
    "water_m3": _decimal_type(12),
    "energy_kwh": _decimal_type(12),
    "downtime_hours": _decimal_type(5),
    "temperature": _decimal_type(5),
    "pressure": _decimal_type(5),
}

PUMP_MEASURES = {
    "temperature": _decimal_type(5),
    "vibration": _decimal_type(5),
    "current": _decimal_type(8),
    "rpm": _decimal_type(8),
    "pressure": _decimal_type(8),
}

SOURCE_TABLES = (
    TableSpec(
        "wells",
        _build_schema(
            well_id=ID,
            name=TEXT,
            field_name=TEXT,
            region=TEXT,
            start_date=DATE,
            operator=TEXT,
            status=TEXT,
        ),
        primary_key="well_id",
        required=("name",),
    ),
    TableSpec(
        "production",
        _build_schema(prod_id=ID, well_id=ID, date=DATE, **PRODUCTION_MEASURES),
        primary_key="prod_id",
        required=("date",),
        foreign_keys={"well_id": "wells"},
    ),
    TableSpec(
        "well_telemetry",
        _build_schema(
            record_id=ID,
            well_id=ID,
            timestamp=TIME,
            pump_speed_rpm=_decimal_type(8),
            pump_current=_decimal_type(8),
            pressure_in=_decimal_type(8),
            pressure_out=_decimal_type(8),
            temperature=_decimal_type(5),
            vibration=_decimal_type(5),
            oil_flow_rate=_decimal_type(8),
        ),
        primary_key="record_id",
        foreign_keys={"well_id": "wells"},
    ),
    TableSpec(
        "well_targets",
        _build_schema(well_id=ID, date=DATE, daily_oil_ton=_decimal_type(10)),
        foreign_keys={"well_id": "wells"},
    ),
    TableSpec(
        "pumps",
        _build_schema(
            pump_id=ID,
            well_id=ID,
            type=TEXT,
            install_date=DATE,
            manufacturer=TEXT,
            model=TEXT,
        ),
        primary_key="pump_id",
        foreign_keys={"well_id": "wells"},
    ),
    TableSpec(
        "pump_sensors",
        _build_schema(record_id=ID, pump_id=ID, timestamp=TIME, **PUMP_MEASURES),
        primary_key="record_id",
        foreign_keys={"pump_id": "pumps"},
    ),
    TableSpec(
        "pump_failures",
        _build_schema(
            failure_id=ID,
            pump_id=ID,
            failure_date=TIME,
            failure_type=TEXT,
            downtime_hours=_decimal_type(5),
        ),
        primary_key="failure_id",
        foreign_keys={"pump_id": "pumps"},
    ),
    TableSpec(
        "deliveries",
        _build_schema(
            delivery_id=ID,
            date=DATE,
            source=TEXT,
            destination=TEXT,
            product_type=TEXT,
            volume_ton=_decimal_type(10),
            cost_usd=_decimal_type(10),
            delay_hours=_decimal_type(6),
            distance_km=_decimal_type(8),
            weather_conditions=TEXT,
            driver_id=ID,
            vehicle_id=ID,
        ),
        primary_key="delivery_id",
    ),
    TableSpec(
        "drivers",
        _build_schema(
            driver_id=ID, name=TEXT, experience_years=IntegerType(), region=TEXT
        ),
        primary_key="driver_id",
    ),
    TableSpec(
        "vehicles",
        _build_schema(
            vehicle_id=ID,
            plate_number=TEXT,
            capacity_ton=_decimal_type(8),
            fuel_type=TEXT,
        ),
        primary_key="vehicle_id",
    ),
    TableSpec(
        "oil_stations",
        _build_schema(
            station_id=ID,
            station_name=TEXT,
            latitude=FLOAT,
            longitude=FLOAT,
            oil_flow_per_day=FLOAT,
        ),
        primary_key="station_id",
    ),
)

# Raw uploaded records, not yet parsed. They must meet these constraints to become production rows.
PRODUCTION_FEED = TableSpec(
    "production_feed",
    _build_schema(
        line_id=ID,
        received_at=TIME,
        prod_id=ID,
        well_id=ID,
        date=TEXT,
        **dict.fromkeys(PRODUCTION_MEASURES, TEXT),
    ),
    primary_key="prod_id",
    required=("date",),
    foreign_keys={"well_id": "wells"},
)

# Maps deliveries to stations. It is stored outside the operational database and has no constraints.
DELIVERY_STATIONS = TableSpec(
    "delivery_stations", _build_schema(delivery_id=ID, station_id=ID)
)

SPECS = {
    spec.name: spec for spec in (*SOURCE_TABLES, PRODUCTION_FEED, DELIVERY_STATIONS)
}

# The natural key (grain) of each fact table. Uniqueness is not enforced, so duplicates can occur.
NATURAL_KEYS = {
    "production": ("well_id", "date"),
    "well_telemetry": ("well_id", "timestamp"),
    "pump_sensors": ("pump_id", "timestamp"),
    "pump_failures": ("pump_id", "failure_date"),
    "deliveries": (
        "date",
        "driver_id",
        "vehicle_id",
        "source",
        "destination",
        "volume_ton",
    ),
}
