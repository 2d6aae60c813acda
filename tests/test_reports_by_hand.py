"""Test reports against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime

from fieldmart.plans import logistics, production
from tests.support import write_source

WELLS = [{"well_id": 1, "name": "one"}, {"well_id": 2, "name": "two"}]


def build_rows_with_ids(id_column, columns, *rows):
    return [
        {id_column: row_id, **dict(zip(columns, row))}
        for row_id, row in enumerate(rows)
    ]


def test_null_oil_does_not_lower_production_rate(spark, tmp_path):
    reports = build_rows_with_ids(
        "prod_id",
        ["well_id", "date", "oil_ton", "downtime_hours"],
        (1, "2024-03-01", 120, 12),
        (1, "2024-03-02", None, 0),
        (2, "2024-03-01", 999, 24),
        (2, "2024-03-01", 48, 0),
        (2, "2024-03-02", None, 5),
    )
    source = write_source(tmp_path, wells=WELLS, production=reports)
    assert sorted(production.well_deferred_oil(spark, source).collect()) == [
        (1, "one", 120, 12, 10, 120),
        (2, "two", 48, 5, 2, 10),
    ]


def test_open_telemetry_gap_extends_to_end_of_data(spark, tmp_path):
    def at_hour(hour):
        return datetime(2024, 3, 1, hour)

    well_hours = [(1, 0), (1, 6), (1, 13), (1, 17), (2, 1), (2, 2), (None, 23)]
    readings = build_rows_with_ids(
        "record_id", ["well_id", "timestamp"], *((w, at_hour(h)) for w, h in well_hours)
    )
    gaps_df = production.telemetry_gaps(
        spark, write_source(tmp_path, well_telemetry=readings)
    )
    assert sorted(gaps_df.collect()) == [
        (1, at_hour(6), at_hour(13), 7),
        (2, at_hour(2), None, 21),
    ]


def test_lifting_ratio_excludes_rows_where_its_measure_is_null(spark, tmp_path):
    reports = build_rows_with_ids(
        "prod_id",
        ["well_id", "date", "oil_ton", "water_m3", "gas_m3"],
        (1, "2024-03-01", 10, 30, 100),
        (1, "2024-03-31", 30, None, 100),
        (1, "2024-03-02", 0, 500, 500),
    )
    ratios_df = production.well_lifting_ratios(
        spark, write_source(tmp_path, production=reports)
    )
    assert ratios_df.collect() == [(1, date(2024, 3, 1), 40, 3, 5, None)]


def test_deliveries_join_to_stations_by_id_regardless_of_name_spelling(spark, tmp_path):
    source = write_source(
        tmp_path,
        oil_stations=build_rows_with_ids(
            "station_id",
            ["station_name", "oil_flow_per_day"],
            ("Ridge", 20),
            ("Ridge", 20),
        ),
        deliveries=build_rows_with_ids(
            "delivery_id",
            ["date", "destination", "volume_ton", "delay_hours"],
            ("2024-03-01", "Ridge", 10, 1),
            ("2024-03-05", " RIDGE", 40, 3),
            ("2024-03-09", "Ridge", 99, 9),
        ),
        delivery_stations=build_rows_with_ids(
            "delivery_id", ["station_id"], (0,), (0,)
        ),
    )
    assert sorted(logistics.station_supply(spark, source).collect()) == [
        (0, "Ridge", 2, 50, date(2024, 3, 5), 2, 2.5),
        (1, "Ridge", 0, 0, None, None, 0),
    ]
