from datetime import date
from itertools import product

import pytest

from fieldmart.operators.integrity import validate_rows
from fieldmart.plans import production
from fieldmart.sources.schemas import SOURCE_TABLES, SPECS
from fieldmart.sources.tables import read_table
from fieldmart.sources.text import UNREADABLE_TEXT, read_text, write_text
from tests.support import (
    assert_same_rows,
    column,
    get_max_partition_fraction,
    get_physical_plan,
    table,
    write_source,
)


@pytest.mark.parametrize("spec", SOURCE_TABLES, ids=lambda spec: spec.name)
def test_csv_round_trip_preserves_all_values(
    spark, configure, awkward_source, tmp_path, spec
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    df = read_table(spark, awkward_source, spec.name).union(
        table(spark, spec.name, [{}])
    )
    write_text(df, f"{tmp_path}/text")

    loaded_df = read_text(spark, f"{tmp_path}/text", spec)
    assert {row[UNREADABLE_TEXT] for row in loaded_df.collect()} == {None}
    assert (
        loaded_df.drop(UNREADABLE_TEXT).exceptAll(df).isEmpty()
        and loaded_df.count() == df.count()
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic data: every short string over the characters that need special handling in CSV.
    alphabet = ['"', ",", "\n", "\r", "\\", " ", "\t", "\0", "a"]
    names = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    drivers = [
        {"driver_id": n, "name": name, "region": name} for n, name in enumerate(names)
    ]
    df = table(spark, "drivers", drivers)
    write_text(df, f"{tmp_path}/text")

    loaded_df = read_text(spark, f"{tmp_path}/text", SPECS["drivers"])
    assert_same_rows(loaded_df.drop(UNREADABLE_TEXT), df)


@pytest.mark.parametrize(("count", "lines"), [(20_000, 0), (500, 100)])
def test_large_export_is_read_into_multiple_partitions(
    spark, configure, tmp_path, count, lines
):
    max_partition_bytes = 32 << 10
    configure({"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)})
    # Synthetic multiline names.
    drivers = [
        {"driver_id": n, "name": 'a "long",\nname' * lines} for n in range(count)
    ]
    df = table(spark, "drivers", drivers).coalesce(1)
    write_text(df, f"{tmp_path}/text")

    loaded_df = read_text(spark, f"{tmp_path}/text", SPECS["drivers"])
    assert (
        max(file.stat().st_size for file in tmp_path.glob("text/*.csv"))
        <= max_partition_bytes
    )
    assert get_max_partition_fraction(loaded_df) < 0.2
    assert_same_rows(loaded_df.drop(UNREADABLE_TEXT), df)


def test_rejected_row_filter_is_pushed_down_when_keys_are_valid(spark, minimal_source):
    production_df, wells_df = (
        read_table(spark, minimal_source, name) for name in ("production", "wells")
    )
    validated_df = validate_rows(
        production_df, SPECS["production"], {"wells": wells_df}, "prod_id"
    )

    plan = get_physical_plan(validated_df.filter("is_rejected"))
    assert (
        "Join" not in plan
        and "PushedFilters: [Or(IsNull(prod_id),IsNull(date))]" in plan
    )


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "driver_id,region,experience_years,name\n1,North,3,Kim\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_text(spark, f"{tmp_path}/swapped.csv", SPECS["drivers"]).collect()


def test_dates_and_timestamps_are_parsed_strictly(spark, tmp_path):
    def get_parseable_values(table_name, row_template, values):
        lines = [
            ",".join(SPECS[table_name].schema.names),
            *map(row_template.format, range(9), values),
        ]
        (tmp_path / table_name).write_text("\n".join(lines))
        rows = read_text(spark, f"{tmp_path}/{table_name}", SPECS[table_name]).collect()
        return [values[row[0]] for row in rows if row[UNREADABLE_TEXT] is None]

    # Synthetic values; all but the first in each list are deliberately malformed.
    dates = ["2024-03-01", "2024", "2024-03-01 junk", "2024-3-1", "2024-02-30"]
    timestamps = [
        "2024-03-01 10:00:00.5",
        "2024",
        "2024-03-01 10",
        "2024-03-01T10:00:00+03:00",
    ]
    assert get_parseable_values("well_targets", "{},{},", dates) == dates[:1]
    assert (
        get_parseable_values("pump_failures", "{},,{},,", timestamps) == timestamps[:1]
    )


def write_upload(directory, *lines):
    """Write a source with three daily production reports and an upload feed.

    Each feed line is a (line_id, received_hour, prod_id, day, oil_ton) tuple.
    """
    feed = [
        {
            "line_id": line_id,
            "received_at": f"2024-03-09T{received_hour:02d}:00",
            "prod_id": prod_id,
            "date": f"2024-03-{day:02d}",
            "oil_ton": oil_ton,
        }
        for line_id, received_hour, prod_id, day, oil_ton in lines
    ]
    reports = [{"prod_id": n, "date": f"2024-03-0{n}", "oil_ton": 1} for n in (1, 2, 3)]
    return write_source(directory, production=reports, production_feed=feed)
