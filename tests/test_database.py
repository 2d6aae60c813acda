"""Test JDBC reads and writes against an embedded Derby database."""

import pytest
from fieldmart.sources.database import Database
from fieldmart.sources.tables import read_table, snapshot
from tests.support import assert_same_rows, get_max_partition_fraction


@pytest.fixture
def url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path}/db;create=true"


@pytest.fixture
def database(spark, url):
    return Database(spark, url, connections=4)


def test_partitioned_read_is_balanced_and_complete_with_skewed_keys(spark, database):
    keys = [
        -(2**63),
        2**63 - 1,
        None,
        None,
        *range(-200, 400),
        *range(10**15, 10**15 + 400),
    ]
    input_df = spark.createDataFrame([(key,) for key in keys], "key long")
    database.create_table("clustered", input_df)

    result_df = database.read_table("clustered", "key")
    assert_same_rows(result_df, input_df)
    assert get_max_partition_fraction(result_df) < 0.3


@pytest.mark.parametrize("tables", ["awkward_source", "minimal_source", "empty_source"])
def test_round_trip_preserves_types_and_values(
    spark, request, configure, database, tables
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    sensors_df = read_table(spark, request.getfixturevalue(tables), "pump_sensors")
    database.create_table("pump_sensors", sensors_df)
    assert_same_rows(database.read_table("pump_sensors", "record_id"), sensors_df)


def test_read_query_returns_each_row_once_in_balanced_partitions(spark, database):
    database.create_table("numbers", spark.range(3000))
    result_df = database.read_query('SELECT "id" FROM numbers WHERE "id" >= 2000', "id")

    assert_same_rows(result_df, spark.range(2000, 3000))
    assert (
        result_df.rdd.getNumPartitions() == 4
        and get_max_partition_fraction(result_df) < 0.3
    )


def test_snapshot_is_isolated_from_later_database_changes(
    spark, minimal_source, database
):
    database.create_table("wells", read_table(spark, minimal_source, "wells"))
    snapshot_tables = snapshot(spark, database, ["wells"])
    database.execute("DELETE FROM wells")
    assert snapshot_tables["wells"].count() == 1


def test_publish_swaps_tables_atomically(spark, database):
    def get_row_counts():
        names_df = database.read_query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
        return {
            name: database.read_table(name, "id").count()
            for (name,) in names_df.collect()
        }

    database.publish({"a": spark.range(9), "b": spark.range(9)})
    database.publish({"a": spark.range(1), "b": spark.range(2)})
    database.execute("CREATE VIEW blocks_dropping AS SELECT * FROM b")
    with pytest.raises(Exception, match="BLOCKS_DROPPING"):
        database.publish({"a": spark.range(3), "b": spark.range(4)})

    assert get_row_counts() == {"A": 1, "B": 2}
