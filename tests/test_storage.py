"""Tests for table and partition overwrites, including recovery from partial writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from fieldmart.runtime import (
    new_scratch_path,
    materialize_table,
    scratch_scope,
    get_checkpoint_dir,
)
from fieldmart.sources.files import CommitLog, create_record, exists
from fieldmart.sources.partitioned import JournaledTable, id_range_bucket, write_by_date
from fieldmart.sources.warehouse import Warehouse
from tests.support import get_parquet_mtimes


class SimulatedFailure(Exception):
    pass


def create_daily_amounts_df(spark, *day_amounts):
    rows = [(day and date(2024, 3, day), amount) for day, amount in day_amounts]
    return spark.createDataFrame(rows, "date date, amount long")


def read_daily_amounts(table):
    return sorted((row.date.day, row.amount) for row in table.read().collect())


def test_commit_log_returns_latest_record(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == {}
    for number in range(10):
        commit_log.append({"number": number})
        assert commit_log.latest() == {"number": number}


def test_create_record_raises_if_file_exists(spark, tmp_path):
    create_record(spark, f"{tmp_path}/record.json", {})
    with pytest.raises(FileExistsError):
        create_record(spark, f"{tmp_path}/record.json", {})


def test_failed_publish_preserves_existing_tables(spark, tmp_path):
    def get_row_counts():
        return {name: df.count() for name, df in warehouse.tables().items()}

    warehouse = Warehouse(spark, str(tmp_path))
    snapshot_df = warehouse.publish(dict.fromkeys("abc", spark.range(1)))["a"]
    failing_df = spark.range(2).filter(raise_error("made-up fault").isNull())
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.publish({"a": spark.range(2), "b": failing_df})
    assert get_row_counts() == {"a": 1, "b": 1, "c": 1}

    warehouse.publish({"a": spark.range(2), "b": spark.range(0)})
    assert get_row_counts() == {"a": 2, "b": 0, "c": 1}
    assert snapshot_df.count() == 1
    with pytest.raises(LookupError):
        warehouse.read("d")


def test_only_replaced_tables_are_reported_as_unused(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.unused_folders() == []

    warehouse.publish(dict.fromkeys("ab", spark.range(1)))
    replaced_dir = warehouse.folder("a")
    warehouse.publish({"a": spark.range(2)})
    assert warehouse.unused_folders() == [f"file:{replaced_dir}"]


def test_write_by_date_overwrites_only_partitions_in_input(spark, tmp_path):
    assert (
        read_daily_amounts(write_by_date(create_daily_amounts_df(spark), str(tmp_path)))
        == []
    )
    assert get_parquet_mtimes(tmp_path) == {}

    write_by_date(
        create_daily_amounts_df(spark, (1, 10), (2, 20), (None, 99)), str(tmp_path)
    )
    table = write_by_date(
        create_daily_amounts_df(spark, (2, 21), (3, 30)), str(tmp_path)
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    write_by_date(create_daily_amounts_df(spark), str(tmp_path))

    assert read_daily_amounts(table) == [(1, 10), (2, 21), (3, 30)]
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert sorted(file.split("/")[0] for file in mtimes_before) == [
        f"date=2024-03-0{n}" for n in "123"
    ]


def test_recover_completes_rewrite_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    initial_df = create_daily_amounts_df(spark, (1, 10), (2, 20), (3, 30), (4, 40))
    table = JournaledTable(spark, str(tmp_path), initial_df.schema)
    table.start_from(initial_df, position=0)

    def replace_first_partition_then_fail(df):
        JournaledTable.replace(table, df.filter("day(date) = 1"))
        raise SimulatedFailure

    monkeypatch.setattr(table, "replace", replace_first_partition_then_fail)
    affected_partitions = ["2024-03-01", "2024-03-02", "2024-03-03"]
    updated_df = table.read(affected_partitions[:2]).withColumn(
        "amount", col("amount") + 1
    )
    with pytest.raises(SimulatedFailure):
        table.rewrite(affected_partitions, updated_df, position=1)

    reopened_table = JournaledTable(spark, str(tmp_path), initial_df.schema)
    assert reopened_table.recover() == 1
    assert read_daily_amounts(reopened_table) == [(1, 11), (2, 21), (4, 40)]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    def create_bucketed_df(*pairs):
        df = spark.createDataFrame(list(pairs), "key long, value string")
        return df.select("*", id_range_bucket("key"))

    table = JournaledTable(spark, str(tmp_path), create_bucketed_df().schema, "bucket")
    table.upsert(create_bucketed_df((-5, "old"), (1, "old"), (2, "old")), "key", 0)
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.upsert(create_bucketed_df((2, "new"), (3, "new")), "key", 1)

    assert dict(table.read().drop("bucket").collect()) == {
        -5: "old",
        1: "old",
        2: "new",
        3: "new",
    }
    assert len(mtimes_before.items() & get_parquet_mtimes(tmp_path).items()) == 1


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(get_checkpoint_dir(spark) + "/")
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_scope_df = materialize_table(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize_table(spark.range(2))
        assert scoped_df.count() == 2
    after_scope_df = materialize_table(spark.range(3))

    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert (before_scope_df.count(), after_scope_df.count()) == (1, 3)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
