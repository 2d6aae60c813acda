"""Tests for small-file compaction, which must preserve all rows even if interrupted."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, make_date, md5, nullif, when
from fieldmart.sources.compaction import AppendOnlyTable
from tests.support import get_parquet_mtimes


@pytest.fixture
def rows(spark):
    """Build three batches, each spanning two dates and null, plus one row on a third date."""
    day = when(col("id") == 0, 9).otherwise(nullif(col("id") % 3, lit(0)))
    return spark.range(9000, numPartitions=1).select(
        "id",
        md5(col("id").cast("string")).alias("note"),
        make_date(lit(2024), lit(3), day.cast("int")).alias("date"),
    )


@pytest.fixture
def lake(spark, rows, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), rows.schema)
    for batch in range(3):
        table.append(rows.filter(floor(col("id") / 3000) == batch))
    return table


def test_appended_and_compacted_files_follow_table_sort_order(spark, rows, tmp_path):
    def check_files_sorted():
        file_tables = [
            pq.read_table(tmp_path / path) for path in get_parquet_mtimes(tmp_path)
        ]
        return [
            file_table.equals(file_table.sort_by("note")) for file_table in file_tables
        ]

    table = AppendOnlyTable(spark, str(tmp_path), rows.schema, order=["note"])
    for batch in range(2):
        table.append(rows.filter(f"day(date) = 1 AND id % 2 = {batch}"))
    assert check_files_sorted() == [True, True]
    table.compact()
    assert check_files_sorted() == [True]
