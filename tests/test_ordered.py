import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, nullif

from fieldmart.operators.ordered import (
    MAX,
    MIN,
    SUM,
    get_top_n,
    with_global_row_number,
    with_running_aggregates,
)
from tests.support import column, get_max_partition_fraction

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(500).withColumn("score", nullif(col("id") * 37 % 11, lit(3)))
    ranked_df = with_global_row_number(df, [desc_nulls_last("score"), "id"], "rank")

    expected = sorted(
        df.collect(), key=lambda r: (r.score is None, -(r.score or 0), r.id)
    )
    assert column(ranked_df, "rank", "rank") == list(range(1, 501))
    assert column(ranked_df, "id", "rank") == [row.id for row in expected]


@pytest.mark.parametrize("count", [0, 2, 50])
def test_top_n_returns_up_to_n_rows(spark, count):
    top_df = get_top_n(spark.range(count), [desc("id")], 3)
    assert sorted(top_df.collect()) == list(zip(range(1, 4), reversed(range(count))))


def test_running_aggregates_carry_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([1, 1, 1, None, None, 2, 3, 4]),
            rng.choice([None, rng.randint(-99, 99)]),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "id long, key long, value long")
    aggregations = {"sum": SUM, "min": MIN, "max": MAX}
    df = df.withColumns(dict.fromkeys(aggregations, col("value")))

    result = with_running_aggregates(df, ["key"], ["id"], aggregations).collect()
    assert len(result) == len(rows)
    for row in result:
        seen = [
            v for n, key, v in rows if key == row.key and n <= row.id and v is not None
        ]
        expected = (sum(seen), min(seen), max(seen)) if seen else (None, None, None)
        assert (row.sum, row.min, row.max) == expected


def test_rows_with_same_key_and_timestamp_are_split_across_partitions(spark):
    df = spark.range(7000).select("id", lit(1).alias("key"), lit(0).alias("at"))
    totals_df = with_running_aggregates(
        df.withColumn("total", col("id")), ["key"], ["at", "id"], {"total": SUM}
    )

    assert column(totals_df, "total", "id") == list(accumulate(range(7000)))
    assert get_max_partition_fraction(totals_df) < 0.2
