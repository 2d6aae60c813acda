import pytest
from pyspark.sql.functions import col, when

from fieldmart.operators.joins import lookup_join, filter_known_keys
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_physical_plan,
)


@pytest.fixture
def facts(spark):
    """Skewed fact table: key 1 and null each hold a third of the rows; keys >= 300 are unmatched."""
    bucket = col("id") % 3
    key = when(bucket == 0, 1).when(bucket == 1, col("id") % 400)
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def attributes(spark):
    key = col("id").cast("int")
    return spark.range(300).select(key.alias("key"), (key * 2).alias("label"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, attributes, how):
    joined_df = lookup_join(facts, attributes, "key", how, deal_by="id")
    assert joined_df.columns[:2] == facts.columns
    assert_same_rows(
        joined_df, facts.join(attributes, "key", how).select(joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_is_not_broadcast_and_hot_keys_are_distributed(facts, attributes):
    joined_df = lookup_join(facts, attributes, "key", deal_by="id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_uniform_keys_are_not_salted(spark, attributes):
    facts_df = spark.range(30_000).withColumn("key", col("id"))
    assert "_salt" not in get_physical_plan(
        lookup_join(facts_df, attributes, "key", deal_by="id")
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, attributes):
    plan = get_physical_plan(lookup_join(facts, attributes, "key", deal_by="id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_filter_known_keys_avoids_shuffle_when_few_keys_are_unmatched(
    spark, configure, facts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    parent_df = spark.range(5, 100_000).toDF("key")
    matched_df = filter_known_keys(facts, parent_df, "key", deal_by="id")

    assert "hashpartitioning" not in get_physical_plan(matched_df)
    assert_same_rows(matched_df, facts.filter("key >= 5"))
