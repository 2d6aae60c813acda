"""Skew-aware joins between large fact tables and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fieldmart.runtime import materialize_table, get_shuffle_partitions

_SAMPLE_ONE_IN = 128

# Salts are hash-partitioned, so an even distribution needs several per task.
_SALTS_PER_TASK = 16
_MAX_SALTS = 4096

# A key is hot if it alone would fill a quarter of a partition and meets the minimum sample count.
_HOT_KEYS_PER_TASK = 4
_MIN_SAMPLE_COUNT = 3
_MAX_HOT_KEYS = 4096


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    deal_by: str,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, which has one or a few rows per join key.

    The well, pump and truck tables grow with the business, so they are broadcast only while they
    fit within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled. Fact
    rows with hot keys, including null, are then salted by their ID column ``deal_by``, and the
    matching dimension rows are replicated for each salt.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if _fits_broadcast(dimension):
        joined = facts.join(broadcast(dimension), join_keys, how)
    elif (is_hot_key := _build_hot_key_predicate(facts, join_keys, deal_by)) is None:
        joined = facts.join(dimension, join_keys, how)
    else:
        num_salts = min(
            _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession), _MAX_SALTS
        )
        # Derive the salt from the row ID so partitioning is deterministic across task retries.
        salt = when(is_hot_key, pmod(F.hash(deal_by), lit(num_salts))).otherwise(0)
        all_salts = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
        replicated = dimension.withColumn("_salt", explode(all_salts))
        joined = (
            facts.withColumn("_salt", salt)
            .join(replicated, [*join_keys, "_salt"], how)
            .drop("_salt")
        )
    return joined.select(*dict.fromkeys(facts.columns + joined.columns))


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values missing from ``dimension`` and their fact row ``count``."""
    counts = facts.filter(col(key).isNotNull()).groupBy(key).count()
    return counts.join(dimension.select(key), key, "left_anti")


def filter_known_keys(
    facts: DataFrame, dimension: DataFrame, key: str, *, deal_by: str
) -> DataFrame:
    """Return the fact rows whose ``key`` exists in ``dimension``.

    When there are too many known keys to broadcast, there are usually still few orphan keys.
    An anti join on those shuffles only distinct keys rather than the whole fact table.
    """
    known_keys = dimension.select(key)
    if _fits_broadcast(known_keys):
        return lookup_join(facts, known_keys, key, "left_semi", deal_by=deal_by)
    orphan_keys = materialize_table(
        find_orphan_keys(facts, known_keys, key).select(key)
    )
    return lookup_join(
        facts.filter(col(key).isNotNull()),
        orphan_keys,
        key,
        "left_anti",
        deal_by=deal_by,
    )


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def _build_hot_key_predicate(
    facts: DataFrame, join_keys: Sequence[str], deal_by: str
) -> Column | None:
    """Return a predicate for sampled hot keys, or None if none are hot. Affects load balance only."""
    typed_keys = [
        f"CAST(`{key}` AS {facts.schema[key].dataType.simpleString()})"
        for key in join_keys
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    # Unlike ``sample``, a filter is pushed down below any upstream joins.
    sample = facts.filter(xxhash64(deal_by) % _SAMPLE_ONE_IN == 0)
    counts = sample.select(expr(key_hash).alias("key")).rollup("key").count()
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    ranked = counts.coalesce(num_partitions // _SAMPLE_ONE_IN + 1).orderBy(
        desc("count"), "key"
    )
    top_counts = dict(ranked.take(_MAX_HOT_KEYS + 1))
    threshold = top_counts.pop(None, 0) / (_HOT_KEYS_PER_TASK * num_partitions)
    hot_keys = [
        f"{key}L"
        for key, count in top_counts.items()
        if count >= max(threshold, _MIN_SAMPLE_COUNT)
    ]
    return expr(f"{key_hash} IN ({', '.join(hot_keys)})") if hot_keys else None
