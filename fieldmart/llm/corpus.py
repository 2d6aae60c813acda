"""Shared helpers for operators that process document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize, scratch_scope

_STAGING_SETTINGS = {
    # A step's shuffle files are no longer needed once its output table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
}


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is not in ``df`` or ``reserved``."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in used_names
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for corpus-sized intermediates, freeing disk space after each step."""
    original_conf = {name: spark.conf.get(name, None) for name in _STAGING_SETTINGS}
    for name, value in _STAGING_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with scratch_scope(spark) as retain:
            yield retain
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class KeyedDocuments:
    """Documents with a unique ``key`` for joining results back to their source rows.

    The key defaults to ``doc_id``. If any id is null or duplicated, surrogate keys are generated
    in id order (nulls last) and checkpointed to keep them stable.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._key = unique_column_name(docs)
        row_count, distinct_id_count = docs.select(
            F.count("*"), count_distinct("doc_id")
        ).first()
        self._keys_are_ids = row_count == distinct_id_count
        if self._keys_are_ids:
            self._docs = docs.withColumn(self._key, col("doc_id").cast("long"))
        else:
            sorted_df = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
            self._docs = materialize(
                sorted_df.withColumn(self._key, monotonically_increasing_id())
            )

    def texts(self) -> DataFrame:
        return self._docs.select(
            col(self._key).alias("key"), sanitize_text().alias("text")
        )

    def with_id(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Look up the ``doc_id`` for ``key_col`` and add it to a keyed ``df`` as ``output_col``."""
        if self._keys_are_ids:
            return df.withColumn(output_col, col(key_col))
        id_lookup_df = self._docs.select(self._key, col("doc_id").cast("long")).toDF(
            key_col, output_col
        )
        return lookup_join(df, id_lookup_df, key_col, deal_by="key")

    def with_results(self, results_df: DataFrame) -> DataFrame:
        """Left join ``results_df`` to the documents by key. Unmatched documents get nulls.

        Uses a shuffle hash join, which avoids sorting the texts. The results are never broadcast
        because they grow with the corpus.
        """
        hinted_df = results_df.withColumnRenamed("key", self._key).hint("shuffle_hash")
        base_df = self._docs.drop(*results_df.drop("key").columns)
        return base_df.join(hinted_df, self._key, "left").drop(self._key)
