"""Data quality checks for primary key, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from fieldmart.functions.exact import coalesce_zero
from fieldmart.operators.joins import lookup_join, find_orphan_keys
from fieldmart.operators.reshape import aggregate_to_rows, union_all
from fieldmart.runtime import materialize_table
from fieldmart.sources.schemas import SPECS, TableSpec

_KEY_VIOLATION_LABELS = {"primary_key": "repeated", "foreign_key": "unknown"}


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for each column of each table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(name)).alias("null_count"),
            )
            for name in df.columns
        ]
        return aggregate_to_rows(df, column_stats)

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def count_duplicates(
    table_name: str, df: DataFrame, business_key: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of a table's duplicates, ignoring its primary key.

    ``repeated_rows`` counts rows beyond the first for each ``business_key`` (e.g. well and day),
    regardless of other values. ``exact_copies`` counts the subset that are exact duplicates.
    Rows with a null in the business key only count as duplicates if they match exactly.
    """
    value_columns = df.drop(SPECS[table_name].primary_key).columns
    has_null_key = reduce(or_, (col(name).isNull() for name in business_key))
    row_count = col("entries")
    distinct_count = col("variants")
    return (
        df.groupBy(value_columns)
        .count()
        .groupBy(*business_key, when(has_null_key, struct(*value_columns)))
        .agg(F.sum("count").alias("entries"), count("*").alias("variants"))
        .agg(
            lit(table_name).alias("table_name"),
            coalesce_zero(F.sum(row_count)).alias("row_count"),
            coalesce_zero(F.sum(row_count - 1)).alias("repeated_rows"),
            coalesce_zero(F.sum(row_count - distinct_count)).alias("exact_copies"),
            coalesce_zero(F.max(row_count)).alias("most_entries"),
        )
    )


def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each declared constraint of ``tables``."""
    return union_all(
        violations_df.agg(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule_name"),
            coalesce_zero(F.sum("count")).alias("violations"),
        )
        for table_name in tables
        for column, rule, violations_df in _find_violating_values(
            SPECS[table_name], tables
        )
    )


def _find_violating_values(
    spec: TableSpec, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield (column, rule name, violating values with row counts) for each constraint.

    Rows are pre-aggregated by value, so a hot or heavily duplicated key is shuffled as one row.
    """
    df = tables[spec.name]
    if key := spec.primary_key:
        key_counts_df = df.groupBy(key).count()
        yield key, "primary_key", key_counts_df.filter(
            col(key).isNull() | (col("count") > 1)
        )
    for column in spec.required:
        yield column, "not_null", df.filter(col(column).isNull()).groupBy().count()
    for column, parent in spec.foreign_keys.items():
        yield column, "foreign_key", find_orphan_keys(df, tables[parent], column)


def validate_rows(
    df: DataFrame,
    spec: TableSpec,
    parent_tables: Mapping[str, DataFrame],
    row_id_column: str,
) -> DataFrame:
    """Add ``is_rejected`` and ``reject_reason`` (the first violated constraint, or null).

    All rows with a duplicate primary key are rejected, since the correct one cannot be determined.
    ``parent_tables`` holds the accepted rows of the tables referenced by foreign keys.
    ``row_id_column`` distinguishes even exact duplicates, so they can be distributed across tasks.

    Filter on ``is_rejected``: without duplicate or orphan keys it reduces to null checks, so
    predicate pushdown can skip Parquet row groups that have no nulls.
    """
    key = spec.primary_key
    required_columns = [key, *spec.required] if key else spec.required
    reasons = [when(col(name).isNull(), f"missing_{name}") for name in required_columns]
    reject_conditions = [col(name).isNull() for name in required_columns]
    flagged_df = df
    for column, rule, violations_df in _find_violating_values(
        spec, {**parent_tables, spec.name: df}
    ):
        if violation_label := _KEY_VIOLATION_LABELS.get(rule):
            # Invalid keys are usually few. Materializing gives Spark their size, avoiding a shuffle.
            reason = f"{violation_label}_{column}"
            invalid_keys_df = materialize_table(
                violations_df.select(column)
            ).withColumn(reason, lit(reason))
            if invalid_keys_df.isEmpty():
                # limit(0) marks the relation as empty, so Spark prunes the join from the plan.
                invalid_keys_df = invalid_keys_df.limit(0)
            else:
                reject_conditions.append(col(reason).isNotNull())
            flagged_df = lookup_join(
                flagged_df, invalid_keys_df, column, deal_by=row_id_column
            )
            reasons.append(col(reason))
    return flagged_df.select(
        *df.columns,
        coalesce(*reasons, lit(None).cast("string")).alias("reject_reason"),
        reduce(or_, reject_conditions, lit(False)).alias("is_rejected"),
    )
