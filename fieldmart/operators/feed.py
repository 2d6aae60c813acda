"""Validate, parse, deduplicate and upsert production feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from fieldmart.functions.parsing import parse_date, parse_decimal
from fieldmart.operators.joins import lookup_join
from fieldmart.sources.schemas import PRODUCTION_FEED, PRODUCTION_MEASURES, SPECS

# Sort key for a report's versions; the highest value is the latest version.
VERSION_COLUMNS = ["received_at", "line_id"]

# Stored reports track their source feed line; these columns are null for original reports.
VERSIONED_REPORT_SCHEMA = StructType(
    [
        *SPECS["production"].schema,
        *(PRODUCTION_FEED.schema[name] for name in VERSION_COLUMNS),
    ]
)


def validate_feed_lines(feed_df: DataFrame, wells_df: DataFrame) -> DataFrame:
    """Deduplicate the raw lines and add ``reject_reason``, which is null for valid lines.

    Values remain unparsed. An invalid measure or a null ``well_id`` does not reject a line.
    """
    known_wells_df = wells_df.select("well_id", lit(True).alias("is_known"))
    reject_reason = (
        when(col("prod_id").isNull(), "missing_id")
        .when(parse_date("date").isNull(), "bad_date")
        .when(col("well_id").isNotNull() & col("is_known").isNull(), "unknown_well")
    )
    lines_df = lookup_join(
        feed_df.distinct(), known_wells_df, "well_id", deal_by="line_id"
    )
    return lines_df.select(*feed_df.columns, reject_reason.alias("reject_reason"))


def parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the date and measure columns, setting unparseable values to null."""
    measures = {
        name: parse_decimal(name, data_type)
        for name, data_type in PRODUCTION_MEASURES.items()
    }
    return lines_df.withColumns({"date": parse_date("date"), **measures})


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Parse and return the lines that passed validation."""
    return parse_feed_lines(
        validated_df.filter(col("reject_reason").isNull()).drop("reject_reason")
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, preserving their raw values."""
    return validated_df.filter(col("reject_reason").isNotNull())


def get_latest_versions(lines_df: DataFrame) -> DataFrame:
    """Return the latest line for each report.

    Using an aggregate allows map-side partial aggregation, however many versions a report has.
    """
    value_columns = [
        name for name in lines_df.columns if name not in ("prod_id", *VERSION_COLUMNS)
    ]
    latest_df = lines_df.groupBy("prod_id").agg(
        F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("line")
    )
    return latest_df.select("prod_id", "line.*").select(lines_df.columns)


def filter_newer_versions(corrections_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep corrections newer than the stored version, adding its date as ``stored_date``.

    A stored report without a version has never been corrected, so any correction is newer.
    """
    current_df = stored_df.join(
        corrections_df.select("prod_id"), "prod_id", "left_semi"
    ).select(
        "prod_id",
        col("date").alias("stored_date"),
        struct(*VERSION_COLUMNS).alias("stored_version"),
    )
    is_newer = col("stored_version").isNull() | (
        struct(*VERSION_COLUMNS) > col("stored_version")
    )
    return (
        corrections_df.join(current_df, "prod_id", "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def apply_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the output of :func:`filter_newer_versions` into the stored reports.

    Both steps only filter the stored table by ID, so it is not shuffled as long as the
    upload is small enough for Spark to broadcast.
    """
    unchanged_df = stored_df.to(VERSIONED_REPORT_SCHEMA).join(
        changes_df.select("prod_id"), "prod_id", "left_anti"
    )
    return unchanged_df.unionByName(changes_df.drop("stored_date"))


def with_merge_outcome(merged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add ``outcome``, marking each merged report as ``kept``, ``updated`` or ``inserted``."""
    outcome = when(col("stored_date").isNull(), "inserted").otherwise("updated")
    outcomes_df = changes_df.select("prod_id", outcome.alias("outcome"))
    return merged_df.join(outcomes_df, "prod_id", "left").fillna({"outcome": "kept"})
