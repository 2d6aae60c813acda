"""Lossless CSV import and export.

The files have a header and follow RFC 4180. An empty field is null, and a quoted empty field
is an empty string. Values may span lines, so files are not splittable: a large table must be
stored as many files, which is how :func:`write_text` exports it.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fieldmart.functions.parsing import parse_date, parse_timestamp
from fieldmart.sources.schemas import DATE, TIME, TableSpec

UNREADABLE_TEXT = "unreadable_text"

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Approximate size of a number or timestamp plus its delimiter. Strings add their own length.
_FIELD_BYTES = 12


def write_text(df: DataFrame, path: str) -> None:
    """Export a table to a new folder of CSV files, each small enough for one task to read.

    CSV is many times larger than the source Parquet, so files are capped at about half of
    ``spark.sql.files.maxPartitionBytes``, based on the table's average record size.
    """
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records_per_file = math.ceil(max_partition_bytes / 2 / _estimate_record_bytes(df))
    string_df = df.select([col(name).cast("string") for name in df.columns])
    string_df.write.options(**_DIALECT, maxRecordsPerFile=records_per_file).csv(path)


def read_text(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files and parse them into a table's declared types.

    Malformed records (wrong field count or an unparsable value) are kept, with their raw content
    in the extra column ``unreadable_text``. Dates and timestamps must be fully specified. The
    read fails if a file's header does not match the table's column names and
    order.
    """
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*spec.schema.names, UNREADABLE_TEXT)
        ]
    )
    raw_df = spark.read.options(**_DIALECT).csv(
        path,
        raw_schema,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=UNREADABLE_TEXT,
        # Spark also reads strings equal to nullValue as null, so use one that no file will contain.
        nullValue=uuid.uuid4().hex,
    )
    parsed_columns = {column.name: _parse_column(column) for column in spec.schema}
    has_parse_error = reduce(
        or_,
        (
            col(name).isNotNull() & value.isNull()
            for name, value in parsed_columns.items()
        ),
    )
    corrupt_record = coalesce(
        UNREADABLE_TEXT, when(has_parse_error, to_json(struct(*parsed_columns)))
    )
    return raw_df.withColumns(parsed_columns | {UNREADABLE_TEXT: corrupt_record})


def _estimate_record_bytes(df: DataFrame) -> float:
    string_columns = [
        coalesce(name, lit("")) for name, dtype in df.dtypes if dtype == "string"
    ]
    avg_lengths = (
        df.select([avg(octet_length(c)) for c in string_columns]).first()
        if string_columns
        else ()
    )
    return _FIELD_BYTES * len(df.columns) + sum(length or 0 for length in avg_lengths)


def _parse_column(column: StructField) -> Column:
    parser = {DATE: parse_date, TIME: parse_timestamp}.get(column.dataType)
    return parser(column.name) if parser else col(column.name).try_cast(column.dataType)
