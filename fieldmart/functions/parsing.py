"""Strict parsers for uploaded text. Malformed or ambiguous values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, when
from pyspark.sql.types import DecimalType

from fieldmart.functions.exact import ColumnOrName

_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
_ISO_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}\z"


def parse_decimal(text: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Trim and parse an ASCII number as ``decimal_type``, rounding half away from zero.

    Returns null for decimal commas, suffixes, ``NaN``, ``Infinity`` and values that overflow.
    """
    trimmed = trim(text)
    # Casting to decimal cannot handle extreme exponents such as 0e99 or 1e-999999999.
    is_near_zero = F.abs(trimmed.try_cast("double")) < 10.0 ** -(decimal_type.scale + 1)
    value = when(is_near_zero, lit(0).cast(decimal_type)).otherwise(
        trimmed.try_cast(decimal_type)
    )
    return when(trimmed.rlike(_NUMBER_PATTERN), value)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp of at least minute precision. Values with a time zone become null."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )
