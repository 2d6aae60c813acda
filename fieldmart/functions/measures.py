"""Row-level business rules for production reports and deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide

from fieldmart.functions.exact import flag

HOURS_PER_DAY = 24


def is_producing() -> Column:
    """Match reports with positive oil output. Zero, negative and null amounts do not match."""
    return col("oil_ton") > 0


def clipped_downtime_hours() -> Column:
    """Clip downtime to [0, 24] hours, treating null as 0."""
    return least(greatest("downtime_hours", lit(0)), lit(HOURS_PER_DAY))


def clipped_downtime_ratio() -> Column:
    """Return the daily downtime ratio, clipped to [0, 1] and never null. Used by the lake."""
    return clipped_downtime_hours().cast("double") / HOURS_PER_DAY


def rounded_downtime_ratio() -> Column:
    """Return the unclipped daily downtime ratio, rounded to four decimals. Used by the marts."""
    return F.round(col("downtime_hours") / HOURS_PER_DAY, 4)


def cost_per_km() -> Column:
    """Return trip cost per km, rounded half away from zero to cents, or null for zero distance."""
    return F.round(try_divide("cost_usd", "distance_km"), 2)


def is_delayed() -> Column:
    """Return 1 for a late trip, or 0 if the delay is negative, zero or null."""
    return flag(col("delay_hours") > 0)
