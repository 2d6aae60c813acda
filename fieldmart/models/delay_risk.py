"""Predict delivery delay probability from weather, distance, load and driver experience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    lower,
    regexp_replace,
    sqrt,
    unix_date,
)

from fieldmart.functions.exact import flag, coalesce_zero
from fieldmart.models.logistic import fit_logistic_probability
from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table

_MEASURES = ("distance_km", "volume_ton", "experience_years")

# Smoothing pseudo-count that shrinks rare weather categories toward the overall delay rate.
_PRIOR_TRIPS = 20


def delay_probabilities(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Predict each delivery's ``delay_probability`` by logistic regression on the earlier trips.

    The last quarter of the time range is held out as ``is_test``. Weather is free text, so it is
    normalized for case and whitespace, then target-encoded using the training delay rates.
    """
    day = unix_date("date")
    min_day, max_day = deliveries.agg(
        coalesce_zero(F.min(day)), coalesce_zero(F.max(day))
    ).first()
    is_test = 4 * (day - min_day) > 3 * (max_day - min_day)
    experience = drivers.select("driver_id", "experience_years")
    weather_lower = lower(coalesce("weather_conditions", lit("")))
    trips = materialize_table(
        lookup_join(deliveries, experience, "driver_id", deal_by="delivery_id").select(
            "delivery_id",
            flag(col("delay_hours") > 0).alias("is_delayed"),
            coalesce(is_test, lit(False)).alias("is_test"),
            (~is_test & col("delay_hours").isNotNull()).alias("teaches"),
            regexp_replace(weather_lower, r"[\s\p{Z}]+", "").alias("weather"),
            *_MEASURES,
        )
    )

    features = {"weather_effect": coalesce_zero("weather_effect")}
    for measure in _MEASURES:
        clipped = greatest(col(measure).cast("double"), lit(0.0))
        features[f"{measure}_root"] = sqrt(clipped)
        features[f"{measure}_missing"] = col(measure).isNull().cast("double")
    effects = materialize_table(_weather_effects(trips.filter("teaches")))
    examples = materialize_table(
        lookup_join(trips, effects, "weather", deal_by="delivery_id").withColumns(
            features
        )
    )
    probability = fit_logistic_probability(
        examples.filter("teaches"), list(features), "is_delayed"
    )
    return examples.select(
        "delivery_id", "is_delayed", "is_test", probability.alias("delay_probability")
    )


def _weather_effects(train_df: DataFrame) -> DataFrame:
    """Compute the smoothed shift in delay log-odds for each weather category."""
    num_trips, num_delayed = train_df.agg(
        count("*"), coalesce_zero(F.sum("is_delayed"))
    ).first()
    base_rate = (num_delayed + 1) / (num_trips + 2)
    delayed_weight = F.sum("is_delayed") / base_rate + _PRIOR_TRIPS
    on_time_weight = F.sum(1 - col("is_delayed")) / (1 - base_rate) + _PRIOR_TRIPS
    return train_df.groupBy("weather").agg(
        log(delayed_weight / on_time_weight).alias("weather_effect")
    )
