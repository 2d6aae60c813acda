from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from fieldmart.functions import exact, measures
from fieldmart.functions.parsing import parse_date, parse_decimal
from fieldmart.functions.times import hours_between
from tests.support import column, table

# Synthetic upload values, many of them deliberately malformed.
NUMBER_PARSING_CASES = {
    "12.5": "12.50",
    "  7 ": "7.00",
    "+.5": "0.50",
    "5.": "5.00",
    "1.5e2": "150.00",
    "1E-2": "0.01",
    "-1.005": "-1.01",
    "0.00" + "4" + "9" * 60: "0.00",
    "0" * 60 + "1": "1.00",
    "999.994": "999.99",
    "0e99": "0.00",
    "1e-999999999": "0.00",
    "1e-99999999999": "0.00",
    "999.995": None,
    "1e999999999": None,
    **dict.fromkeys(
        ["", ".", "-", "e5", "1e", "NaN", "Infinity", "12,5", "12d", "1 2", "0x10"]
    ),
    **dict.fromkeys(
        ["\t1", "1\n", "1\N{NO-BREAK SPACE}", "\N{ARABIC-INDIC DIGIT ONE}", None]
    ),
}

DATE_PARSING_CASES = {
    " 2024-02-29 ": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    **dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02", "0000-01-01", "29.02.2024", "", None]
    ),
    **dict.fromkeys(["2024-02-09 night", "2024-02-09T", "2024-02-09\n", "+2024-02-09"]),
}


def parse_strings(spark, texts, parse_expr):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parse_expr).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_numbers_and_dates(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    decimal_expr = parse_decimal("text", DecimalType(5, 2))
    assert (
        parse_strings(spark, NUMBER_PARSING_CASES, decimal_expr.cast("string"))
        == NUMBER_PARSING_CASES
    )
    assert (
        parse_strings(spark, DATE_PARSING_CASES, parse_date("text"))
        == DATE_PARSING_CASES
    )


def test_clipped_and_rounded_downtime_ratios(spark):
    hours = [None, -1, 0.03, 30]
    production_df = table(
        spark,
        "production",
        [{"prod_id": n, "downtime_hours": h} for n, h in enumerate(hours)],
    ).withColumns(
        {
            "clipped": measures.clipped_downtime_ratio(),
            "rounded": measures.rounded_downtime_ratio().cast("double"),
        }
    )
    assert column(production_df, "clipped", "prod_id") == [0, 0, 0.00125, 1]
    assert column(production_df, "rounded", "prod_id") == [None, -0.0417, 0.0013, 1.25]


def test_cost_per_km_rounds_half_away_from_zero(spark):
    trips = [
        (201, 200),
        (-201, 200),
        (5, 0),
        (None, 3),
        (5000, 999999.99),
        (4999.99, 999998.01),
    ]
    rows = [
        {"delivery_id": n, "cost_usd": c, "distance_km": d}
        for n, (c, d) in enumerate(trips)
    ]
    cost_expr = measures.cost_per_km().cast("double")
    costs_df = table(spark, "deliveries", rows).withColumn("cost", cost_expr)
    assert column(costs_df, "cost", "delivery_id") == [1.01, -1.01, None, None, 0.01, 0]


def test_percentages_round_half_to_even(spark):
    def to_percent(amount):
        return exact.percent_half_even(exact.exact_ratio(lit(Decimal(amount)), lit(6)))

    assert spark.range(1).select(
        to_percent("0.0003"), to_percent("0.0009")
    ).first() == (0, 0.02)


def test_decimal_sum_has_precision_for_trillions_of_readings(spark):
    sums_df = table(spark, "pump_sensors", []).agg(exact.total("temperature"))
    assert sums_df.schema[0].dataType == DecimalType(18, 2)


def test_hours_between_uses_wall_clock_time_across_dst_change(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    start, end = (
        lit(f"2024-03-10 {time}").cast("timestamp_ntz") for time in ("01:00", "02:30")
    )
    assert spark.range(1).select(hours_between(start, end)).first()[0] == 1.5
