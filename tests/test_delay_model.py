import pytest
from pyspark.sql.functions import expr

from fieldmart.models.delay_risk import delay_probabilities
from fieldmart.plans.logistics import delivery_delay_prediction
from fieldmart.sources.tables import read_tables
from tests.support import assert_same_rows, run_sql

LABELS_SQL = """
SELECT delivery_id, coalesce(delay_hours > 0, false)::INT AS is_delayed,
       coalesce(date - min(date) OVER () > 0.75 * (max(date) OVER () - min(date) OVER ()), false)
           AS is_test
FROM deliveries
"""


def test_auc_and_brier_score_on_held_out_period(spark, medium_source):
    labeled_ids = run_sql(
        medium_source, "SELECT delivery_id FROM deliveries WHERE delay_hours NOT NULL"
    )
    predictions_pdf = delivery_delay_prediction(spark, medium_source).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.is_test].merge(labeled_ids.to_pandas())

    num_delayed = test_pdf.is_delayed.sum()
    rank_sum = test_pdf.delay_probability.rank()[test_pdf.is_delayed == 1].sum()
    assert (rank_sum - num_delayed * (num_delayed + 1) / 2) / (
        num_delayed * (len(test_pdf) - num_delayed)
    ) > 0.73
    assert ((test_pdf.delay_probability - test_pdf.is_delayed) ** 2).mean() < 0.21


@pytest.mark.parametrize("tables", ["awkward_source", "minimal_source", "empty_source"])
def test_every_delivery_has_label_and_valid_probability(spark, request, tables):
    source = request.getfixturevalue(tables)
    predictions_df = delivery_delay_prediction(spark, source).where(
        "delay_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        predictions_df.drop("delay_probability"), run_sql(source, LABELS_SQL)
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_source):
    deliveries_df, drivers_df = read_tables(
        spark, awkward_source, "deliveries", "drivers"
    )
    baseline_df = delay_probabilities(deliveries_df, drivers_df)
    flagged_df = deliveries_df.join(
        baseline_df.select("delivery_id", "is_test"), "delivery_id"
    )
    perturbed_df = flagged_df.withColumn(
        "delay_hours", expr("if(is_test, 9, delay_hours)")
    )
    rescored_df = delay_probabilities(perturbed_df.drop("is_test"), drivers_df)
    assert_same_rows(rescored_df.drop("is_delayed"), baseline_df.drop("is_delayed"))
