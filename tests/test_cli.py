import pytest

from fieldmart import cli
from fieldmart.plans import logistics_sql
from fieldmart.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda cores: spark)


def test_report_is_written_to_output_path(spark, small_source, tmp_path):
    cli.main(["route_kpi", "--source", small_source, "--output", f"{tmp_path}/routes"])
    output_df = spark.read.parquet(f"{tmp_path}/routes")
    assert_same_rows(output_df, run_sql(small_source, logistics_sql.ROUTE_KPI))


def test_stream_processes_available_data_and_stops(spark, small_source, tmp_path):
    deliveries_df = read_table(spark, small_source, "deliveries")
    deliveries_df.write.parquet(f"{tmp_path}/landing/deliveries")
    path_args = ["--landing", f"{tmp_path}/landing", "--target", str(tmp_path)]
    cli.main(["stream_logistics_mart", "--source", small_source, *path_args])

    output_df = spark.read.parquet(f"{tmp_path}/streams/stream_logistics_mart/table")
    assert output_df.count() == deliveries_df.count()


@pytest.mark.parametrize("job", ["flow_scores"])
def test_job_using_storage_requires_target(small_source, job):
    with pytest.raises(SystemExit):
        cli.main([job, "--source", small_source])
