"""Tests that streaming jobs match batch results regardless of input order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldmart.operators.anomalies import flag_zscore_anomalies
from fieldmart.operators.pumps import aggregate_pump_condition, with_three_factor_risk
from fieldmart.plans import ingest_sql, lake_sql, marts_sql
from fieldmart.plans.pumps import sensor_isolation_scores
from fieldmart.sources.compaction import AppendOnlyTable
from fieldmart.streaming import failures, logistics, production, pumps
from fieldmart.streaming.job import Inputs
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    get_parquet_mtimes,
    run_sql,
    write_source,
)


def write_input_batch(inputs, table_name, arrow_table, batch_id):
    landing_dir = Path(inputs.landing, table_name)
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, landing_dir / "_draft")
    (landing_dir / "_draft").rename(landing_dir / f"{batch_id}.parquet")


def run_with_restarts_and_duplicates(build_job, inputs, job_dir, *table_names):
    """Run three randomly ordered micro-batches, restarting after each and replaying the second."""
    for batch_id in range(3):
        for table_name in table_names:
            arrow_table = pq.read_table(f"{inputs.source}/{table_name}.parquet")
            indices = random.Random(0).sample(range(len(arrow_table)), len(arrow_table))
            write_input_batch(
                inputs,
                table_name,
                arrow_table.take(indices[batch_id::3]) if indices else arrow_table,
                batch_id,
            )
        result_df = build_job(inputs, str(job_dir)).catch_up()
        if batch_id == 1:
            # Simulate a crash after the batch is written but before the checkpoint commit.
            for commit_file in ("1", ".1.crc"):
                (job_dir / "checkpoint/commits" / commit_file).unlink(missing_ok=True)
    return result_df


@pytest.fixture(params=["awkward_source", "empty_source"])
def inputs(request, spark, tmp_path):
    return Inputs(
        spark, str(tmp_path / "landing"), request.getfixturevalue(request.param)
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


@pytest.mark.parametrize(
    ("define", "tables", "sql"),
    [
        (
            production.stream_telemetry_daily,
            ["well_telemetry"],
            lake_sql.DAILY_TELEMETRY,
        ),
        (production.stream_well_kpi, ["production"], marts_sql.WELL_KPI),
        (
            logistics.stream_logistics_mart,
            ["deliveries"],
            marts_sql.ENRICHED_DELIVERIES,
        ),
        (
            failures.stream_pre_failure,
            ["pump_sensors", "pump_failures"],
            marts_sql.PRE_FAILURE_PROFILES,
        ),
    ],
    ids=["telemetry", "well_kpi", "logistics", "pre_failure"],
)
def test_streaming_output_matches_batch_output(inputs, folder, define, tables, sql):
    assert_same_rows(
        run_with_restarts_and_duplicates(define, inputs, folder, *tables),
        run_sql(inputs.source, sql),
    )


def test_feed_upsert_keeps_latest_version_and_quarantines_rejected_lines(
    inputs, folder
):
    latest_df = run_with_restarts_and_duplicates(
        production.stream_feed_upsert, inputs, folder, "production_feed"
    )
    assert_same_rows(latest_df, run_sql(inputs.source, ingest_sql.LATEST_VERSIONS))

    quarantine_df = production.read_quarantined_lines(inputs.spark, str(folder))
    reject_reasons_sql = f"SELECT line_id, reject_reason FROM ({ingest_sql.TYPED_FEED})"
    expected = run_sql(
        inputs.source, reject_reasons_sql + " WHERE reject_reason IS NOT NULL"
    )
    assert_same_rows(quarantine_df.select(expected.column_names), expected)


def test_sensor_alerts_match_batch_zscore_anomalies(inputs, folder):
    alerts_df = run_with_restarts_and_duplicates(
        pumps.stream_sensor_alerts, inputs, folder, "pump_sensors"
    )
    alerts_df = alerts_df.drop("measure")
    anomalies_df = flag_zscore_anomalies(inputs.table("pump_sensors")).filter(
        "zscore_anomaly = 1"
    )
    assert_same_rows(alerts_df, anomalies_df.select(alerts_df.columns))


def test_streaming_isolation_scores_match_batch_scores(inputs, folder):
    scores_df = run_with_restarts_and_duplicates(
        pumps.stream_isolation_scores, inputs, folder, "pump_sensors"
    )
    assert_same_rows(scores_df, sensor_isolation_scores(inputs.spark, inputs.source))


def test_daily_anomalies_count_distinct_affected_pumps(inputs, folder):
    daily_df = run_with_restarts_and_duplicates(
        pumps.stream_anomalies_per_day, inputs, folder, "pump_sensors"
    )
    expected_df = inputs.spark.sql(
        """
        SELECT date(timestamp) AS date, count(*) AS readings, sum(zscore_anomaly) AS anomalies,
               count(DISTINCT if(zscore_anomaly = 1, pump_id, NULL)) AS affected_pumps
        FROM {flagged} WHERE timestamp IS NOT NULL GROUP BY 1
        """,
        flagged=flag_zscore_anomalies(inputs.table("pump_sensors")),
    )
    assert_same_rows(daily_df, expected_df)


def test_streaming_pump_risk_scores_match_batch_scores(inputs, folder):
    risk_df = run_with_restarts_and_duplicates(
        pumps.stream_pump_risk, inputs, folder, "pump_sensors"
    )
    flagged_df = flag_zscore_anomalies(inputs.table("pump_sensors"))
    condition_df = aggregate_pump_condition(flagged_df, anomaly_rate="zscore_anomaly")
    assert_same_rows(risk_df, with_three_factor_risk(condition_df))


def test_alerts_reuse_baseline_after_restart_and_report_anomalous_measure(
    spark, awkward_source, tmp_path
):
    spikes = [
        {"temperature": 900, "vibration": 30},
        {"temperature": 95, "current": 900},
    ]
    for batch_id, source in enumerate(
        [awkward_source, str(tmp_path / "no_such_history")]
    ):
        inputs = Inputs(spark, str(tmp_path / "landing"), source)
        batch = build_arrow_table(
            "pump_sensors", [{"record_id": batch_id, **spikes[batch_id]}]
        )
        write_input_batch(inputs, "pump_sensors", batch, batch_id)
        alerts_df = pumps.stream_sensor_alerts(inputs, str(tmp_path / "job")).catch_up()

    assert dict(alerts_df.select("record_id", "measure").collect()) == {
        0: "temperature",
        1: "current",
    }


def test_failures_join_readings_across_week_boundary_in_any_arrival_order(
    spark, tmp_path
):
    inputs = Inputs(spark, str(tmp_path / "landing"), source="")
    sunday = "2024-03-03T23:00"
    monday = "2024-03-04T01:00"
    arrivals = [
        ("pump_failures", {"failure_id": 1, "failure_date": monday}, {}),
        ("pump_sensors", {"record_id": 1, "timestamp": sunday, "vibration": 2}, {1: 2}),
        ("pump_failures", {"failure_id": 2, "failure_date": monday}, {1: 2, 2: 2}),
        (
            "pump_sensors",
            {"record_id": 2, "timestamp": sunday, "vibration": 4},
            {1: 3, 2: 3},
        ),
    ]
    for table_name in ("pump_sensors", "pump_failures"):
        Path(inputs.landing, table_name).mkdir(parents=True)
    job = failures.stream_pre_failure(inputs, str(tmp_path / "job"))
    query = job.start("0 seconds")
    try:
        for batch_id, (table_name, row, expected) in enumerate(arrivals):
            write_input_batch(
                inputs,
                table_name,
                build_arrow_table(table_name, [row | {"pump_id": 1}]),
                batch_id,
            )
            query.processAllAvailable()
            assert (
                dict(job.read().select("failure_id", "avg_vibration").collect())
                == expected
            )
    finally:
        query.stop()


def test_pre_failure_writes_one_partition_per_day_regardless_of_pump_count(
    spark, tmp_path, folder
):
    pump_rows = [{"pump_id": n << 40} for n in range(-20, 20)]
    reading = {"timestamp": "2024-03-15T10:00"}
    failure = {"failure_date": "2024-03-15T12:00"}
    source = write_source(
        tmp_path / "source",
        pump_sensors=[
            p | reading | {"record_id": n, "vibration": n}
            for n, p in enumerate(pump_rows)
        ],
        pump_failures=[
            p | failure | {"failure_id": n} for n, p in enumerate(pump_rows)
        ],
    )
    inputs = Inputs(spark, f"{tmp_path}/landing", source)
    table_names = ["pump_sensors", "pump_failures"]
    profiles_df = run_with_restarts_and_duplicates(
        failures.stream_pre_failure, inputs, folder, *table_names
    )

    assert_same_rows(profiles_df, run_sql(source, marts_sql.PRE_FAILURE_PROFILES))
    for subdir in ("readings", "failures", "table"):
        assert (
            len({Path(file).parent for file in get_parquet_mtimes(folder / subdir)})
            == 1
        )


def test_pre_failure_rejects_job_dir_partitioned_by_pump_range(spark, tmp_path, folder):
    (folder / "readings/cell=2024-03-15_pumps0").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="start the job in a new folder"):
        failures.stream_pre_failure(
            Inputs(spark, f"{tmp_path}/landing", source=""), str(folder)
        )


@pytest.mark.parametrize(
    ("define", "days_read"),
    [
        (failures.stream_pre_failure, {14, 15, 16}),
        (pumps.stream_anomalies_per_day, {15}),
    ],
)
def test_single_row_batch_reads_and_writes_only_relevant_partitions(
    spark, awkward_source, tmp_path, folder, monkeypatch, define, days_read
):
    def build_reading(record_id, day):
        timestamp = f"2024-03-{day:02d}T10:00"
        return {
            "record_id": record_id,
            "pump_id": 1,
            "timestamp": timestamp,
            "vibration": 900,
        }

    inputs = Inputs(spark, str(tmp_path / "landing"), awkward_source)
    failure = {"failure_id": 1, "pump_id": 1, "failure_date": "2024-03-15T12:00"}
    write_input_batch(
        inputs, "pump_failures", build_arrow_table("pump_failures", [failure]), 0
    )
    write_input_batch(
        inputs,
        "pump_sensors",
        build_arrow_table("pump_sensors", map(build_reading, *[range(1, 31)] * 2)),
        0,
    )
    define(inputs, str(folder)).catch_up()
    mtimes_before = get_parquet_mtimes(folder)
    actual_days_read = set()
    original_read = AppendOnlyTable.read

    def read_spy(table, partitions):
        actual_days_read.update(int(partition[8:10]) for partition in partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(AppendOnlyTable, "read", read_spy)
    write_input_batch(
        inputs,
        "pump_sensors",
        build_arrow_table("pump_sensors", [build_reading(99, 15)]),
        1,
    )
    define(inputs, str(folder)).catch_up()

    new_files = {
        file
        for file in get_parquet_mtimes(folder).keys() - mtimes_before
        if "/_" not in file
    }
    assert actual_days_read == days_read
    assert new_files and all("=2024-03-15" in file for file in new_files)
