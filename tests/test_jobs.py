"""Tests for batch job outputs and rerun behavior."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_edge_case_payments,
    make_payment,
    collect_records,
    write_rows,
)
from tillwatch.jobs import backfill
from tillwatch.jobs.capped_table import extend_capped_table
from tillwatch.jobs.dashboard import build_dashboard, record_operations, report_run
from tillwatch.jobs.evaluation import evaluate_score_log, save_evaluation
from tillwatch.jobs.full_run import run_and_report, run_everything
from tillwatch.jobs.offline_table import (
    audit_offline_table,
    build_offline_table,
    read_offline_table,
    table_path,
)
from tillwatch.jobs.results import read_results, write_results
from tillwatch.jobs.scaling import measure_scaling
from tillwatch.model.registry import load_model
from tillwatch.monitoring.memory import measure_peak_memory
from tillwatch.schema import SCORE_LOG_SCHEMA

FLOAT_TOLERANCE = 1e-6


def test_offline_table_is_chunked_compressed_and_overwritten(spark, tmp_path):
    rows = make_edge_case_payments(250)
    output = str(tmp_path / "out")
    invalid_row = rows[0] | {"event_id": -999, "lat": math.nan}
    build_offline_table(
        spark,
        write_rows(tmp_path / "old.parquet", make_edge_case_payments(50, seed=1)),
        output,
    )
    stats = build_offline_table(
        spark,
        write_rows(tmp_path / "new.parquet", [*rows, invalid_row]),
        output,
        chunk_rows=40,
    )

    assert_same_rows(
        read_offline_table(spark, table_path(output)),
        brute_force.compute_all_features(rows),
        FLOAT_TOLERANCE,
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine"),
        [{"event_id": -999, "status": "not_finite"}],
    )
    chunks = [
        pq.read_metadata(path) for path in Path(table_path(output)).glob("*.parquet")
    ]
    assert max(chunk.num_rows for chunk in chunks) == 40
    assert {chunk.row_group(0).column(0).compression for chunk in chunks} == {"ZSTD"}
    assert (stats.n_events, stats.n_fraud) == (
        250,
        sum(row["is_fraud"] == 1 for row in rows),
    )
    assert stats.n_tracked_users == len({row["user_id"] for row in rows})


def test_empty_input_produces_empty_offline_table(spark, tmp_path):
    stats = build_offline_table(
        spark, write_rows(tmp_path / "none.parquet", []), str(tmp_path)
    )
    assert (
        read_offline_table(spark, table_path(str(tmp_path))).count()
        == stats.n_events
        == stats.fraud_rate
        == 0
    )


def test_audit_detects_altered_and_missing_rows(spark, tmp_path):
    rows = make_edge_case_payments(6000, users=2)
    source = write_rows(tmp_path / "t.parquet", rows)
    altered_id = rows[10]["event_id"]
    missing_id = rows[20]["event_id"]
    build_offline_table(spark, source, str(tmp_path))
    altered_count = F.col("user_txn_count_1h") + (F.col("event_id") == altered_id).cast(
        "float"
    )
    offline_df = read_offline_table(spark, table_path(str(tmp_path))).filter(
        F.col("event_id") != missing_id
    )
    offline_df.withColumn("user_txn_count_1h", altered_count).write.parquet(
        f"{tmp_path}/leaky"
    )

    audit_df = audit_offline_table(spark, source, f"{tmp_path}/leaky", str(tmp_path))
    assert sum(day["n_mismatches"] for day in collect_records(audit_df)) == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/mismatches"),
        [{"event_id": altered_id}, {"event_id": missing_id}],
    )


def test_evaluation_reports_excluded_row_counts(spark, tmp_path):
    rows = [
        {"event_id": i, "model_name": "m", "is_fraud": i % 2, "score": i / 4}
        for i in (0, 1, 1, 2, 5)
    ]
    evaluate_score_log(
        spark,
        write_rows(tmp_path / "log.parquet", rows, SCORE_LOG_SCHEMA),
        str(tmp_path),
    )
    assert json.loads((tmp_path / "rows.json").read_text()) == {
        "read": 5,
        "used": 3,
        "unusable": 1,
        "repeated": 1,
    }


@pytest.fixture(scope="module")
def data_dir(sample_data) -> Path:
    return sample_data / "sf0.001"


def test_evaluation_scans_input_once_to_sample_and_once_to_shuffle(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scores_df = spark.range(500).selectExpr(
        "id AS event_id", "'m' AS model_name", "id % 2 AS is_fraud", "id / 500 AS score"
    )
    save_evaluation(
        scores_df.to(SCORE_LOG_SCHEMA).mapInArrow(count_rows, SCORE_LOG_SCHEMA),
        str(tmp_path),
    )
    assert rows_read.value == 2 * 500


def test_late_events_restate_later_rows_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    day, table_dir = 86_400.0, tmp_path / "table"
    existing_events = [
        make_payment(1, 0.5 * day),
        make_payment(2, 1.5 * day, user_id=2),
        make_payment(4, 1.5 * day + 3600, user_id=2, is_fraud=1),
        make_payment(5, 1.5 * day + 3601, user_id=2),
        make_payment(6, 2.5 * day, user_id=2, merchant_id=2),
        make_payment(7, 3.5 * day, merchant_id=2, is_fraud=-1),
    ]
    late_event = make_payment(3, 1.5 * day, amount=70.0)
    new_events = [
        late_event,
        late_event,
        existing_events[0] | {"amount": 1.0},
        make_payment(9, math.nan),
    ]
    paths = (
        write_rows(tmp_path / "stored.parquet", existing_events),
        write_rows(tmp_path / "new.parquet", new_events),
        str(table_dir),
    )
    backfill.start_dated_table(spark, paths[0], paths[2])
    files_before = set(table_dir.glob("event_day=*/*.parquet"))

    actions = ["kept", "kept", "inserted", "restated", "kept", "kept", "restated"]
    features = brute_force.compute_all_features(
        [*existing_events[:2], late_event, *existing_events[2:]]
    )
    labels = [0, 0, 0, 1, 0, 0, None]
    expected = [
        row | {"action": action, "is_fraud": label}
        for row, action, label in zip(features, actions, labels)
    ]
    for _ in range(2):
        report = {
            (str(row[0]), *row[1:])
            for row in backfill.backfill(spark, *paths).collect()
        }
        assert report == {("1970-01-02", 1, 1), ("1970-01-04", 0, 1)}
        assert_same_rows(
            backfill.read_dated_table(spark, paths[2]), expected, FLOAT_TOLERANCE
        )
    unchanged_partitions = {path.parent.name for path in files_before if path.exists()}
    assert unchanged_partitions == {"event_day=1970-01-01", "event_day=1970-01-03"}


def test_successive_backfills_preserve_rows_and_featurize_only_affected_keys(
    spark, tmp_path, monkeypatch
):
    unrelated_events = [
        make_payment(100 + i, 1000.0 + i, user_id=50 + i, merchant_id=50)
        for i in range(5)
    ]
    existing_events = [
        make_payment(1, 100.0),
        make_payment(2, 900.0, merchant_id=2),
        make_payment(3, 950.0, user_id=2),
        *unrelated_events,
    ]
    late_events = [
        make_payment(10, 500.0, amount=70.0),
        make_payment(11, 400.0, amount=30.0),
        make_payment(12, 600.0, user_id=3),
    ]
    history_path = write_rows(tmp_path / "stored.parquet", existing_events)
    table_dir = str(tmp_path / "table")
    feed_paths = [
        write_rows(tmp_path / f"new-{i}.parquet", [event])
        for i, event in enumerate(late_events)
    ]
    backfill.start_dated_table(spark, history_path, table_dir)
    featurize = backfill.featurize
    write_days = backfill._write_days
    featurized_ids = set()

    def spy_featurize(events, *args, **kwargs):
        featurized_ids.update(
            event_id for (event_id,) in events.select("event_id").collect()
        )
        return featurize(events, *args, **kwargs)

    def fail_after_partial_write(df, path, mode="static"):
        write_days(df.limit(1) if path == table_dir else df, path, mode)
        if path == table_dir:
            raise InterruptedError

    monkeypatch.setattr(backfill, "featurize", spy_featurize)
    backfill.backfill(spark, history_path, feed_paths[0], table_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "_write_days", fail_after_partial_write)
        backfill.backfill(spark, history_path, feed_paths[1], table_dir)
    backfill.backfill(spark, history_path, feed_paths[2], table_dir)
    assert backfill.backfill(spark, history_path, history_path, table_dir).count() == 0

    expected = brute_force.compute_all_features(
        sorted(existing_events + late_events, key=lambda row: row["ts"])
    )
    assert_same_rows(
        backfill.read_dated_table(spark, table_dir), expected, FLOAT_TOLERANCE
    )
    assert featurized_ids == {1, 2, 3, 10, 11, 12}


def test_record_operations_preserves_other_results(spark, data_dir, tmp_path):
    write_results(spark, str(tmp_path), scale={"n_events": -1}, config={"seed": 7})
    record_operations(
        spark,
        f"{data_dir}/card_txns.parquet",
        f"{data_dir}/latency_log.parquet",
        str(tmp_path),
    )
    (results,) = collect_records(read_results(spark, str(tmp_path)))
    assert (
        results["config"]["seed"] == 7
        and results["scale"]["n_events"] > 0
        and results["latency"]["e2e_p99_ms"] > 0
    )


def test_dashboard_fails_without_artifacts(spark, tmp_path):
    with pytest.raises(AnalysisException):
        build_dashboard(spark, str(tmp_path), str(tmp_path / "report"))


def test_scaling_is_measured_up_to_full_table_size(spark, tmp_path):
    source = write_rows(tmp_path / "t.parquet", make_edge_case_payments(400))
    runs = collect_records(measure_scaling(spark, source, str(tmp_path), n_runs=2))
    assert sorted(run["events"] for run in runs) == [200, 400]
    assert all(run["elapsed_sec"] > 0 and run["hours_per_billion"] > 0 for run in runs)
    assert not Path("/proc").exists() or all(run["rss_mb"] > 100 for run in runs)


@pytest.mark.skipif(
    not Path("/proc").exists(), reason="memory is read from Linux's accounts"
)
def test_peak_memory_resets_between_measurements(spark):
    def make_workload(megabytes: int):
        return (
            spark.range(2, numPartitions=2)
            .selectExpr(f"hash(repeat(string(id), {megabytes << 20}))")
            .collect
        )

    (_, large_mb), (_, small_mb) = measure_peak_memory(
        spark, make_workload(700)
    ), measure_peak_memory(spark, make_workload(1))
    assert small_mb < large_mb - 300
