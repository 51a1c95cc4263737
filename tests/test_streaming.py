"""Tests that streams match batch results regardless of micro-batch boundaries, late duplicates and restarts."""

import json
import math
import time
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    START_TS,
    assert_same_rows,
    make_edge_case_payments,
    write_stream_file,
    create_df,
    make_payment,
    collect_records,
)
from tillwatch.features.definitions import HistoryLimits
from tillwatch.functions.rules import RuleThresholds
from tillwatch.jobs.feed import start_event_table
from tillwatch.jobs.offline_table import build_offline_table
from tillwatch.jobs.training import train_model
from tillwatch.schema import LATENCY_LOG_SCHEMA, REQUEST_SCHEMA, TXN_SCHEMA
from tillwatch.sources import files
from tillwatch.sources.tables import SchemaMismatchError
from tillwatch.streaming import features, replay, serving, totals
from tillwatch.streaming.arrivals import payment_step, read_progress
from tillwatch.streaming.progress import batch_reports
from tillwatch.streaming.runner import (
    MicroBatchConfig,
    get_query_checkpoint_path,
    read_stream,
    run_batches,
)

SINGLE_FILE_STREAM_CONFIG = MicroBatchConfig(files_per_batch=1, partitions=3)
ROWS = make_edge_case_payments(450)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def places(tmp_path) -> tuple[str, str, MicroBatchConfig]:
    """Return the output directory, checkpoint directory and micro-batch config for a stream."""
    return (
        str(tmp_path / "output"),
        str(tmp_path / "checkpoint"),
        SINGLE_FILE_STREAM_CONFIG,
    )


def write_files_with_duplicates(source, rows=ROWS) -> None:
    """Write three source files, each with duplicates of its own rows and of earlier rows."""
    for start in range(0, len(rows), 150):
        write_stream_file(
            source, rows[start : start + 150][::-1] + rows[: start + 150 : 9]
        )


def test_offline_table(spark, source, places, through_a_stop):
    write_stream_file(source, [make_payment(10**15, START_TS, amount=-3.0)])
    write_files_with_duplicates(source)
    features_df = through_a_stop(
        lambda: features.stream_offline_table(spark, str(source), *places)
    )
    assert_same_rows(
        features_df, brute_force.compute_all_features(ROWS), tolerance=1e-6
    )

    progress = read_progress(spark, places[0], batch=3)
    assert progress.rows_behind == len(ROWS[:300:9])
    assert (progress.events_so_far, progress.fraud_so_far) == (
        450,
        sum(row["is_fraud"] == 1 for row in ROWS),
    )
    quarantine_counts = Counter(
        row["status"]
        for row in collect_records(spark.read.parquet(f"{places[0]}/quarantine"))
    )
    assert quarantine_counts == {
        "bad_amount": 1,
        "repeat": len(ROWS[:150:9]) + len(ROWS[:300:9]),
    }
    with pytest.raises(ValueError, match="cannot be resumed"):
        features.stream_offline_table(
            spark, str(source), *places, HistoryLimits(per_user=16)
        )


def test_progress_metrics_are_observed_in_same_pass_as_quarantine_write(spark, places):
    rows_read, (output_dir, checkpoint_dir, _) = (
        spark.sparkContext.accumulator(0),
        places,
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    batches = [[*ROWS[:50], ROWS[0], make_payment(10**15, math.nan)], [], ROWS[45:60]]
    for batch_id, rows in enumerate(batches):
        payment_step(
            spark,
            output_dir,
            checkpoint_dir,
            create_df(spark, rows).mapInArrow(count_rows, TXN_SCHEMA),
            batch_id,
        )
    reports = [read_progress(spark, output_dir, batch_id) for batch_id in range(3)]
    metrics = [
        (
            report.rows_read,
            report.rows_rejected,
            report.rows_behind,
            report.events_so_far,
        )
        for report in reports
    ]
    assert (
        metrics == [(52, 1, 0, 50), (0, 0, 0, 50), (15, 0, 5, 60)]
        and rows_read.value == 67
    )


def test_user_exceeding_history_limits_within_one_batch(spark, source, places):
    rows = [
        make_payment(-99, START_TS, user_id=0, amount=5e6),
        *make_edge_case_payments(900, seed=1, users=2, merchants=1),
    ]
    write_stream_file(source, rows[:700][::-1])
    write_stream_file(source, rows[600:])
    features_df = features.stream_offline_table(spark, str(source), *places)
    assert_same_rows(
        features_df, brute_force.compute_all_features(rows), tolerance=1e-6
    )


def test_source_schema_mismatch_is_rejected(spark, source, places):
    write_stream_file(source, ROWS, REQUEST_SCHEMA)
    with pytest.raises(SchemaMismatchError):
        features.stream_offline_table(spark, str(source), *places)


def compute_lateness(rows: list[dict]) -> list[float]:
    timestamps = [row["ts"] for row in rows]
    return [max_ts - ts for max_ts, ts in zip(accumulate(timestamps, max), timestamps)]


def assert_stream_finalized(start_stream, source) -> None:
    """Assert that neither a restart nor new input modifies the output of a finalized stream."""

    def get_output_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in (source.parent / "output").rglob("*.parquet")
        }

    mtimes_before = get_output_mtimes()
    start_stream()
    write_stream_file(
        source, [ROWS[-1] | {"event_id": 10**14, "ts": ROWS[-1]["ts"] - 1}]
    )
    with pytest.raises(StreamingQueryException, match="StreamEnded"):
        start_stream()
    assert get_output_mtimes() == mtimes_before


def test_event_time_stream_quarantines_late_events(
    spark, source, places, through_a_stop
):
    write_files_with_duplicates(source)
    features_df = through_a_stop(
        lambda: features.stream_in_event_time(
            spark, str(source), *places, end_of_input=True
        )
    )

    on_time_rows = [
        row for row, lateness in zip(ROWS, compute_lateness(ROWS)) if lateness < 600
    ]
    assert 600 in compute_lateness(ROWS)
    assert_same_rows(
        features_df,
        brute_force.compute_all_features(
            sorted(on_time_rows, key=lambda row: (row["ts"], row["event_id"]))
        ),
    )
    assert_same_rows(
        spark.read.parquet(f"{places[0]}/too_late"),
        [row for row in ROWS if row not in on_time_rows],
    )
    assert_stream_finalized(
        lambda: features.stream_in_event_time(
            spark, str(source), *places, end_of_input=True
        ),
        source,
    )


def test_requests_wait_for_the_slower_source(
    spark, source, places, through_a_stop, tmp_path
):
    requests = [row | {"amount": 5.0} for row in ROWS[::4]] + [
        ROWS[-1] | {"event_id": 10**15}
    ]
    write_files_with_duplicates(source)
    for batch_rows in (requests[:10], requests[5:100], requests[100:] + requests[:2]):
        write_stream_file(tmp_path / "requests", batch_rows, REQUEST_SCHEMA)

    def start_stream():
        return serving.stream_lookups(
            spark, str(source), f"{tmp_path}/requests", *places, end_of_input=True
        )

    responses_df = through_a_stop(start_stream)
    expected = [
        brute_force.features_of(
            request, [row for row in ROWS if row["event_id"] < request["event_id"]]
        )
        for request in requests
    ]
    assert_same_rows(responses_df, expected)
    assert_stream_finalized(start_stream, source)


def test_idle_entities_expire_by_event_time(spark, source, places, through_a_stop):
    rows = [make_payment(-99, START_TS, user_id=77, merchant_id=77), *ROWS]
    for start in range(0, len(rows), 120):
        write_stream_file(source, rows[start : start + 120] + rows[:start:9])
    ttl_sec, limits = 3600, HistoryLimits(per_user=5)
    features_df = through_a_stop(
        lambda: features.stream_forgetting(spark, str(source), *places, ttl_sec, limits)
    )
    expected = [
        brute_force.features_of(*feature_args, depths=(5, 128))
        for feature_args in brute_force.iter_retained_histories(rows, ttl_sec)
    ]
    assert_same_rows(features_df, expected)

    active_rows = [
        row for row in rows if max(other["ts"] for other in rows) - row["ts"] <= ttl_sec
    ]
    users, merchants = (
        {row[name] for row in active_rows} for name in ("user_id", "merchant_id")
    )
    tracked_counts = max(batch_reports(spark, places[0]).collect()).tracked
    assert (
        tracked_counts == {"gate": 1, "user": len(users), "merchant": len(merchants)}
        and 77 not in users
    )
    with pytest.raises(ValueError, match="cannot be resumed"):
        features.stream_forgetting(spark, str(source), *places, limits=limits)


def test_alerts_are_emitted_once_across_restart(spark, source, places, through_a_stop):
    payments = [
        make_payment(i, START_TS + 3600 * i, lat=40.0 if i < 2 else -33.9)
        for i in range(4)
    ]
    for batch_rows in (payments[:2], payments[1:3], payments[2:]):
        write_stream_file(source, batch_rows)
    alerts_df = through_a_stop(
        lambda: features.stream_alerts(spark, str(source), *places)
    )
    assert_same_rows(alerts_df, [{"event_id": 2, "patterns": ["geo_impossible"]}])


@pytest.mark.parametrize(("per_user", "alerted"), [(5, []), (6, [6])])
def test_burst_triggers_alert_only_if_it_fits_history_limit(
    spark, source, places, per_user, alerted
):
    write_stream_file(
        source, [make_payment(i, START_TS + i, amount=100.0) for i in range(6)]
    )
    write_stream_file(source, [make_payment(6, START_TS + 6, amount=1.0)])
    alerts_df = features.stream_alerts(
        spark,
        str(source),
        *places,
        RuleThresholds(burst_count=6),
        HistoryLimits(per_user=per_user),
    )
    assert [alert["event_id"] for alert in collect_records(alerts_df)] == alerted


@pytest.mark.parametrize(
    "rows_per_file, on_object_store", [(500_000, False), (300, False), (300, True)]
)
def test_replay_emits_batches_in_ascending_order(
    spark, source, places, monkeypatch, rows_per_file, on_object_store
):
    if on_object_store:
        monkeypatch.setattr(files, "can_be_dated", lambda *args: False)
    monkeypatch.setattr(replay, "ROWS_PER_FILE", rows_per_file)
    df = spark.range(2000).selectExpr("id * 7 % 2000 AS id")
    batches = []
    batch_config = replay.replay(df, "id", str(source))
    stream_df = read_stream(spark, str(source), df.schema, batch_config)
    run_batches(
        stream_df,
        lambda batch_df, _: batches.append(
            sorted(row.id for row in batch_df.collect())
        ),
        places[1],
        batch_config,
    )
    assert len(batches) >= 3 and sum(batches, []) == list(range(2000))


def test_daily_totals_count_distinct_users_and_events(
    spark, source, places, through_a_stop
):
    write_files_with_duplicates(source)
    daily_df = through_a_stop(
        lambda: totals.stream_daily_totals(spark, str(source), *places)
    )
    expected = []
    for day in {row["ts"] // 86_400 for row in ROWS}:
        day_rows = [row for row in ROWS if row["ts"] // 86_400 == day]
        n_unlabelled = sum(row["is_fraud"] not in (0, 1) for row in day_rows)
        users = {row["user_id"] for row in day_rows}
        expected.append(
            {
                "n_events": len(day_rows),
                "n_users": len(users),
                "n_unlabelled": n_unlabelled,
            }
        )
    assert_same_rows(daily_df, expected)
    tracked_counts = batch_reports(spark, places[0]).collect()[-1].tracked
    assert tracked_counts == {
        "gate": 1,
        "day": len(expected),
        "user_day": sum(day["n_users"] for day in expected),
    }


def test_merchant_hours_count_all_on_time_events_and_evict_closed_windows(
    spark, source, places, through_a_stop
):
    rows = [make_payment(-99, -1.0), *ROWS[:-1]]
    write_files_with_duplicates(source, rows)
    hourly_rows = collect_records(
        through_a_stop(
            lambda: totals.stream_merchant_hours(spark, str(source), *places)
        )
    )

    keys = [(row["merchant_id"], 3600 * math.floor(row["ts"] / 3600)) for row in rows]
    on_time_counts = Counter(
        key for key, lateness in zip(keys, compute_lateness(rows)) if lateness < 600
    )
    actual_counts = Counter(
        {
            (row["merchant_id"], row["hour_start"]): row["n_events"]
            for row in hourly_rows
        }
    )
    assert len(actual_counts) == len(
        hourly_rows
    ) and on_time_counts <= actual_counts <= Counter(keys)
    assert (
        spark.read.format("statestore")
        .load(get_query_checkpoint_path(places[1]))
        .count()
        < len(hourly_rows) / 4
    )


def test_latency_budget_updates_hourly_totals_for_out_of_order_calls(
    spark, source, places, through_a_stop
):
    calls = [
        {"call_id": i, "ts": 7200.0 + i, "shard": None, "feat_ms": 1.0, "score_ms": 1.0}
        for i in range(100)
    ]
    slow_calls = [
        call | {"call_id": -1 - call["call_id"], "score_ms": 24.0} for call in calls[:2]
    ]
    zero_latency_call = {
        "call_id": 500,
        "ts": -1.0,
        "shard": 3,
        "feat_ms": 0.0,
        "score_ms": 0.0,
    }
    for batch_rows in (
        calls[50:],
        calls[:60] + slow_calls[:1],
        [
            *slow_calls,
            zero_latency_call,
            zero_latency_call | {"call_id": 501, "feat_ms": math.nan},
        ],
    ):
        write_stream_file(source, batch_rows, LATENCY_LOG_SCHEMA)

    columns = ("shard", "hour_start", "n_calls", "n_slow", "throughput_eps", "breached")
    expected = [(-1, 7200, 102, 2, 408.0, True), (3, -3600, 1, 0, math.nan, False)]
    hourly_df = through_a_stop(
        lambda: totals.stream_latency_budget(spark, str(source), *places)
    )
    assert_same_rows(hourly_df, [dict(zip(columns, row)) for row in expected])


def test_stream_retains_earlier_hours_across_upserts(spark, source, places):
    n_batches = 6
    calls = [
        {"call_id": i, "ts": 1200.0 * i, "feat_ms": 1.0, "score_ms": 1.0}
        for i in range(n_batches)
    ]
    for call in calls:
        write_stream_file(source, [calls[0], call], LATENCY_LOG_SCHEMA)
    expected = Counter(call["ts"] // 3600 * 3600 for call in calls)
    hourly_df = totals.stream_latency_budget(spark, str(source), *places)
    assert_same_rows(
        hourly_df,
        [{"hour_start": hour, "n_calls": count} for hour, count in expected.items()],
    )


def test_idle_entities_are_evicted_from_state_and_can_be_tracked_again(
    spark, source, places
):
    day_sec = 86_400
    write_stream_file(
        source,
        [
            make_payment(1, START_TS, user_id=1),
            make_payment(2, START_TS, user_id=2),
            make_payment(3, START_TS, user_id=3),
        ],
    )
    write_stream_file(
        source,
        [
            make_payment(4, START_TS + 9 * day_sec, user_id=4),
            make_payment(5, START_TS + 6 * day_sec - 1, user_id=5),
        ],
    )
    totals.stream_tracked_entities(spark, str(source), *places[1:])
    write_stream_file(
        source,
        [
            make_payment(6, START_TS + 6 * day_sec, user_id=2),
            make_payment(7, START_TS + 8 * day_sec, user_id=4),
        ],
    )

    tracked_df = totals.stream_tracked_entities(spark, str(source), *places[1:])
    expected = [("merchant", 1, 0.0), ("user", 2, 3.0 * day_sec), ("user", 4, 0.0)]
    assert_same_rows(
        tracked_df,
        [dict(zip(("entity", "entity_id", "idle_sec"), row)) for row in expected],
    )
    state_df = spark.read.format("statestore").load(
        get_query_checkpoint_path(places[1])
    )
    assert (
        state_df.filter("key.entity = 'user' AND key.entity_id IN (1, 3)").count() == 0
    )
