"""Tests that streams storing histories by key group produce the same output using few state store entries."""

import json
import time
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    START_TS,
    assert_same_rows,
    make_edge_case_payments,
    write_stream_file,
    create_df,
    make_payment,
)
from tillwatch.jobs.feed import start_event_table
from tillwatch.schema import REQUEST_SCHEMA
from tillwatch.streaming import features, groups, serving
from tillwatch.streaming.keyed import deserialize_chunks
from tillwatch.streaming.progress import batch_reports
from tillwatch.streaming.replay import replay
from tillwatch.streaming.runner import MicroBatchConfig, get_query_checkpoint_path

GROUPED_STREAM_CONFIG = MicroBatchConfig(
    files_per_batch=1, slices=4, partitions=2, key_groups=3
)
ROWS = make_edge_case_payments(450, users=40)


@pytest.fixture
def places(tmp_path) -> tuple[str, str, MicroBatchConfig]:
    """Return the output directory, checkpoint directory and micro-batch config for a stream."""
    return f"{tmp_path}/output", f"{tmp_path}/checkpoint", GROUPED_STREAM_CONFIG


def write_source_files(source_dir, rows=ROWS) -> str:
    """Write two source files, the second including duplicates of earlier rows, and return their directory."""
    write_stream_file(source_dir, rows[:250][::-1])
    write_stream_file(source_dir, rows[250:] + rows[::9])
    return str(source_dir)


def read_state_user_groups(spark, checkpoint: str) -> list[list[int]]:
    """Return the user IDs in each state store entry of the last operator."""
    state_df = spark.read.load(
        get_query_checkpoint_path(checkpoint),
        "statestore",
        operatorId=0,
        stateVarName="user_memories",
    )
    return [
        deserialize_chunks(value)["key"].to_pylist()
        for value in state_df.select("value.memories").collect()
    ]


def count_entities(rows) -> dict[str, int]:
    return {
        entity: len({row[f"{entity}_id"] for row in rows})
        for entity in ("user", "merchant")
    }


def test_replay_key_group_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_GROUP", 100)
    assert (
        replay(create_df(spark, ROWS), "event_id", f"{tmp_path}/source").key_groups == 5
    )


def test_lookups_read_group_state_without_modifying_it(
    spark, places, through_a_stop, tmp_path
):
    unknown_key_requests = [
        ROWS[-1] | {"event_id": 10**15, "user_id": -7, "merchant_id": -7}
    ]
    requests = [row | {"amount": 5.0} for row in ROWS[::4]] + unknown_key_requests
    source = write_source_files(tmp_path / "source")
    for batch in (requests[:30], requests[25:]):
        write_stream_file(tmp_path / "requests", batch, REQUEST_SCHEMA)
    inputs = spark, source, f"{tmp_path}/requests"
    responses_df = through_a_stop(
        lambda: serving.stream_lookups(*inputs, *places, end_of_input=True)
    )
    histories = [
        [row for row in ROWS if row["event_id"] < request["event_id"]]
        for request in requests
    ]
    assert_same_rows(
        responses_df, list(map(brute_force.features_of, requests, histories))
    )

    user_groups = read_state_user_groups(spark, places[1])
    assert len(user_groups) == 3 and sorted(sum(user_groups, [])) == sorted(
        {row["user_id"] for row in ROWS}
    )
    assert (
        max(batch_reports(spark, places[0]).collect()).tracked.items()
        >= count_entities(ROWS).items()
    )
    with pytest.raises(ValueError, match="cannot be resumed"):
        serving.stream_lookups(*inputs, *places[:2], MicroBatchConfig(key_groups=4))


def test_hot_user_is_split_across_slices_and_empty_batch_preserves_counts(
    spark, places, tmp_path
):
    rows = [row | {"user_id": 7} if i % 10 else row for i, row in enumerate(ROWS)]
    source = tmp_path / "source"
    for batch in (rows[::-1], [make_payment(10**15, START_TS, amount=-3.0)]):
        write_stream_file(source, batch)
        features_df = features.stream_features(spark, str(source), *places)
    assert_same_rows(features_df, brute_force.compute_all_features(rows))
    assert max(
        Counter(
            features_df.filter("user_id = 7").select(F.input_file_name()).collect()
        ).values()
    ) < 0.4 * len(rows)
    tracked_counts = [
        report.tracked for report in batch_reports(spark, places[0]).collect()
    ]
    assert tracked_counts == [{"gate": 1} | count_entities(rows)] * 2


def test_idle_keys_and_empty_groups_are_evicted_from_state(
    spark, places, through_a_stop, tmp_path
):
    source = write_source_files(tmp_path / "source")
    max_ts = max(row["ts"] for row in ROWS)

    def assert_state_contains_only(active_rows: list[dict]) -> None:
        user_groups = read_state_user_groups(spark, places[1])
        assert all(user_groups) and sorted(sum(user_groups, [])) == sorted(
            {row["user_id"] for row in active_rows}
        )
        assert max(batch_reports(spark, places[0]).collect()).tracked == {
            "gate": 1
        } | count_entities(active_rows)

    through_a_stop(lambda: features.stream_forgetting(spark, source, *places, 3600))
    assert_state_contains_only([row for row in ROWS if max_ts - row["ts"] <= 3600])

    last_event = make_payment(10**15, max_ts + 7200, user_id=0)
    write_stream_file(tmp_path / "source", [last_event])
    features_df = features.stream_forgetting(spark, source, *places, 3600)
    histories = brute_force.iter_retained_histories([*ROWS, last_event], 3600)
    assert_same_rows(
        features_df, [brute_force.features_of(*args) for args in histories]
    )
    assert_state_contains_only([last_event])


def test_key_groups_process_rows_in_event_time_order(spark, places, tmp_path):
    features_df = features.stream_in_event_time(
        spark, write_source_files(tmp_path / "source"), *places, end_of_input=True
    )
    on_time_rows = [
        row
        for row, max_ts in zip(ROWS, accumulate((row["ts"] for row in ROWS), max))
        if max_ts - row["ts"] < 600
    ]
    assert_same_rows(
        features_df,
        brute_force.compute_all_features(
            sorted(on_time_rows, key=lambda row: (row["ts"], row["event_id"]))
        ),
    )
    assert len(read_state_user_groups(spark, places[1])) == 3


def test_alerts_require_only_user_group_state(spark, places, tmp_path):
    payments = [
        make_payment(i, START_TS + 3600 * i, lat=40.0 if i < 2 else -33.9)
        for i in range(4)
    ]
    for batch in (payments[:2], payments[1:]):
        write_stream_file(tmp_path / "source", batch)
    alerts_df = features.stream_alerts(spark, f"{tmp_path}/source", *places)
    assert_same_rows(alerts_df, [{"event_id": 2, "patterns": ["geo_impossible"]}])
    assert read_state_user_groups(spark, places[1]) == [[1]]


def test_offline_table_stream_cleans_up_shuffle_files_of_completed_batches(
    spark, places, tmp_path
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    offline_df = features.stream_offline_table(
        spark, write_source_files(tmp_path / "source"), *places
    )
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert_same_rows(offline_df, brute_force.compute_all_features(ROWS), tolerance=1e-6)
