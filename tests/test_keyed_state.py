"""Tests for keyed streaming steps against brute force with arbitrary slice boundaries, and for state store contents."""

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    START_TS,
    create_arrow_table,
    assert_same_rows,
    make_edge_case_payments,
    write_stream_file,
    make_payment,
    collect_records,
)
from tillwatch.features.definitions import FEATURES, HistoryLimits
from tillwatch.operators.frames import REMEMBERED
from tillwatch.streaming import features
from tillwatch.streaming.gate import Deduplicator
from tillwatch.streaming.histories import build_history_steps
from tillwatch.streaming.progress import batch_reports
from tillwatch.streaming.runner import MicroBatchConfig, get_query_checkpoint_path

DAY = 86_400


class InMemoryState:
    """In-memory fake of the StatefulProcessorHandle and ValueState that Spark provides to a step."""

    def __init__(self):
        self.values, self.key = {}, None

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.values.get(self.key)

    def update(self, value):
        self.values[self.key] = value

    def registerTimer(self, expiry_ms):
        pass


def run_step(step, state: InMemoryState, slices: list[pa.Table]) -> list[pa.Table]:
    summaries_by_key = defaultdict(dict)
    results_by_slice = [[] for _ in slices]
    for slice_id, rows in enumerate(slices):
        for summary in pa.table(step.summarize(rows)).to_pylist():
            summaries_by_key[summary["key"]][slice_id] = Row(**summary)
    for state.key in sorted(summaries_by_key):
        for slice_id, result in zip(
            summaries_by_key[state.key],
            step.fold(list(summaries_by_key[state.key].values())),
        ):
            results_by_slice[slice_id].append({"key": state.key} | result)
    empty_results = pa.schema({"key": pa.int64(), "payload": pa.binary()}).empty_table()
    return [
        step.finish(rows, pa.Table.from_pylist(results) if results else empty_results)
        for rows, results in zip(slices, results_by_slice)
    ]


def build_expected_facts(
    row: dict, user_history: list[dict], merchant_history: list[dict]
) -> dict:
    recent_events = [event for event in user_history[-3:] if event["ts"] <= row["ts"]]
    return {
        "event_id": row["event_id"],
        "last_ts": user_history[-1]["ts"] if user_history else None,
        "last_device_id": user_history[-1]["device_id"] if user_history else None,
        "hist_max_amount": max(
            (event["amount"] for event in user_history), default=float("-inf")
        ),
        "_sum_past": sum(event["amount"] for event in recent_events),
        "_n_merchants": len({event["merchant_id"] for event in recent_events}),
        "_n_sales": sum(
            0 <= row["ts"] - event["ts"] <= 3600 for event in merchant_history[-5:]
        ),
    }


@given(
    st.integers(0, 10**6),
    st.sets(st.integers(1, 119), max_size=11),
    st.sampled_from([None, 0, 300, 3600, DAY]),
)
@settings(deadline=None, max_examples=60)
def test_facts_are_independent_of_batch_and_slice_boundaries(
    seed, boundaries, idle_limit_sec
):
    rows = make_edge_case_payments(120, seed)
    limits = HistoryLimits(3, 5)
    state_by_step = {
        step: InMemoryState()
        for step in (
            Deduplicator(),
            *build_history_steps(FEATURES, limits, idle_limit_sec),
        )
    }
    slice_ranges = list(pairwise([0, *sorted(boundaries), len(rows)]))
    actual = []
    for first_slice in range(0, len(slice_ranges), 3):
        duplicates = rows[: slice_ranges[first_slice][0] : 7]
        chunks = [
            duplicates,
            *(
                [*rows[start:stop], rows[stop - 1]]
                for start, stop in slice_ranges[first_slice : first_slice + 3]
            ),
        ]
        slices = [
            create_arrow_table(chunk).append_column(
                REMEMBERED, pa.repeat(True, len(chunk))
            )
            for chunk in chunks
            if chunk
        ]
        for step, state in state_by_step.items():
            step.init(state)
            slices = run_step(step, state, slices)
        actual += pa.concat_tables(slices).to_pylist()
    assert_same_rows(
        actual,
        [
            build_expected_facts(*args)
            for args in brute_force.iter_retained_histories(rows, idle_limit_sec)
        ],
    )


def test_summary_size_is_bounded_by_history_limit():
    rows = create_arrow_table(
        make_payment(i, START_TS + i) for i in range(5000)
    ).append_column(REMEMBERED, pa.repeat(True, 5000))
    for step, n_bytes in zip(
        build_history_steps(FEATURES, HistoryLimits()), (64 * 24, 128 * 16)
    ):
        (summary,) = step.summarize(rows)["payload"].to_pylist()
        assert n_bytes < len(summary) <= n_bytes + 64


def read_state_keys(
    spark, checkpoint: str, operator_ids: tuple[int, int] = (1, 0)
) -> list[set[int]]:
    """Return the user and merchant IDs in the state store. Spark numbers operators from the sink backwards."""
    state_dfs = [
        spark.read.load(
            get_query_checkpoint_path(checkpoint),
            "statestore",
            operatorId=operator_id,
            stateVarName=f"{entity}_memory",
        )
        for entity, operator_id in zip(("user", "merchant"), operator_ids)
    ]
    return [
        {key for (key,) in state_df.select("key.key").collect()}
        for state_df in state_dfs
    ]


def test_hot_merchant_is_split_across_slices_and_state_survives_restart(
    spark, tmp_path
):
    rows = [
        row | {"merchant_id": 7} if i % 2 else row
        for i, row in enumerate(make_edge_case_payments(1600, users=40))
    ]
    source = tmp_path / "source"
    output = f"{tmp_path}/output"
    checkpoint = f"{tmp_path}/checkpoint"
    for batch in (rows[:1200][::-1], rows[1100:] + [rows[1300]] * 700):
        write_stream_file(source, batch)
        features_df = features.stream_features(
            spark,
            str(source),
            output,
            checkpoint,
            MicroBatchConfig(slices=4, partitions=3),
        )
    assert_same_rows(features_df, brute_force.compute_all_features(rows))

    file_names_df = features_df.filter("merchant_id = 7").select(F.input_file_name())
    assert max(Counter(file_names_df.collect()).values()) < 0.3 * 600

    reports = sorted(batch_reports(spark, output).collect())
    users, merchants = (
        {row[name] for row in rows} for name in ("user_id", "merchant_id")
    )
    assert read_state_keys(spark, checkpoint) == [users, merchants]
    assert reports[-1].tracked == {
        "gate": 1,
        "user": len(users),
        "merchant": len(merchants),
    }
    assert [report.observed["rows_written"] for report in reports] == [1200, 400]
    assert all(
        0 < report.duration_ms["addBatch"] <= report.duration_ms["triggerExecution"]
        for report in reports
    )


def test_shared_operator_isolates_user_and_merchant_state_with_same_id(spark, tmp_path):
    rows = [
        row | {"merchant_id": (row["user_id"] + i) % 5}
        for i, row in enumerate(make_edge_case_payments(600))
    ]
    source = tmp_path / "source"
    output = f"{tmp_path}/output"
    checkpoint = f"{tmp_path}/checkpoint"
    for batch in (rows[:400], rows[350:]):
        write_stream_file(source, batch)
    offline_df = features.stream_offline_table(
        spark,
        str(source),
        output,
        checkpoint,
        MicroBatchConfig(1, slices=3, partitions=2),
    )
    assert_same_rows(offline_df, brute_force.compute_all_features(rows), tolerance=1e-6)

    users, merchants = (
        {row[name] for row in rows} for name in ("user_id", "merchant_id")
    )
    assert merchants < users and read_state_keys(
        spark, checkpoint, operator_ids=(0, 0)
    ) == [users, merchants]
    tracked_counts = max(batch_reports(spark, output).collect()).tracked
    assert tracked_counts == {
        "gate": 1,
        "user_and_merchant": len(users) + len(merchants),
    }


def test_timers_evict_idle_entities_across_single_batch_runs(spark, tmp_path):
    source = tmp_path / "source"
    output = f"{tmp_path}/output"
    checkpoint = f"{tmp_path}/checkpoint"
    for run in range(3):
        now, first_id = START_TS + 2 * DAY * run, 100 * run
        new_user_events = [
            make_payment(first_id + i, now, user_id=first_id + i, merchant_id=run)
            for i in range(1, 11)
        ]
        returning_user_event = make_payment(first_id, now, user_id=0, merchant_id=run)
        write_stream_file(
            source,
            [
                returning_user_event,
                *new_user_events,
                make_payment(first_id + 50, 0.0, user_id=-1, merchant_id=-1),
            ],
        )
        features_df = features.stream_forgetting(
            spark, str(source), output, checkpoint, MicroBatchConfig(partitions=2)
        )

    assert read_state_keys(spark, checkpoint) == [
        {0, *range(101, 111), *range(201, 211)},
        {1, 2},
    ]
    assert max(batch_reports(spark, output).collect()).tracked == {
        "gate": 1,
        "user": 21,
        "merchant": 2,
    }
    is_new_user = {
        row["event_id"]: row["is_new_user"] for row in collect_records(features_df)
    }
    assert len(is_new_user) == 36 and [
        event_id for event_id in sorted(is_new_user) if not is_new_user[event_id]
    ] == [100, 200]
    with pytest.raises(ValueError, match="cannot be resumed"):
        features.stream_forgetting(
            spark, str(source), output, checkpoint, idle_limit_sec=DAY
        )
