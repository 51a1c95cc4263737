"""Tests that rows with a hot key are pre-deduplicated before they reach the stateful operator."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import START_TS, assert_same_rows, write_stream_file, make_payment
from tillwatch.schema import LATENCY_LOG_SCHEMA
from tillwatch.streaming import totals
from tillwatch.streaming.copies import deduplicate_table
from tillwatch.streaming.progress import batch_reports
from tillwatch.streaming.runner import MicroBatchConfig

BULK_ROW_COUNT = 5000
SMALL_NULLABLE_INTS = st.none() | st.integers(-2, 2)


@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "day": SMALL_NULLABLE_INTS,
                "user": SMALL_NULLABLE_INTS,
                "order": SMALL_NULLABLE_INTS,
            }
        )
    )
)
@settings(deadline=None)
def test_deduplication_keeps_lowest_ordered_row_per_key(rows):
    table = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(("day", "user", "order"), pa.int64()))
    )
    descending_rows = sorted(
        rows,
        key=lambda row: (row["order"] is not None, row["order"] or 0),
        reverse=True,
    )
    expected = {(row["day"], row["user"]): row for row in descending_rows}
    assert_same_rows(
        deduplicate_table(table, ["day", "user"], "order").to_pylist(),
        list(expected.values()),
    )


def run(spark, start_stream, base_dir):
    """Run a stream over `base_dir/source` and return its output table and batch reports."""
    output_df = start_stream(
        spark,
        f"{base_dir}/source",
        f"{base_dir}/output",
        f"{base_dir}/checkpoint",
        MicroBatchConfig(1, partitions=2),
    )
    reports = batch_reports(spark, f"{base_dir}/output").collect()
    arrow_batch_size = int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert (
        0
        < sum(report.repeats_met for report in reports)
        <= BULK_ROW_COUNT / arrow_batch_size
    )
    return output_df, reports


def test_daily_totals_handle_skewed_user(spark, tmp_path):
    write_stream_file(
        tmp_path / "source",
        [make_payment(i, START_TS, user_id=int(i == 0)) for i in range(BULK_ROW_COUNT)],
    )
    daily_df, _ = run(spark, totals.stream_daily_totals, tmp_path)
    assert_same_rows(daily_df, [{"n_events": BULK_ROW_COUNT, "n_users": 2}])


def test_latency_budget_counts_heavily_duplicated_call_once(spark, tmp_path):
    call = {"call_id": 1, "ts": START_TS, "shard": 0, "feat_ms": 20.0, "score_ms": 20.0}
    write_stream_file(
        tmp_path / "source",
        [call] * BULK_ROW_COUNT + [call | {"call_id": 2, "score_ms": 1.0}],
        LATENCY_LOG_SCHEMA,
    )
    hourly_df, _ = run(spark, totals.stream_latency_budget, tmp_path)
    assert_same_rows(hourly_df, [{"n_calls": 2, "n_slow": 1}])


def test_merchant_hours_count_duplicates_once_and_report_late_rows(spark, tmp_path):
    for batch_rows in (
        [make_payment(1, START_TS)] * BULK_ROW_COUNT,
        [make_payment(2, START_TS + 1, amount=30.0)],
        [make_payment(3, START_TS - 86_400)],
    ):
        write_stream_file(tmp_path / "source", batch_rows)
    hourly_df, reports = run(spark, totals.stream_merchant_hours, tmp_path)
    assert_same_rows(hourly_df, [{"n_events": 2, "amount_mean": 20.0}])
    assert [report.rows_too_late for report in reports] == [0, 0, 1]
