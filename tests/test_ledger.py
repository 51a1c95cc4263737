"""Tests that the stream ledger counts new events from a subset of columns and retains all other rows in full."""

from tests.support import (
    START_TS,
    assert_same_rows,
    create_df,
    make_payment,
    collect_records,
)
from tillwatch.streaming import arrivals


def test_new_events_are_counted_without_shuffling_payload_columns(
    spark, tmp_path, monkeypatch
):
    shuffled_rows = []
    original_verdicts = arrivals.verdicts
    monkeypatch.setattr(
        arrivals,
        "verdicts",
        lambda df: shuffled_rows.extend(collect_records(df)) or original_verdicts(df),
    )
    first_event = make_payment(1, START_TS)
    fraud_event = make_payment(2, START_TS + 5, is_fraud=1)
    invalid_event = make_payment(3, START_TS, amount=-4.0)
    for batch_id, rows in enumerate(
        ([first_event], [first_event, fraud_event, fraud_event, invalid_event])
    ):
        arrivals.payment_step(
            spark,
            str(tmp_path),
            f"{tmp_path}/checkpoint",
            create_df(spark, rows),
            batch_id,
        )

    assert [row for row in shuffled_rows if row["lat"]] == [first_event, invalid_event]
    progress = arrivals.read_progress(spark, str(tmp_path), 1)
    assert (progress.rows_read, progress.rows_rejected, progress.rows_behind) == (
        4,
        1,
        1,
    )
    assert (
        progress.events_so_far,
        progress.fraud_so_far,
        progress.last_event_id,
        progress.clock,
    ) == (2, 1, 2, START_TS + 5)
    expected_quarantine = [
        first_event | {"status": "repeat"},
        invalid_event | {"status": "bad_amount"},
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected_quarantine)
