"""Tests that comparing a model with the rules evaluates only test-set events."""

from types import SimpleNamespace

from tests.support import (
    START_TS,
    assert_same_rows,
    create_df,
    make_payment,
    collect_records,
    write_rows,
)
from tillwatch.evaluation.rules import flagged
from tillwatch.jobs import training


def test_training_events_contribute_to_history_but_are_not_evaluated(
    spark, tmp_path, monkeypatch
):
    evaluated_rows = []

    def spy_flagged(events_df):
        evaluated_rows.extend(collect_records(flags_df := flagged(events_df)))
        return flags_df

    monkeypatch.setattr(training, "flagged", spy_flagged)
    rows = [
        make_payment(i, START_TS + i, amount=100.0 if i == 0 else 1.0, is_fraud=i % 2)
        for i in range(40)
    ]
    payments_df = create_df(spark, rows)
    ts_split = START_TS + 37
    scores_df = payments_df.filter(payments_df.ts > ts_split).selectExpr(
        "event_id", "ts", "is_fraud", "float(0.5) AS score"
    )
    training_result = SimpleNamespace(
        table=payments_df, ts_split=ts_split, test_scores=lambda: scores_df
    )
    summary_df = training.compare_with_rules(
        training_result, write_rows(tmp_path / "payments.parquet", rows), str(tmp_path)
    )

    assert summary_df.first().test_rows == 2
    assert_same_rows(
        evaluated_rows, collect_records(flagged(payments_df).filter("event_id > 37"))
    )
    assert all(row["velocity_attack"] for row in evaluated_rows)
